"""Restartable Structured Streaming queries for the quality gate, loads and monitors."""
