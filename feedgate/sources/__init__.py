"""Readers and writers for CSV deliveries, input tables, stored tables and shared scratch space."""
