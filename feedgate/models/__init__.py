"""Data quality checks learned from the feed instead of written by hand."""
