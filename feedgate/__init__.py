"""Spark data-quality jobs that cast, validate, quarantine, load, compare and monitor feeds of any size."""

__version__ = "0.1.0"
