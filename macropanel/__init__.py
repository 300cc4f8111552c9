"""Spark jobs for economic indicator panels keyed by entity and year."""

__version__ = "0.1.0"
