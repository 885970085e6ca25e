"""Spark pipelines that turn securities feeds into versioned history tables, a star schema and reports."""

__version__ = "0.1.0"
