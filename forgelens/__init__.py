"""Incremental analytics over the activity events of a code-hosting site, on Apache Spark."""

__version__ = "0.1.0"
