"""Sync relational tables to nested, searchable documents with Apache Spark."""

__version__ = "0.1.0"
