"""Structured Streaming jobs that keep collections, indexes and monitors up to date."""
