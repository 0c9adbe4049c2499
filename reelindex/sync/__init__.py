"""Batch jobs that bring a stored collection up to date."""
