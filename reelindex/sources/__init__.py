"""Readers for relational source tables. All reads use explicit schemas."""
