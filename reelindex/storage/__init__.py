"""Storage and sinks: keyed Parquet tables, bulk files, a search service and scratch space."""
