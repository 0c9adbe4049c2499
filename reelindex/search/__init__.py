"""Indexing and search. Requests are DataFrame rows, so one set of joins executes a whole batch."""
