"""Operators that turn a corpus of documents into training data for language models.

Each takes a DataFrame with the columns ``doc_id`` (an integer) and ``text``. Unless documented
otherwise, edge cases are handled as follows:

- Null text is treated as an empty string, and long texts are never truncated.
- Every row gets its own result, including duplicate rows and rows with a null id.
- Empty input produces an empty result with the usual schema.
- Extra columns are omitted from reports and preserved by filters, regardless of their names.
"""
