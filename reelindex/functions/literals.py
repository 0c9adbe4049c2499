"""Render long lists of literals as SQL, which takes one JVM call whereas ``isin`` takes several per value."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sql_in_condition(expression: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate for ``expression``, or ``false`` if ``values`` is empty."""
    literals = ", ".join(map(_sql_string_literal, values))
    return f"{expression} IN ({literals})" if literals else "false"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array literal from strings."""
    return expr(f"array({', '.join(map(_sql_string_literal, values))})")


def _sql_string_literal(text: str) -> str:
    """Render a SQL string literal. To avoid escaping, hex-encode it unless it is alphanumeric apart from underscores."""
    return (
        f"'{text}'"
        if text.replace("_", "").isalnum()
        else f"string(X'{text.encode().hex()}')"
    )
