"""Keyword queries on unanalyzed values. These scan the documents directly and need no index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    explode,
    expr,
    left,
    lit,
    lower,
)
from pyspark.sql.types import ArrayType

from reelindex.operators.ranking import top_n_rows
from reelindex.operators.skew import salted_join
from reelindex.storage.scratch import materialize


def match_all(documents: DataFrame, size: int) -> DataFrame:
    """Return the first ``size`` documents by id, each with a ``score`` of 1 and the exact ``total_hits``."""
    total_hits = documents.agg(count("*")).scalar()
    return top_n_rows(documents, ["id"], size).withColumns(
        {"score": lit(1.0), "total_hits": total_hits}
    )


def find_exact_matches(
    documents: DataFrame, lookups: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the documents that exactly match each ``(request_id, field, text)`` lookup.

    An array field matches if any element does. Only ``fields`` are searchable.
    """
    field_structs = []
    for field in fields:
        is_array = isinstance(documents.schema[field.split(".")[0]].dataType, ArrayType)
        texts_expr = f"array_distinct({field})" if is_array else f"array({field})"
        field_structs.append(
            f"struct('{field}' AS field, CAST({texts_expr} AS array<string>) AS texts)"
        )
    keywords = documents.selectExpr(
        "*", f"inline(array({', '.join(field_structs)})) AS (_field, _texts)"
    )
    keywords = keywords.withColumn("_text", explode("_texts"))
    lookup_keys = lookups.selectExpr("request_id", "field AS _field", "text AS _text")
    return salted_join(
        keywords, lookup_keys, ["_field", "_text"], spread_by="id"
    ).select("request_id", *documents.columns)


def find_prefix_matches(
    documents: DataFrame, prefixes: DataFrame, field: str
) -> DataFrame:
    """Return the documents whose ``field`` starts with each ``(request_id, text)`` prefix, ignoring case.

    A ``startswith`` join would compare every document with every request. Instead, each value is truncated
    to every prefix length requested for its first character, which allows an equi-join.
    """
    query_prefixes = prefixes.filter(col("text") != "").select(
        "request_id", lower("text").alias("_typed")
    )
    prefix_lengths = materialize(
        query_prefixes.selectExpr(
            "left(_typed, 1) AS _initial", "length(_typed) AS _length"
        ).distinct()
    )
    document_prefixes = (
        documents.withColumn("_value", lower(field))
        .join(
            prefix_lengths,
            expr("left(_value, 1) = _initial AND length(_value) >= _length"),
        )
        .withColumn("_typed", left("_value", "_length"))
    )
    return salted_join(
        document_prefixes, query_prefixes, "_typed", spread_by="id"
    ).select("request_id", *documents.columns)


def top_n_by_keyword(
    documents: DataFrame, field: str, size: int, descending: bool = False
) -> DataFrame:
    """Return the top ``size`` documents sorted by the unanalyzed ``field``, with ``sort_value`` and ``rank``.

    An array field sorts by its minimum when ascending and by its maximum when descending. Nulls sort
    last in both directions.
    """
    sort_value = col(field)
    if isinstance(documents.schema[field].dataType, ArrayType):
        sort_value = array_max(field) if descending else array_min(field)
    direction = desc_nulls_last if descending else asc_nulls_last
    return top_n_rows(
        documents.withColumn("sort_value", sort_value),
        [direction("sort_value"), "id"],
        size,
    )
