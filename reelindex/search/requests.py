"""Batch execution of a table of saved search requests.

Each request has a ``request_id`` and one of the following ``kind`` values:

==============  ================================================================================
match           Matches any term of ``query_text`` in the field ``field_name``.
bool            Requires all ``clauses``, each a match on its own field; scores are summed.
nested          Requires all ``clauses`` to match the same element of the array ``field_name``.
multi_match     Matches ``query_text`` in the search box fields; scored by the best field.
fuzzy           Like multi_match, with typo tolerance.
query_string    Matches ``query_text`` as plain text in any top-level field, or as a document id.
phrase          Matches ``query_text`` as a phrase in ``field_name``.
term            Matches ``query_text`` exactly against the unanalyzed value of ``field_name``.
prefix          Matches ``query_text`` as a prefix of the mapping's completion field.
==============  ================================================================================

A request with null text, an unknown field or no clauses returns no hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    posexplode,
    struct,
    substring_index,
    transform,
    when,
)

from reelindex.functions.literals import string_array_literal
from reelindex.functions.relevance import inverse_document_frequency
from reelindex.model import SearchMapping
from reelindex.operators.frames import union_all
from reelindex.operators.ranking import (
    collect_in_rank_order,
    top_n_per_group_with_total,
)
from reelindex.search.index import SearchIndex
from reelindex.search.keywords import find_prefix_matches, find_exact_matches
from reelindex.search.phrases import find_phrase_matches
from reelindex.search.scoring import (
    PAGE_SIZE,
    compute_contributions,
    look_up_terms,
    score_hits,
)

REQUEST_KINDS = (
    "match",
    "bool",
    "nested",
    "multi_match",
    "fuzzy",
    "query_string",
    "phrase",
    "term",
    "prefix",
)


def select_requests_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Return the requests of the given kind as ``(request_id, field, text)``."""
    return requests.filter(col("kind") == kind).selectExpr(
        "request_id", "field_name AS field", "query_text AS text"
    )


def select_phrase_requests(requests: DataFrame, mapping: SearchMapping) -> DataFrame:
    """Return the phrase requests that target a top-level field."""
    return select_requests_by_kind(requests, "phrase").filter(
        col("field").isin(*mapping.top_level)
    )


def build_clauses(requests: DataFrame, mapping: SearchMapping) -> DataFrame:
    """Convert scored requests to the clause rows described in ``reelindex.search.scoring``.

    A clause on a field that is invalid for its request is dropped but still counts towards ``must_match``,
    so that request returns no hits.
    """

    def build_clause_specs(fields: Column) -> Column:
        return transform(
            fields, lambda field: struct(field.alias("field_name"), "query_text")
        )

    kind = col("kind")
    field = col("spec.field_name")
    has_explicit_clauses = kind.isin("bool", "nested")
    specs = (
        when(has_explicit_clauses, col("clauses"))
        .when(kind == "match", build_clause_specs(array("field_name")))
        .when(
            kind.isin("multi_match", "fuzzy"),
            build_clause_specs(string_array_literal(mapping.search_box)),
        )
        .when(
            kind == "query_string",
            build_clause_specs(string_array_literal(mapping.top_level)),
        )
    )
    matches_nested_path = field.isin(*mapping.nested) & (
        substring_index(field, ".", 1) == col("field_name")
    )
    return (
        requests.select("*", posexplode(specs).alias("clause", "spec"))
        .filter(
            when(kind == "nested", matches_nested_path).otherwise(
                field.isin(*mapping.top_level)
            )
        )
        .select(
            "request_id",
            "clause",
            field.alias("field"),
            col("spec.query_text").alias("text"),
            (kind == "fuzzy").alias("fuzzy"),
            when(has_explicit_clauses, F.size("clauses")).alias("must_match"),
        )
    )


def score_requests(
    index: SearchIndex,
    documents: DataFrame,
    requests: DataFrame,
    mapping: SearchMapping,
) -> DataFrame:
    """Return all ``(request_id, id, score)`` hits for the six scored request kinds."""
    index, terms = look_up_terms(index, build_clauses(requests, mapping))
    text_matches = compute_contributions(index, terms)
    estimated_rows = terms.agg(F.sum("df")).first()[0]
    # Treat an id match as an extra clause of its request, scored like a term with a document frequency of 1.
    id_score = inverse_document_frequency(lit(1), documents.agg(count("*")).scalar())
    id_lookups = select_requests_by_kind(requests, "query_string").withColumn(
        "field", lit("id")
    )
    id_matches = find_exact_matches(documents.select("id"), id_lookups, ["id"])
    id_matches = id_matches.withColumns({"elem": lit(-1), "contribution": id_score})
    return score_hits(
        text_matches.unionByName(id_matches, allowMissingColumns=True), estimated_rows
    )


def execute_requests(
    index: SearchIndex,
    documents: DataFrame,
    requests: DataFrame,
    mapping: SearchMapping,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one row per request, with its ``total_hits`` and the ``top_ids`` of its first page.

    Both columns are null for an unknown kind. Unscored hits are ordered by id.
    """
    null_sort_key = lit(None)
    hits_and_sort_keys = [
        (score_requests(index, documents, requests, mapping), F.round("score", 6)),
        (
            find_phrase_matches(index, select_phrase_requests(requests, mapping)),
            null_sort_key,
        ),
        (
            find_exact_matches(
                documents, select_requests_by_kind(requests, "term"), mapping.keywords
            ),
            null_sort_key,
        ),
        (
            find_prefix_matches(
                documents,
                select_requests_by_kind(requests, "prefix"),
                mapping.completion,
            ),
            col(mapping.prominence),
        ),
    ]
    hits = union_all(
        df.select("request_id", "id", sort_key.cast("double").alias("order"))
        for df, sort_key in hits_and_sort_keys
    )
    pages = top_n_per_group_with_total(
        hits, ["request_id"], [desc_nulls_last("order"), "id"], size
    )
    results = pages.groupBy("request_id", "total_hits").agg(
        collect_in_rank_order(col("id")).alias("top_ids")
    )
    is_known_kind = col("kind").isin(*REQUEST_KINDS)
    return requests.join(results, "request_id", "left").select(
        "request_id",
        "kind",
        when(is_known_kind, coalesce("total_hits", lit(0))).alias("total_hits"),
        when(is_known_kind, coalesce("top_ids", array())).alias("top_ids"),
    )
