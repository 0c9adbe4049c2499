"""Fuzzy expansion of query terms to indexed terms within a small edit distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    first,
    least,
    length,
    sequence,
)

from reelindex.functions.spelling import (
    MAX_EDITS,
    allowed_edits,
    edit_distance,
    deletion_join_keys,
)
from reelindex.operators.frames import is_small, repartition_if_small
from reelindex.operators.ranking import top_n_per_group
from reelindex.storage.scratch import materialize

MAX_EXPANSIONS = 50


def expand_terms(
    vocabulary: DataFrame, query_terms: DataFrame, limit: int | None = MAX_EXPANSIONS
) -> DataFrame:
    """Return the ``limit`` closest terms in a ``(field, term)`` vocabulary for each ``(field, query_term)``.

    A term matches if it is within the query term's ``allowed_edits``. Its ``weight`` is
    ``1 - edits / n``, where ``n`` is the length of the shorter term. Candidates come from an equi-join on
    ``deletion_join_keys``, so the cost scales with the sum of the input sizes rather than their product.
    """
    query_term = col("query_term")
    term = col("term")
    edit_limit = allowed_edits(query_term)
    join_keys = array(
        *(deletion_join_keys("query_term", edits) for edits in range(MAX_EDITS + 1))
    )[edit_limit]
    query_keys = materialize(
        query_terms.select("field", "query_term")
        .distinct()
        .withColumn("key", explode(join_keys))
    )
    length_range = sequence(
        length(query_term) - edit_limit, length(query_term) + edit_limit
    )
    lengths = query_keys.select(
        "field", explode(length_range).alias("length")
    ).distinct()
    indexed_terms = vocabulary.select("field", "term", length(term).alias("length"))
    # The (field, length) join key has low cardinality, so this join would be skewed without a broadcast.
    indexed_terms = (
        indexed_terms.join(broadcast(lengths), ["field", "length"], "left_semi")
        if is_small(query_keys)
        else indexed_terms
    )
    indexed_terms = repartition_if_small(indexed_terms, "term")
    indexed_terms = indexed_terms.withColumn(
        "key", explode(deletion_join_keys("term", MAX_EDITS))
    )

    candidate_pairs = indexed_terms.join(query_keys, ["field", "key"]).filter(
        F.abs(col("length") - length(query_term)) <= edit_limit
    )
    # The aggregation deduplicates the pairs and prevents the filter from recomputing the edit distance.
    edits = first(edit_distance(query_term, term))
    distances = candidate_pairs.groupBy("field", "query_term", "term").agg(
        edits.alias("edits")
    )
    weight = 1 - col("edits") / least(length(query_term), length(term))
    expansions = distances.filter(col("edits") <= edit_limit).withColumn(
        "weight", weight
    )
    if limit is None:
        return expansions
    return top_n_per_group(
        expansions, ["field", "query_term"], [desc("weight"), "term"], limit
    ).drop("rank")


def suggest_corrections(frequencies: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Return the ``query_terms`` not indexed in their field, with the best correction's ``term``, ``edits`` and ``df``.

    Candidates are ranked by fewest edits, then by highest document frequency. Terms with no candidate are dropped.
    """
    indexed_terms = frequencies.selectExpr("field", "term AS query_term")
    unmatched_terms = materialize(
        query_terms.join(indexed_terms, ["field", "query_term"], "left_anti")
    )
    candidates = expand_terms(frequencies, unmatched_terms, limit=None).join(
        frequencies, ["field", "term"]
    )
    corrections = top_n_per_group(
        candidates, ["field", "query_term"], ["edits", desc("df"), "term"], 1
    )
    return unmatched_terms.join(
        corrections.select("field", "query_term", "term", "edits", "df"),
        ["field", "query_term"],
    )
