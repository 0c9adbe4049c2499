"""Phrase matching using term positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, posexplode

from reelindex.operators.frames import repartition_for_grouping
from reelindex.operators.skew import salted_join
from reelindex.search.index import SearchIndex
from reelindex.storage.scratch import materialize


def find_phrase_matches(index: SearchIndex, phrases: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``(request_id, field, text)`` phrase per matching document ``id``.

    A stop word inside a phrase matches any single token. Subtracting a term's offset in the phrase from
    each of its positions gives candidate start positions, and a candidate shared by all of the terms is
    an occurrence. This takes a single join with the postings, regardless of phrase length.
    """
    slots = index.analyzer.slots(col("text"))
    tokens = phrases.select(
        "request_id", "field", posexplode(slots).alias("pos", "term")
    )
    phrase_window = Window.partitionBy("request_id")
    terms = materialize(
        tokens.filter(col("term").isNotNull()).withColumns(
            {
                "distance": col("pos") - F.min("pos").over(phrase_window),
                "votes_needed": count("*").over(phrase_window),
            }
        )
    )
    index = index.narrowed_to(terms)
    estimated_rows = (
        index.frequencies.join(terms, ["field", "term"])
        .agg(F.sum("total_tf"))
        .first()[0]
    )
    matches = salted_join(index.postings, terms, ["field", "term"], spread_by="id")
    candidates = matches.select(
        "request_id",
        "id",
        "votes_needed",
        "distance",
        explode("positions").alias("position"),
    )
    return (
        repartition_for_grouping(candidates, ["request_id", "id"], estimated_rows)
        .groupBy("request_id", "id", "votes_needed", col("position") - col("distance"))
        .count()
        .filter(col("count") == col("votes_needed"))
        .groupBy("request_id", "id")
        .agg(count("*").cast("int").alias("occurrences"))
    )
