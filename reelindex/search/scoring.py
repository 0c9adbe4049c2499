"""BM25 scoring for full-text search. Every kind of scored request is normalized to a table of clauses.

A clause is a row with these columns:

- ``request_id`` and ``clause``: the request, and the clause's index within it.
- ``field`` and ``text``: the clause matches the field's units that contain any term of the text.
- ``fuzzy``: whether terms also match close misspellings.
- ``must_match``: the number of the request's clauses that a single unit must match; their scores are summed.
  If null, any clause may match and the highest score is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit

from reelindex.functions.analysis import Analyzer
from reelindex.functions.relevance import Bm25, relevance_order
from reelindex.operators.frames import repartition_for_grouping
from reelindex.operators.ranking import top_n_per_group
from reelindex.operators.skew import salted_join
from reelindex.schemas import BOOLEAN, INT, LONG, TEXT, record
from reelindex.search.fuzzy import expand_terms
from reelindex.search.index import SearchIndex
from reelindex.storage.scratch import materialize

PAGE_SIZE = 10

CLAUSE_SCHEMA = record(
    request_id=LONG, clause=INT, field=TEXT, text=TEXT, fuzzy=BOOLEAN, must_match=INT
)


def extract_query_terms(clauses: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Tokenize each clause's ``text`` into one row per distinct ``term``, with its count as ``query_tf``."""
    occurrences = clauses.withColumn("term", explode(analyzer.terms(col("text")))).drop(
        "text"
    )
    return occurrences.groupBy(*occurrences.columns).agg(
        count("*").cast("int").alias("query_tf")
    )


def compute_term_scores(
    index: SearchIndex, clauses: DataFrame, similarity: Bm25 = Bm25()
) -> DataFrame:
    """Return one row per clause, unit and matching term, with its ``contribution`` and underlying statistics."""
    return compute_contributions(*look_up_terms(index, clauses), similarity)


def look_up_terms(
    index: SearchIndex, clauses: DataFrame
) -> tuple[SearchIndex, DataFrame]:
    """Return the index pruned to the query terms, and one row of statistics per clause and indexed term.

    The query side is materialized first so that its size is known. If it is small enough, it is
    broadcast, which avoids shuffling the postings by term.
    """
    index = index.without_positions()
    terms = materialize(
        extract_query_terms(clauses, index.analyzer).withColumn("weight", lit(1.0))
    )
    if not terms.filter("fuzzy").isEmpty():
        index = index.whole()
        fuzzy_terms = (
            terms.filter("fuzzy").drop("weight").withColumnRenamed("term", "query_term")
        )
        expanded_terms = fuzzy_terms.join(
            expand_terms(index.frequencies, fuzzy_terms), ["field", "query_term"]
        )
        terms = materialize(
            terms.filter("NOT fuzzy").unionByName(expanded_terms.select(*terms.columns))
        )

    index = index.narrowed_to(terms)
    lengths = index.lengths.selectExpr(
        "field", "units", "total_terms / units AS mean_dl"
    )
    terms = materialize(
        index.frequencies.drop("total_tf")
        .join(terms, ["field", "term"])
        .join(lengths, "field")
    )
    return index, terms


def compute_contributions(
    index: SearchIndex, terms: DataFrame, similarity: Bm25 = Bm25()
) -> DataFrame:
    """Compute term scores from the output of ``look_up_terms``, yielding one row per matching posting of each term."""
    bm25 = similarity.weight(*map(col, ["tf", "dl", "df", "units", "mean_dl"]))
    matches = salted_join(index.postings, terms, ["field", "term"], spread_by="id")
    return matches.withColumn("contribution", col("query_tf") * col("weight") * bm25)


def score_hits(
    contributions: DataFrame, estimated_rows: int | None = None
) -> DataFrame:
    """Aggregate the output of ``compute_term_scores`` into one ``(request_id, id, score)`` row per hit.

    A document with several matching nested elements gets their mean score. All three aggregations share one
    shuffle, whose key includes the document id and so has no hot keys. Pass ``estimated_rows``, the approximate
    number of contributions, to keep memory per task bounded.
    """
    term_scores = contributions.select(
        "request_id", "id", "elem", "clause", "must_match", "contribution"
    )
    clause_scores = (
        repartition_for_grouping(term_scores, ["request_id", "id"], estimated_rows)
        .groupBy("request_id", "id", "elem", "must_match", "clause")
        .agg(F.sum("contribution").alias("score"))
    )
    unit_scores = clause_scores.groupBy("request_id", "id", "elem", "must_match").agg(
        expr(
            "CASE WHEN must_match IS NULL THEN max(score) WHEN count(*) = must_match THEN sum(score) END AS score"
        )
    )
    return (
        unit_scores.filter("score IS NOT NULL")
        .groupBy("request_id", "id")
        .agg(avg("score").alias("score"))
    )


def get_first_page(hits: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Return the top ``size`` hits per request, with their ``rank`` and the exact ``total_hits``."""
    # Both the count and the top N are reduced map-side, so the full set of hits is not shuffled again.
    totals = hits.groupBy("request_id").agg(count("score").alias("total_hits"))
    page = top_n_per_group(hits, ["request_id"], relevance_order(), size).join(
        totals, "request_id"
    )
    return page.select("request_id", "rank", "id", "score", "total_hits")


def explain_first_page(contributions: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Filter the output of ``compute_term_scores`` to the hits on each request's first page."""
    page = materialize(
        get_first_page(score_hits(contributions), size).select("request_id", "id")
    )
    return contributions.join(page, ["request_id", "id"], "left_semi")
