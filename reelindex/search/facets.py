"""Facet aggregations: document counts per exact value. A document is counted once per bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    when,
)

from reelindex.operators.ranking import top_n_per_group, top_n_rows
from reelindex.schemas import LONG, TEXT, record
from reelindex.storage.keyed_table import KeyedTable
from reelindex.storage.totals import RunningTotals

FACET_SIZE = 100


def explode_facet_buckets(documents: DataFrame, field: str) -> DataFrame:
    """Explode an array field into one row per document and distinct non-null value, stored in ``bucket``."""
    return documents.withColumn("bucket", explode(array_distinct(field))).filter(
        col("bucket").isNotNull()
    )


def count_by_bucket(documents: DataFrame, field: str) -> DataFrame:
    """Count the ``documents`` in each ``bucket`` of an array field."""
    return (
        explode_facet_buckets(documents, field)
        .groupBy("bucket")
        .agg(count("*").alias("documents"))
    )


def terms_facet(documents: DataFrame, field: str, size: int = FACET_SIZE) -> DataFrame:
    """Return the largest buckets of an array field, with their ``rank``."""
    return top_n_rows(count_by_bucket(documents, field), _bucket_sort_order(), size)


def create_facet_totals(spark: SparkSession, path: str, field: str) -> RunningTotals:
    """Create a table of ``count_by_bucket`` results that can be updated incrementally from a collection."""
    counts_table = KeyedTable(
        spark, path, record(bucket=TEXT, documents=LONG), key=("bucket",)
    )
    return RunningTotals(
        counts_table, lambda documents: count_by_bucket(documents, field)
    )


def hit_facets(
    hits: DataFrame,
    documents: DataFrame,
    field: str,
    measure: str,
    size: int = FACET_SIZE,
) -> DataFrame:
    """Return the largest buckets over all ``hits`` of each request, with the ``mean`` of ``measure``."""
    hit_documents = hits.select("request_id", "id").join(documents, "id")
    buckets = explode_facet_buckets(hit_documents, field).groupBy(
        "request_id", "bucket"
    )
    counts = buckets.agg(count("*").alias("documents"), avg(measure).alias("mean"))
    return top_n_per_group(counts, ["request_id"], _bucket_sort_order(), size)


def member_facets(
    documents: DataFrame, lists: Sequence[str], measure: str, size: int = FACET_SIZE
) -> DataFrame:
    """Return the top members per ``list_name`` by document count, with minimum ``name`` and ``mean`` of ``measure``.

    Buckets are keyed by member id, so members with the same name are counted separately.
    """
    # Each document emits one row per distinct id for the count and one row per member for the name.
    # This avoids shuffling all (member, document) pairs just to deduplicate them.
    member_rows_expr = """concat(
        transform(array_distinct(members.id), id -> struct(id AS bucket, string(NULL) AS name, true AS counts)),
        transform(members, member -> struct(member.id AS bucket, member.name AS name, false AS counts))
    )"""
    unpivoted = documents.unpivot([measure], list(lists), "list_name", "members")
    counts = (
        unpivoted.selectExpr("list_name", measure, f"inline({member_rows_expr})")
        .filter(col("bucket").isNotNull())
        .groupBy("list_name", "bucket")
        .agg(
            F.min("name").alias("name"),
            count_if("counts").alias("documents"),
            avg(when(col("counts"), col(measure))).alias("mean"),
        )
    )
    return top_n_per_group(counts, ["list_name"], _bucket_sort_order(), size)


def _bucket_sort_order() -> list[Column]:
    return [desc("documents"), col("bucket")]
