"""Approximate aggregates from mergeable sketches. Each task emits one small sketch per group at any input size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    when,
    xxhash64,
)

from reelindex.functions.times import micros_between
from reelindex.model import DocumentModel, Tables
from reelindex.operators.changes import map_changes_to_roots
from reelindex.operators.links import select_roots
from reelindex.operators.skew import salted_join

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# Maximum rank error of a quantile, as a fraction of the row count.
_QUANTILE_RELATIVE_ERROR = 0.0001


def estimate_distinct_counts(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Estimate the number of distinct non-null values per group."""
    return df.groupBy(group_col).agg(
        hll_sketch_estimate(_build_hll_sketch(value_col)).alias(output_col)
    )


def estimate_delay_quantiles(records: DataFrame) -> DataFrame:
    """Return the approximate p50, p95 and p99 and the exact maximum of the record delay per feed."""
    delays = records.select(
        "feed", micros_between(col("updated_at"), col("received_at")).alias("delay")
    )
    percentiles = (50, 95, 99)
    summary = delays.groupBy("feed").agg(
        count("*").alias("records"),
        percentile_approx(
            "delay",
            [pct / 100 for pct in percentiles],
            round(1 / _QUANTILE_RELATIVE_ERROR),
        ).alias("at"),
        F.max("delay").alias("max_micros"),
    )
    quantiles = (
        col("at")[index].alias(f"p{pct}_micros")
        for index, pct in enumerate(percentiles)
    )
    return summary.select("feed", "records", *quantiles, "max_micros")


def estimate_daily_affected_roots(
    tables: Tables, model: DocumentModel, records: DataFrame
) -> DataFrame:
    """Return the number of change ``records`` and the approximate number of affected roots per arrival ``day``.

    A member's roots are sketched once, and the sketch is merged into each day on which the member
    changed. This avoids a links-by-days fan-out for members that change often and have many links.
    """
    records = records.filter(col("feed").isin(*model.feeds))
    daily_changes = records.groupBy(
        col("received_at").cast("date").alias("day"), "feed", "id"
    ).count()

    mapped = map_changes_to_roots(
        tables, model, records.select("feed", "id").distinct()
    )
    affected = salted_join(
        mapped,
        select_roots(tables, model).select("id"),
        "id",
        "left_semi",
        spread_by="changed_id",
    )
    sketches = (
        affected.groupBy("feed", "changed_id")
        .agg(_build_hll_sketch("id"))
        .toDF("feed", "id", "roots")
    )

    return (
        daily_changes.join(sketches, ["feed", "id"], "left")
        .groupBy("day")
        .agg(
            F.sum("count").alias("records"),
            hll_sketch_estimate(
                hll_union_agg("roots", allowDifferentLgConfigK=True)
            ).alias("approx_roots"),
        )
    )


def find_frequent_values(
    df: DataFrame, group_col: str, value_col: str, share: float
) -> DataFrame:
    """Find values that make up at least ``share`` of their group, with ``approx_count`` and the exact group ``total``.

    Every value at or above ``share`` is returned, and none below half of it. The count error is less
    than ``share / 4`` of the group's rows.
    """
    max_items = int(2 / share)
    summary = df.groupBy(group_col).agg(
        expr(f"approx_top_k(`{value_col}`, {max_items}, {10 * max_items})").alias(
            "top"
        ),
        count("*").alias("total"),
    )
    candidates = summary.select(
        group_col, inline("top").alias(value_col, "approx_count"), "total"
    )
    return candidates.filter(col("approx_count") >= 0.75 * share * col("total"))


def _build_hll_sketch(value_col: str) -> Column:
    # Hash the values first, because the sketch would skip empty strings.
    return hll_sketch_agg(
        when(col(value_col).isNotNull(), xxhash64(value_col)), _HLL_PRECISION
    )
