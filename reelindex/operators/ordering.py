"""Running aggregates over ordered groups that are too large for a single task.

A plain window function would send each group to one task. Instead, the rows are range-partitioned
into roughly equal sizes, each partition is aggregated independently, and a small summary carries
each group's running value from one partition to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from reelindex.operators.frames import get_shuffle_partitions
from reelindex.operators.ranking import SortOrder
from reelindex.storage.scratch import materialize


def with_position(
    df: DataFrame, order: SortOrder, group: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Add a consecutive 1-based row number within each group. ``order`` should have no ties."""
    counts = _aggregate_preceding_rows(df, group, order, lit(1), F.sum)
    position = coalesce("_carried", lit(0)) + coalesce("_within", lit(0)) + 1
    return counts.select(*df.columns, position.alias(name))


def with_preceding_max(
    df: DataFrame, value: Column, order: SortOrder, group: Sequence[str], name: str
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding rows; null for its first row."""
    maxima = _aggregate_preceding_rows(df, group, order, value, F.max)
    return maxima.select(*df.columns, greatest("_carried", "_within").alias(name))


def _aggregate_preceding_rows(
    df: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    value: Column,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Aggregate ``value`` over preceding rows in the same range (``_within``) and earlier ranges (``_carried``)."""
    # Range boundaries are resampled on every evaluation, so materialize them before the two steps that use them.
    ranges = materialize(
        df.repartitionByRange(*group, *order).withColumns(
            {"_range": spark_partition_id(), "_value": value}
        )
    )

    # Only a group that spans a range boundary has a carry-over, so there is at most one row per range.
    preceding_ranges = (
        Window.partitionBy(*group)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        ranges.groupBy(*group, "_range")
        .agg(agg_func("_value").alias("_total"))
        .select(
            struct(*group, "_range").alias("_part"),
            agg_func("_total").over(preceding_ranges).alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )

    preceding_rows = (
        Window.partitionBy(*group, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partitioned_by_range = ranges.repartitionById(get_shuffle_partitions(df), "_range")
    within_range = partitioned_by_range.withColumn(
        "_within", agg_func("_value").over(preceding_rows)
    )
    return within_range.join(
        broadcast(carry_over), struct(*group, "_range") == col("_part"), "left"
    )
