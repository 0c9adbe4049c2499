"""Top-N ranking that never shuffles an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelindex.operators.frames import get_shuffle_partitions

SortOrder = Sequence[Column | str]


def top_n_rows(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows overall with a 1-based ``rank``. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    Spark applies a small rank limit before the shuffle, so a hot group contributes at most ``n``
    rows per input partition. Limits above Spark's threshold fall back to sharded ranking.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return top_n_per_group_with_total(
            df, group, order, n, spread_by=df.columns
        ).drop("total_hits")
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return ranked.filter(col("rank") <= n)


def top_n_per_group_with_total(
    df: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    n: int,
    spread_by: Sequence[str] = ("id",),
) -> DataFrame:
    """Like ``top_n_per_group``, but add each group's exact row count as ``total_hits`` in the same pass.

    Groups are sharded by a hash of ``spread_by``. Each shard is counted and limited to its top ``n``
    rows, and only those are shuffled for the final ranking.
    """
    num_shards = get_shuffle_partitions(df) * 4
    by_shard = Window.partitionBy(*group, "_shard")
    by_group = Window.partitionBy(*group)
    top_per_shard = (
        df.withColumn("_shard", pmod(xxhash64(*spread_by), lit(num_shards)))
        .withColumns(
            {
                "_place": row_number().over(by_shard.orderBy(*order)),
                "_rows": count("*").over(by_shard),
            }
        )
        .filter(col("_place") <= n)
    )
    ranked = top_per_shard.withColumns(
        {
            "rank": row_number().over(by_group.orderBy(*order)),
            "total_hits": F.sum(when(col("_place") == 1, col("_rows"))).over(by_group),
        }
    )
    return ranked.filter(col("rank") <= n).drop("_shard", "_place", "_rows")


def collect_in_rank_order(value: Column) -> Column:
    """Collect ``value`` from a group's ranked rows into an array ordered by ``rank``."""
    return sort_array(collect_list(struct("rank", value.alias("value"))))["value"]
