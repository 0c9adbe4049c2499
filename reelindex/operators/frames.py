"""General-purpose helpers for building, sizing and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate input size of one file scan task.
TASK_BYTES = 128 * 1024 * 1024
# Number of narrow rows that use roughly TASK_BYTES of memory across a few chained aggregations.
GROUPED_ROWS = TASK_BYTES // 512


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def with_optimizer_barrier(column: Column) -> Column:
    """Wrap an expensive column so that the optimizer won't inline its expression into downstream filters."""
    return explode(array(column))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as settings or report rows, that Spark can read without Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For a file scan, it is based on the file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_input_bytes(rows: DataFrame) -> int | None:
    """Return the total size of a DataFrame's sources, or None if any source has an unknown size.

    Unlike the optimizer's estimate, this is not inflated by joins. Files scanned several times count once.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    file_relations, other_leaves = {}, []
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "LogicalRelation":
            file_relations[leaf.semanticHash()] = leaf
        else:
            other_leaves.append(leaf)
    sizes = [
        int(leaf.stats().sizeInBytes())
        for leaf in (*file_relations.values(), *other_leaves)
    ]
    return (
        sum(sizes)
        if max(sizes) < rows.sparkSession._jconf.defaultSizeInBytes()
        else None
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast join threshold. Triggers no job."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition an input that is too small to give every core a task, ahead of expensive per-row work.

    Larger inputs are returned unchanged, so this adds no shuffle at scale.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or estimate_size_bytes(rows) >= num_cores * TASK_BYTES:
        return rows
    return rows.repartition(num_cores, key)


def repartition_by_size(rows: DataFrame, key: str, partition_bytes: int) -> DataFrame:
    """Like ``repartition_if_small``, but cap task input at about ``partition_bytes``, for work that explodes rows."""
    num_partitions = (
        min(estimate_size_bytes(rows), get_input_bytes(rows) or 0) // partition_bytes
        + 1
    )
    if num_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
        return repartition_if_small(rows, key)
    return rows.repartition(num_partitions, key)


def repartition_for_grouping(
    rows: DataFrame, keys: Sequence[str], num_rows: int | None
) -> DataFrame:
    """Repartition about ``num_rows`` narrow rows by ``keys`` so that each task can hold its groups in memory.

    By default, Spark sizes tasks by compressed bytes, which are a poor predictor of hash table size.
    """
    if not num_rows or num_rows <= GROUPED_ROWS:
        return rows.repartition(*keys)
    return rows.repartition(
        max(
            num_rows // GROUPED_ROWS + 1,
            rows.sparkSession.sparkContext.defaultParallelism,
        ),
        *keys,
    )
