"""Materialize intermediate results in the cluster's shared checkpoint directory.

Writing a DataFrame and reading it back truncates its lineage, makes it resilient to executor loss and
gives the optimizer accurate size statistics. Spark then broadcasts it only if it really is small, and
can split skewed partitions when it is joined.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelindex.operators.frames import is_small
from reelindex.storage.folders import get_file_system

Materialize = Callable[[DataFrame], DataFrame]

# Spark's default codec, Snappy, doesn't compress hexadecimal ids.
COMPRESSION = "zstd"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back. The files are deleted when the application exits."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(rows.sparkSession, "result")
    materialized_df = _write_and_read(spark, rows, scratch_dir)
    fs, hadoop_path = get_file_system(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


def with_known_size(rows: DataFrame, keep: Materialize = materialize) -> DataFrame:
    """Materialize ``rows`` for accurate join size statistics, unless they are already estimated to be small.

    Use this for a selective filter on a large table. Spark estimates the result at the size of the full
    table, and would shuffle the other side of the join before discovering the actual size.
    """
    return rows if is_small(rows) else keep(rows)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Materialize]:
    """Yield a ``materialize`` function whose files are deleted when the context exits."""
    scratch_dir = new_scratch_path(spark, "scratch")
    try:
        yield lambda rows: _write_and_read(
            spark, rows, f"{scratch_dir}/{uuid.uuid4().hex}"
        )
    finally:
        fs, hadoop_path = get_file_system(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.option("compression", COMPRESSION).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return checkpoint_dir
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelindex-"))
    return sc.getCheckpointDir()
