"""Copy source tables to a landing directory and profile them for reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_distinct, inline, lit, struct

from reelindex.concurrency import run_concurrently
from reelindex.model import Tables
from reelindex.operators.frames import union_all
from reelindex.sources.base import Source
from reelindex.sources.parquet import ParquetSource


def land_tables(
    source: Source,
    columns_by_table: Mapping[str, Sequence[str] | None],
    landing_dir: str,
) -> ParquetSource:
    """Copy the selected columns (``None`` for all) of each table to Parquet and return the copy as a source.

    Table and column names are validated before any write, and existing data is never overwritten.
    """
    tables = {
        table: source.read(table, columns)
        for table, columns in columns_by_table.items()
    }
    landed = ParquetSource(
        source.spark, landing_dir, {table: df.schema for table, df in tables.items()}
    )
    run_concurrently(
        source.spark,
        [
            partial(df.write.parquet, landed.path_of(table))
            for table, df in tables.items()
        ],
    )
    return landed


def profile_columns(tables: Tables) -> DataFrame:
    """Compute exact row, null and distinct counts for every column, in one scan per table."""
    return union_all(_profile_table(table, df) for table, df in tables.items())


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("null_count"),
            count_distinct(column).alias("distinct_count"),
        )
        for column in df.columns
    ]
    return df.agg(array(*column_stats).alias("counts")).select(
        lit(table).alias("table_name"), inline("counts")
    )
