"""Shared helpers for operators on document DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    crc32,
    lit,
    sha2,
    substring,
    to_json,
    unhex,
)

from reelindex.operators.frames import estimate_size_bytes

NUM_FOLDS = 5
# Spark's minimum split size when reading files.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(F.col("text").cast("string"), lit(""))


def prepare_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, non-null ``text`` and ``extra_cols``, partitioned for expensive per-row processing.

    Input too small to give every core a split is repartitioned. Larger input isn't shuffled.
    """
    df = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, "doc_id")
        if estimate_size_bytes(docs) < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def in_fold(fold: int) -> Column:
    """Return whether the CRC-32 of the id string, modulo ``NUM_FOLDS``, equals ``fold``. Null ids are in no fold."""
    fold_index = crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    return coalesce(fold_index == fold, lit(False))


def fingerprint(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash."""
    return unhex(substring(sha2(text, 256), 1, 32))


def row_key(*extra_cols: Column) -> Column:
    """Return a non-null join key that matches only for rows with equal id, text and ``extra_cols``."""
    key_json = to_json(
        array(
            *(col.cast("string") for col in (F.col("doc_id").cast("long"), *extra_cols))
        )
    )
    return fingerprint(concat(key_json, text_or_empty()))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
