"""Filter rows by key sets too large to broadcast, using Bloom filters to minimize shuffling.

The keys are summarized in a bounded-size Bloom filter, which is broadcast. Rows that it can't resolve
fall back to a regular join, so a saturated filter increases shuffling but never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, expr, lit
from pyspark.sql.types import BinaryType, IntegralType

from reelindex.operators.frames import estimate_size_bytes, is_small, union_all
from reelindex.operators.keys import aggregate_by_keys, key_hash_sql
from reelindex.schemas import TEXT
from reelindex.storage.scratch import Materialize

# A Bloom filter is a table of 64-bit words, about one per 64 bytes of keys. Each key sets three bits in one word.
MIN_BLOOM_FILTER_WORDS = 1 << 10
MAX_WORDS = 1 << 20


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows that match ``keys`` on its columns, without shuffling ``df``. May include false positives."""
    if is_small(keys):
        return df.join(keys, keys.columns, "left_semi").select(*df.columns)
    return _BloomFilter(keys).passing(df) if _are_hash_compatible(df, keys) else df


def with_membership_flag(
    df: DataFrame, keys: DataFrame, flag_col: str, others: DataFrame | None = None
) -> DataFrame:
    """Add the boolean ``flag_col``: whether a row matches ``keys`` on its columns. The result is exact.

    Intended for wide, materialized rows: ``df`` is scanned several times, but little more than its keys is
    shuffled. If already available, pass all keys of ``df`` that are not in ``keys`` as ``others``.
    """

    def flag_by_join(input_df: DataFrame, lookup_keys: DataFrame) -> DataFrame:
        flagged = input_df.join(
            lookup_keys.distinct().withColumn(flag_col, lit(True)), keys.columns, "left"
        )
        return flagged.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))

    if is_small(keys) or not _are_hash_compatible(df, keys):
        return flag_by_join(df, keys)
    if others is None:
        all_keys = df.select(*keys.columns, lit(False).alias(flag_col)).unionByName(
            keys.withColumn(flag_col, lit(True))
        )
        others = (
            aggregate_by_keys(all_keys, keys.columns, bool_or(flag_col).alias(flag_col))
            .filter(~col(flag_col))
            .drop(flag_col)
        )
    keys_filter = _BloomFilter(keys)
    others_filter = _BloomFilter(others)
    candidates = keys_filter.passing(df)
    return union_all(
        [
            keys_filter.failing(df).withColumn(flag_col, lit(False)),
            others_filter.failing(candidates).withColumn(flag_col, lit(True)),
            flag_by_join(
                others_filter.passing(candidates), others_filter.passing(keys)
            ),
        ]
    )


def anti_join_by_keys(
    df: DataFrame,
    keys: DataFrame,
    others: DataFrame | None = None,
    keep: Materialize | None = None,
) -> DataFrame:
    """Return the rows with no match in ``keys``, i.e. those that ``with_membership_flag`` would flag as false.

    Without ``others``, the dropped rows are shuffled, which suits ``keys`` that are a small fraction of all keys.
    With ``others`` and ``keep``, the Bloom filter's false positives are materialized eagerly. If they are small
    enough to broadcast, no fallback join is needed, and ``df`` is scanned once instead of twice.
    """
    if is_small(keys) or not _are_hash_compatible(df, keys):
        return df.join(keys, keys.columns, "left_anti").select(*df.columns)
    keys_filter = _BloomFilter(keys)
    if (
        keep
        and others is not None
        and is_small(false_positives := keep(keys_filter.passing(others).distinct()))
    ):
        flagged = df.join(
            broadcast(false_positives.withColumn("_is_mistaken", lit(True))),
            keys.columns,
            "left",
        )
        return keys_filter.failing(
            flagged, also=col("_is_mistaken").isNotNull()
        ).select(*df.columns)
    candidates = keys_filter.passing(df)
    if others is not None:
        others_filter = _BloomFilter(others)
        candidates = others_filter.passing(candidates)
        keys = others_filter.passing(keys)
    return keys_filter.failing(df).unionByName(
        candidates.join(keys, keys.columns, "left_anti")
    )


class _BloomFilter:
    """A broadcast Bloom filter over ``keys``, with no false negatives. As in a join, null keys never match."""

    def __init__(self, keys: DataFrame) -> None:
        key_hash = key_hash_sql(keys.columns)
        num_words = min(
            MAX_WORDS, max(MIN_BLOOM_FILTER_WORDS, estimate_size_bytes(keys) // 64)
        )
        word_index = f"pmod(shiftright({key_hash}, 18), {num_words})"
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        keys_not_null = " AND ".join(
            f"`{column}` IS NOT NULL" for column in keys.columns
        )
        self._words = broadcast(
            keys.groupBy(expr(word_index).alias("_word")).agg(
                expr(f"bit_or({mask}) AS _bits")
            )
        )
        self._passes = expr(
            f"{keys_not_null} AND {word_index} = _word AND (({mask}) & ~_bits) = 0"
        )

    def passing(self, df: DataFrame) -> DataFrame:
        return df.join(self._words, self._passes, "left_semi")

    def failing(self, df: DataFrame, also: Column | None = None) -> DataFrame:
        return df.join(
            self._words,
            self._passes if also is None else self._passes & ~also,
            "left_anti",
        )


def _are_hash_compatible(df: DataFrame, keys: DataFrame) -> bool:
    """Return whether the key types guarantee that values equal in a join also have the same hash."""
    type_pairs = (
        {df.schema[field.name].dataType, field.dataType} for field in keys.schema
    )
    safe_pairs = ({TEXT}, {BinaryType()})
    return all(
        pair in safe_pairs or all(isinstance(dtype, IntegralType) for dtype in pair)
        for pair in type_pairs
    )
