"""Joins for skewed data, where a single key may account for a large share of all rows.

Adaptive query execution splits a skewed join only in simple plans, and only above a size threshold
that depends on cluster configuration. Joins known to be skewed in this library don't rely on it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    concat_ws,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
)

from reelindex.operators.frames import (
    TASK_BYTES,
    estimate_size_bytes,
    is_small,
    get_shuffle_partitions,
)
from reelindex.operators.keys import key_hash_sql

# Memory budget for broadcasting the lookup rows of the most frequent keys.
COMMON_KEY_BYTES = TASK_BYTES // 4
_BYTES_PER_ENTRY = 64

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
# Hot keys are split into buckets this many times smaller than an average partition, to balance the load.
_SPLITS_PER_PARTITION = 16
# Hot keys are detected on a random sample of a large input: at least this many bytes and this fraction of it.
# The sample only determines the salting. The join itself processes every row.
_SAMPLE_BYTES = 4 * 1024 * 1024
_SAMPLE_FRACTION = 0.01


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Compute ``df.join(lookup, on, how)`` for a ``df`` with hot keys and a ``lookup`` without any.

    If either side is small enough to broadcast, this is a plain join. Otherwise, hot keys are detected
    in one pass over the join keys. Each gets a number of salts proportional to its frequency, and only
    the lookup rows of hot keys are replicated per salt. The result is the same either way.

    Args:
        spread_by: A column of ``df`` that varies within a hot key, used to compute the salt.
        skewed_like: A DataFrame with the same hot keys that is cheaper to scan, such as the table that
            ``df`` was derived from.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would show the copied lookup rows")
    keys = [on] if isinstance(on, str) else list(on)
    skewed_df = df if skewed_like is None else skewed_like
    salt_counts = (
        {}
        if is_small(lookup) or is_small(skewed_df)
        else _get_hot_key_salt_counts(skewed_df, keys)
    )
    if not salt_counts:
        return df.join(lookup, keys, how)

    hot_hashes = ", ".join(f"{key_hash}L" for key_hash in salt_counts)
    salt_count_map = f"map_from_arrays(array({hot_hashes}), array({', '.join(map(str, salt_counts.values()))}))"
    num_salts = expr(
        f"if({key_hash_sql(keys)} IN ({hot_hashes}), {salt_count_map}[{key_hash_sql(keys)}], 1)"
    )
    # Including the partition id also spreads exact duplicates, and is deterministic across task retries.
    salt = pmod(F.hash(spread_by, spark_partition_id()), num_salts)
    salted_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return (
        df.withColumn("_salt", salt)
        .join(salted_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_with_totals(
    df: DataFrame, totals: DataFrame, on: Sequence[str], count: str
) -> DataFrame:
    """Compute ``df.join(totals, on)`` for materialized per-key ``totals`` that include a row ``count`` column.

    Totals for the most frequent keys are broadcast, up to a fixed size, and only the rows of the other keys
    are shuffled. When the keys are words, few rows remain and none of their keys is hot.
    """
    keys = list(on)
    if is_small(totals):
        return df.join(totals, keys)
    frequency_bucket = floor(4 * log2(greatest(count, lit(1))))
    size_bytes = F.sum(octet_length(concat_ws("", *keys)) + _BYTES_PER_ENTRY)
    bucket_sizes = dict(
        sorted(totals.groupBy(frequency_bucket).agg(size_bytes).collect(), reverse=True)
    )
    over_budget = (
        bucket
        for bucket, cum_bytes in zip(bucket_sizes, accumulate(bucket_sizes.values()))
        if cum_bytes > COMMON_KEY_BYTES
    )
    is_common = frequency_bucket > next(over_budget, -1)
    common_totals = broadcast(totals.filter(is_common))
    rare_key_rows = df.join(common_totals, keys, "left_anti").join(
        totals.filter(~is_common), keys
    )
    return df.join(common_totals, keys).unionByName(rare_key_rows)


def _get_hot_key_salt_counts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its salt count, most frequent first. Uses a top-k sketch to avoid shuffling rows."""
    sketch = f"approx_top_k({key_hash_sql(keys)}, {_MAX_HOT_KEYS}, {4 * _MAX_HOT_KEYS})"
    fraction = min(
        1.0, max(_SAMPLE_FRACTION, _SAMPLE_BYTES / max(1, estimate_size_bytes(df)))
    )
    top_keys, total = (
        df.select(*keys).sample(fraction, seed=0).selectExpr(sketch, "count(*)").first()
    )
    num_splits = get_shuffle_partitions(df) * _SPLITS_PER_PARTITION
    return {
        key: math.ceil(num_splits * count / total)
        for key, count in top_keys
        if num_splits * count > total
    }
