"""Compact encodings of keys and values that reduce the size of large shuffles."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    replace,
    sha2,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)

from reelindex.schemas import TEXT

_ID_COLUMNS = ("id", "member_id")

_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_BYTES = 16
# The 1-based byte offset and length of each UUID group.
_UUID_GROUPS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))
# Non-UUID ids are padded so that length alone distinguishes them from packed UUIDs.
_PADDING = bytes(_UUID_BYTES + 1)


def key_hash_sql(keys: Sequence[str]) -> str:
    """Return SQL that hashes ``keys`` as strings, so that both join sides match even if their numeric types differ."""
    return f"xxhash64({', '.join(f'string(`{key}`)' for key in keys)})"


def digest(value: Column) -> Column:
    """Return a SHA-256 digest of a string, or of arrays and structs of strings, for equality checks."""
    # JSON encoding is lossy for invalid UTF-8, so append a hash of the raw value.
    serialized = concat(to_json(array(value)), xxhash64(value).cast("string"))
    return unhex(sha2(serialized, 256))


def has_string_ids(dfs: Iterable[DataFrame]) -> bool:
    """Return whether every ``id`` and ``member_id`` column is a string and can therefore be packed."""
    return all(
        field.dataType == TEXT
        for df in dfs
        for field in df.schema
        if field.name in _ID_COLUMNS
    )


def with_packed_ids(rows: DataFrame, columns: Sequence[str] = _ID_COLUMNS) -> DataFrame:
    """Encode the string id ``columns``, where present, as binary. This is lossless but changes the sort order.

    A UUID shrinks from 36 bytes, which compress poorly in a shuffle, to 16.
    """

    def pack_id(id_col: Column) -> Column:
        as_uuid = unhex(replace(id_col, lit("-")))
        return when(id_col.rlike(_UUID_PATTERN), as_uuid).otherwise(
            concat(id_col.cast("binary"), lit(_PADDING))
        )

    return rows.withColumns(
        {column: pack_id(col(column)) for column in columns if column in rows.columns}
    )


def unpack_id(packed_id: Column) -> Column:
    """Decode a packed id to its original string."""
    as_uuid = lower(
        concat_ws("-", *(F.hex(substring(packed_id, *group)) for group in _UUID_GROUPS))
    )
    unpadded = substring(packed_id, 1, length(packed_id) - len(_PADDING)).cast("string")
    return when(length(packed_id) == _UUID_BYTES, as_uuid).otherwise(unpadded)


def get_packable_id_columns(keys: Sequence[str], *dfs: DataFrame) -> list[str]:
    """Return the ``keys`` that are id columns of string type in all of the DataFrames."""
    return [
        key
        for key in keys
        if key in _ID_COLUMNS and all(df.schema[key].dataType == TEXT for df in dfs)
    ]


def aggregate_by_keys(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys``, packing ids for the shuffle. As in a join, rows with a null key are dropped."""
    id_cols = get_packable_id_columns(keys, rows)
    non_null = rows.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    return _unpack_non_null_ids(
        with_packed_ids(non_null, id_cols).groupBy(*keys).agg(*aggregates), id_cols
    )


def semi_join_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``rows`` with ``keys_df`` on all of its columns, packing ids for the shuffle."""
    id_cols = get_packable_id_columns(keys_df.columns, rows, keys_df)
    if id_cols != keys_df.columns:
        return rows.join(keys_df.distinct(), keys_df.columns, "left_semi").select(
            *rows.columns
        )
    # Use an inner join: Spark would push a semi-join below the packing and shuffle the unpacked strings.
    matched = with_packed_ids(rows, id_cols).join(
        with_packed_ids(keys_df, id_cols).distinct(), id_cols
    )
    return _unpack_non_null_ids(matched, id_cols).select(*rows.columns)


def _unpack_non_null_ids(rows: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    # Make the ids non-nullable, or a later join pushes a null check down to the scan that packs and unpacks each id.
    return rows.withColumns(
        {column: coalesce(unpack_id(col(column)), lit("")) for column in id_cols}
    )
