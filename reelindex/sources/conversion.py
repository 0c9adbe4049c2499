"""Cast source data to its declared schema, recording failed casts instead of silently producing nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, map_filter, trim, when
from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from reelindex.schemas import TIMESTAMP_NTZ, UNPARSED_COLUMN

# Stricter than Spark's casts, which also accept "NaN", "7f" or a bare year.
_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DATE_PREFIX_PATTERN = r"^[+-]?[0-9]{4,}-[0-9]{1,2}-[0-9]{1,2}"


def convert(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in ``schema`` and cast them to their declared types.

    If any cast can fail, append ``UNPARSED_COLUMN``, which maps each column that failed to cast (and is now null)
    to its raw value as a string. An empty string in a numeric column is treated as missing, not as a failure.
    """
    df = df.select(*schema.names)
    cast_columns, failure_entries = {}, []
    for field, source_type in zip(schema, (column.dataType for column in df.schema)):
        # A redundant cast of a VARCHAR column would prevent predicate pushdown to the database.
        if source_type == field.dataType:
            continue
        is_present, cast_value = _read(field, source_type)
        cast_columns[field.name] = cast_value
        # Databases return time zone-aware timestamps. These casts never fail, and filters on them must stay simple.
        if not isinstance(source_type, TimestampType):
            failure_entries += [
                lit(field.name),
                when(is_present & cast_value.isNull(), col(field.name).cast("string")),
            ]
    if failure_entries:
        cast_columns[UNPARSED_COLUMN] = map_filter(
            create_map(*failure_entries), lambda _, raw_value: raw_value.isNotNull()
        )
    return df.withColumns(cast_columns)


def _read(field: StructField, source_type: DataType) -> tuple[Column, Column]:
    """Return the ``(is_present, cast_value)`` column expressions for ``field``."""
    raw_value = col(field.name)
    cast_value = raw_value.try_cast(field.dataType)
    if isinstance(source_type, StringType) and isinstance(field.dataType, NumericType):
        return raw_value != "", when(
            trim(raw_value).rlike(_NUMBER_PATTERN) & (F.abs(cast_value) < float("inf")),
            cast_value,
        )
    if isinstance(source_type, StringType) and field.dataType == TIMESTAMP_NTZ:
        return raw_value.isNotNull(), when(
            trim(raw_value).rlike(_DATE_PREFIX_PATTERN), cast_value
        )
    return raw_value.isNotNull(), cast_value
