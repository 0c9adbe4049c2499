"""Strict validation of raw JSON against a document schema.

``from_json`` is too permissive for this: it drops undeclared fields, coerces numbers to strings and
can't distinguish an explicit null from a missing field. These functions use variants, which preserve
each value's original type.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    concat,
    flatten,
    forall,
    is_variant_null,
    lit,
    map_keys,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
)

from reelindex.functions.literals import string_array_literal

# Strings accepted as numbers: digits only, with an optional minus sign and decimal point.
NUMERIC_STRING_PATTERN = r"\A-?[0-9]+([.][0-9]+)?\z"


def parse_object(text: Column) -> Column:
    """Parse a JSON object into a map of variants.

    Return null unless the text is exactly one valid JSON object with no duplicate keys at any level.
    """
    # Spark's parser ignores anything after the first value. No trailing content is valid both inside
    # an array and inside an object, so require the text to parse in both contexts.
    in_array = try_parse_json(concat(lit("["), text, lit("]")))
    in_object = try_parse_json(concat(lit('{"value":'), text, lit("}")))
    return when(
        in_array.isNotNull(),
        try_variant_get(in_object, "$.value", "map<string, variant>"),
    )


def as_object(value: Column) -> Column:
    """Cast a variant to a map of variants, or return null if it is not an object."""
    return value.try_cast("map<string, variant>")


def as_array(value: Column) -> Column:
    """Cast a variant to an array of variants, or return null if it is not an array."""
    return value.try_cast("array<variant>")


def is_null(value: Column) -> Column:
    """Check whether a variant is SQL NULL or JSON null."""
    return value.isNull() | is_variant_null(value)


def classify_number_format(value: Column) -> Column:
    """Classify a variant as ``number``, ``text`` (a numeric string), ``missing`` (null or empty) or ``invalid``."""
    variant_type = schema_of_variant(value)
    text = value.try_cast("string")
    return (
        when(is_null(value) | (text == ""), "missing")
        .when(variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), "number")
        .when((variant_type == "STRING") & text.rlike(NUMERIC_STRING_PATTERN), "text")
        .otherwise("invalid")
    )


def to_number(value: Column) -> Column:
    """Cast a number or numeric string to double, and anything else to null. Zero is not treated as missing."""
    return when(
        classify_number_format(value).isin("number", "text"), value.try_cast("double")
    )


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``. The result is only reliable if the variant passes ``has_type``."""
    return (
        to_number(value)
        if isinstance(data_type, DoubleType)
        else value.try_cast(data_type)
    )


def has_type(value: Column, cast_value: Column, data_type: DataType) -> Column:
    """Check that a variant strictly matches ``data_type``, with no nested nulls or extra keys. Never returns null.

    ``cast_value`` is the result of ``cast_variant`` for the same variant.
    """
    if isinstance(data_type, DoubleType):
        return ~is_null(value) & (classify_number_format(value) != "invalid")
    is_valid = schema_of_variant(value).rlike(
        f"^{_variant_schema_pattern(data_type)}$"
    ) & _is_fully_populated(cast_value, data_type)
    return is_valid.eqNullSafe(True)


def find_undeclared_keys(json_object: Column, schema: StructType) -> Column:
    """Return the object's keys that are not in ``schema``, as distinct ``(parent, field_name)`` structs.

    ``parent`` is empty for top-level keys. For keys of objects nested in an array, it is the array field's name.
    """

    def find_extra_keys(
        keys: Column, expected_schema: StructType, parent: str
    ) -> Column:
        extra_keys = array_except(
            coalesce(keys, array()), string_array_literal(expected_schema.names)
        )
        return transform(
            extra_keys,
            lambda key: struct(lit(parent).alias("parent"), key.alias("field_name")),
        )

    def get_object_keys(element: Column) -> Column:
        return coalesce(map_keys(as_object(element)), array())

    undeclared = [find_extra_keys(map_keys(json_object), schema, "")]
    for field in schema:
        if isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, StructType
        ):
            keys = flatten(
                transform(as_array(json_object[field.name]), get_object_keys)
            )
            undeclared.append(
                find_extra_keys(keys, field.dataType.elementType, field.name)
            )
    return concat(*undeclared)


def _variant_schema_pattern(data_type: DataType) -> str:
    """Build a regex for the expected ``schema_of_variant`` output. It misses nulls and keys absent from some objects."""
    if isinstance(data_type, StringType):
        return "STRING"
    if isinstance(data_type, IntegralType):
        return "BIGINT"
    if isinstance(data_type, ArrayType):
        return f"ARRAY<(VOID|{_variant_schema_pattern(data_type.elementType)})>"
    if isinstance(data_type, StructType):
        fields = (
            f"{name}: {_variant_schema_pattern(data_type[name].dataType)}"
            for name in sorted(data_type.names)
        )
        return f"OBJECT<{', '.join(fields)}>"
    raise TypeError(f"no JSON rule for {data_type.simpleString()}")


def _is_fully_populated(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return forall(
            value, lambda element: _is_fully_populated(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        return reduce(
            and_,
            (
                _is_fully_populated(value[field.name], field.dataType)
                for field in data_type
            ),
        )
    return value.isNotNull()
