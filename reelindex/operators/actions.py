"""Validation of raw upsert actions against the strict schema, and merging them into documents.

An action is a row with an ``action_id`` that defines its order, a target ``doc_id`` and a JSON
string ``doc`` containing a subset of the document's fields.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    map_contains_key,
    map_keys,
    size,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructType

from reelindex.functions import strict_json
from reelindex.functions.literals import string_array_literal
from reelindex.model import DocumentModel
from reelindex.operators.frames import with_optimizer_barrier
from reelindex.schemas import LONG, extend_schema, record

# Records the action that last set each field, in collections that accept out-of-order actions.
SET_BY_COLUMN = "_set_by"


def validate_actions(actions: DataFrame, model: DocumentModel) -> DataFrame:
    """Add each action's ``status``, the fields it ``supplied`` and their typed ``values``.

    The status is the first that applies: ``malformed`` (not exactly one JSON object),
    ``unknown_field`` (at the top level or in a nested list), ``bad_value`` or ``ok``.
    """
    parsed_json = col("_members")
    nullable_fields = set(model.fields) - set(model.required)
    values = []
    matches_schema = (
        size(array_except("supplied", string_array_literal(model.schema.names))) == 0
    )
    for field in model.schema:
        value = parsed_json[field.name]
        values.append(strict_json.cast_variant(value, field.dataType).alias(field.name))
        skip_type_check = (
            strict_json.is_null(value)
            if field.name in nullable_fields
            else ~array_contains("supplied", field.name)
        )
        matches_schema &= skip_type_check | strict_json.has_type(
            value, col(f"values.{field.name}"), field.dataType
        )
    status = (
        when(parsed_json.isNull(), "malformed")
        .when(matches_schema, "ok")
        .when(
            size(strict_json.find_undeclared_keys(parsed_json, model.schema)) > 0,
            "unknown_field",
        )
        .otherwise("bad_value")
    )
    typed_actions = with_parsed_json(actions).withColumns(
        {"supplied": map_keys(parsed_json), "values": struct(*values)}
    )
    return typed_actions.withColumn("status", with_optimizer_barrier(status)).drop(
        "_members"
    )


def with_parsed_json(df: DataFrame, json_column: str = "doc") -> DataFrame:
    """Add a ``_members`` column containing the parsed JSON object, or null if it cannot be parsed."""
    return df.withColumn(
        "_members", with_optimizer_barrier(strict_json.parse_object(col(json_column)))
    )


def undeclared_field_report(actions: DataFrame, schema: StructType) -> DataFrame:
    """Return the action count, document count and earliest ``built_at`` for each undeclared field."""
    undeclared_keys = inline(strict_json.find_undeclared_keys(col("_members"), schema))
    occurrences = (
        with_parsed_json(actions)
        .select("action_id", "doc_id", "built_at", undeclared_keys)
        .distinct()
    )
    return occurrences.groupBy("parent", "field_name").agg(
        count("*").alias("actions"),
        count_distinct("doc_id").alias("documents"),
        F.min("built_at").alias("first_built_at"),
    )


def extract_numeric_field(actions: DataFrame, field: str) -> DataFrame:
    """Return the input format (``form``) and value of a numeric ``field`` for each action that supplies it."""
    value = col("_members")[field]
    actions_with_field = with_parsed_json(actions).filter(
        map_contains_key("_members", field)
    )
    return actions_with_field.select(
        "action_id",
        strict_json.classify_number_format(value).alias("form"),
        strict_json.to_number(value).alias(field),
    ).distinct()


def tracking_schema(schema: StructType, action_id_type: DataType = LONG) -> StructType:
    """Extend a document schema with the tracking column needed to merge out-of-order actions."""
    return extend_schema(
        schema, **{SET_BY_COLUMN: record(**dict.fromkeys(schema.names, action_id_type))}
    )


def merge_actions(
    stored: DataFrame, validated_actions: DataFrame, model: DocumentModel
) -> DataFrame:
    """Apply the valid actions as upserts and return only the documents they target.

    Each field takes its value from the highest ``action_id`` that supplies it, including explicit nulls,
    and is otherwise unchanged. If ``stored`` has the ``tracking_schema``, a field set by a higher
    ``action_id`` in an earlier batch is also unchanged. Every action counts as supplying ``id``.

    Actions are combined with partial aggregation, so a hot document shuffles only one row per task.
    """
    fields = [name for name in model.schema.names if name != "id"]

    def action_id_if_supplied(name: str) -> str:
        return (
            "action_id"
            if name == "id"
            else f"if(array_contains(supplied, '{name}'), action_id, NULL)"
        )

    def merge_field(name: str) -> Column:
        should_overwrite = f"coalesce(_by.`{name}` > {SET_BY_COLUMN}.`{name}`, _by.`{name}` IS NOT NULL)"
        return expr(f"if({should_overwrite}, _new.`{name}`, `{name}`)")

    patches = (
        validated_actions.filter("status = 'ok'")
        .groupBy(col("doc_id").alias("id"))
        .agg(
            _build_struct(
                fields,
                lambda name: f"max_by(values.`{name}`, {action_id_if_supplied(name)})",
            ).alias("_new"),
            _build_struct(
                model.schema.names, lambda name: f"max({action_id_if_supplied(name)})"
            ).alias("_by"),
        )
    )
    joined = patches.join(stored, "id", "left")
    if SET_BY_COLUMN not in stored.columns:
        joined = joined.withColumn(
            SET_BY_COLUMN, lit(None).cast(patches.schema["_by"].dataType)
        )
    set_by = _build_struct(
        model.schema.names,
        lambda name: f"greatest(_by.`{name}`, {SET_BY_COLUMN}.`{name}`)",
    )
    return joined.withColumns(
        {**{name: merge_field(name) for name in fields}, SET_BY_COLUMN: set_by}
    ).select(*stored.columns)


def _build_struct(names: Sequence[str], expression_for: Callable[[str], str]) -> Column:
    return expr(
        f"struct({', '.join(f'{expression_for(name)} AS `{name}`' for name in names)})"
    )
