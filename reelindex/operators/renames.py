"""Propagate member name changes to stored documents without reading the link tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from reelindex.model import DocumentModel, Relation, Tables
from reelindex.operators.denormalize import with_name_fields
from reelindex.operators.frames import union_all
from reelindex.operators.links import join_by_member, select_members
from reelindex.storage.scratch import with_known_size


def patch_member_names(
    documents: DataFrame, tables: Tables, model: DocumentModel
) -> DataFrame:
    """Correct outdated member names and return only the affected documents, with a ``patched`` member count.

    List order and membership are preserved, and every ``*_names`` field is recomputed. A member that is
    missing from the source, or has a null name there, keeps its stored name.
    """
    outdated = union_all(
        _find_outdated_members(documents, tables, relation)
        for relation in model.relations
    )
    corrections_per_list = (
        sort_array(
            collect_list(when(col("list_name") == name, struct("at", "name")))
        ).alias(name)
        for name in model.lists
    )
    corrections = outdated.groupBy("id").agg(
        count("*").cast("int").alias("patched"),
        struct(*corrections_per_list).alias("corrections"),
    )
    joined = documents.join(with_known_size(corrections), "id")
    patched = joined.withColumns(
        {
            name: _apply_name_corrections(col(name), col("corrections")[name])
            for name in model.lists
        }
    )
    return with_name_fields(patched, model).select(*documents.columns, "patched")


def _find_outdated_members(
    documents: DataFrame, tables: Tables, relation: Relation
) -> DataFrame:
    """Return each outdated member's current ``name``, with its list (``list_name``) and array index (``at``)."""
    lists = documents.unpivot("id", list(relation.lists), "list_name", "members")
    embedded = lists.select(
        "id", "list_name", posexplode("members").alias("at", "member")
    )
    current_names = select_members(tables, relation).filter(col("name").isNotNull())
    joined = join_by_member(
        embedded.withColumn("member_id", col("member.id")), current_names
    )
    return joined.filter("NOT member.name <=> name").select(
        "id", "list_name", "at", "name"
    )


def _apply_name_corrections(members: Column, corrections: Column) -> Column:
    """Apply corrections sorted by index. They are null-padded to align with ``members``, which avoids lookups."""

    def left_pad_correction(correction: Column, index: Column) -> Column:
        gap = correction["at"] - coalesce(get(corrections, index - 1)["at"] + 1, lit(0))
        return concat(
            array_repeat(lit(None).cast("string"), gap), array(correction["name"])
        )

    def update_name(member: Column, name: Column) -> Column:
        return member.withField("name", coalesce(name, member["name"]))

    return zip_with(
        members, flatten(transform(corrections, left_pad_correction)), update_name
    )
