"""Validate built documents before they are stored. Invalid rows are reported and never fail a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    create_map,
    exists,
    isnull,
    lit,
    size,
    sort_array,
    when,
)

from reelindex.model import DocumentModel, Relation, Tables
from reelindex.operators.frames import union_all
from reelindex.operators.links import (
    has_listed_role,
    join_by_member,
    join_by_root,
    select_links,
    select_members,
    select_roots,
)
from reelindex.schemas import RAW_VALUES, UNPARSED_COLUMN
from reelindex.storage.scratch import with_known_size


def rejection_reasons(model: DocumentModel) -> Column:
    """Return a document's null required fields, followed by ``<list>.name`` for each list with a null member name."""
    missing_fields = [when(col(field).isNull(), field) for field in model.required]
    missing_names = [
        when(exists(f"{name}.name", isnull), f"{name}.name") for name in model.lists
    ]
    return array_compact(array(*missing_fields, *missing_names))


def is_valid(model: DocumentModel) -> Column:
    """Return a predicate for documents with no rejection reasons."""
    return size(rejection_reasons(model)) == 0


def unparsed_values(df: DataFrame) -> Column:
    """Return a map of field to raw text for values that failed to parse; empty if no parsing was needed."""
    return (
        col(UNPARSED_COLUMN)
        if UNPARSED_COLUMN in df.columns
        else create_map().cast(RAW_VALUES)
    )


def is_storable(model: DocumentModel, documents: DataFrame) -> Column:
    """Return a predicate for ``documents`` that are valid and have no unparsed root values."""
    return is_valid(model) & (size(unparsed_values(documents)) == 0)


def nameless_member_ids(model: DocumentModel) -> Column:
    """Return the sorted, distinct ids of a document's members with a null name, i.e. the source rows to fix."""
    nameless_members = F.filter(
        concat(*model.lists), lambda member: member["name"].isNull()
    )
    return sort_array(array_distinct(nameless_members["id"]))


def find_invalid_roots(tables: Tables, model: DocumentModel) -> DataFrame:
    """Return the ``id`` of every root whose document would be rejected, without building any documents."""
    roots = select_roots(tables, model)
    invalid_dfs = [roots.filter(col(field).isNull()) for field in model.required]
    invalid_dfs += [
        _get_nameless_member_links(tables, relation) for relation in model.relations
    ]
    return roots.select("id").join(
        union_all(df.select("id") for df in invalid_dfs).distinct(), "id", "left_semi"
    )


def find_blocking_members(tables: Tables, model: DocumentModel) -> DataFrame:
    """Return each nameless member (``table_name``, ``id``) that invalidates documents, with its ``blocked`` count."""
    count_dfs = []
    for relation in model.relations:
        links = (
            _get_nameless_member_links(tables, relation)
            .select("id", "member_id")
            .distinct()
        )
        blocked = (
            join_by_root(links, select_roots(tables, model).select("id"), "left_semi")
            .groupBy("member_id")
            .count()
        )
        count_dfs.append(
            blocked.select(lit(relation.member.table), "*").toDF(
                "table_name", "id", "blocked"
            )
        )
    return union_all(count_dfs)


def _get_nameless_member_links(tables: Tables, relation: Relation) -> DataFrame:
    nameless_members = with_known_size(
        select_members(tables, relation).filter(col("name").isNull())
    )
    return join_by_member(
        select_links(tables, relation).filter(has_listed_role(relation)),
        nameless_members,
        "left_semi",
    )
