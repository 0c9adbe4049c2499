"""Select and join a model's tables under standard column names, so that operators are schema-agnostic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from reelindex.model import DocumentModel, Relation, Tables
from reelindex.operators.frames import is_small
from reelindex.operators.keys import has_string_ids, unpack_id, with_packed_ids
from reelindex.operators.skew import salted_join


def select_roots(
    tables: Tables, model: DocumentModel, *extra_cols: Column
) -> DataFrame:
    """Select ``id``, the document's scalar fields and any ``extra_cols`` from the root table."""
    fields = (
        f"`{column}` AS `{field}`"
        for field, column in {"id": model.root.key, **model.fields}.items()
    )
    return tables[model.root.table].select(*map(expr, fields), *extra_cols)


def select_members(
    tables: Tables, relation: Relation, *extra_cols: Column
) -> DataFrame:
    """Select ``member_id``, ``name`` and any ``extra_cols`` from a relation's member table."""
    key = col(relation.member.key).alias("member_id")
    name = col(relation.name_column).alias("name")
    return tables[relation.member.table].select(key, name, *extra_cols)


def select_links(tables: Tables, relation: Relation) -> DataFrame:
    """Select a relation's links, unfiltered, as ``(id, member_id, role)``, where ``id`` is the root id."""
    role = relation.role_column or lit(None).cast("string")
    links = tables[relation.link_table].select(
        relation.root_ref, relation.member_ref, role
    )
    return links.toDF("id", "member_id", "role")


def join_by_member(
    links: DataFrame,
    lookup: DataFrame,
    how: str = "inner",
    table: DataFrame | None = None,
) -> DataFrame:
    """Join links to a lookup with one row per ``member_id``, salting hot members.

    If the links were derived from a link ``table``, hot keys are detected on that table instead.
    """
    return salted_join(
        links, lookup, "member_id", how, spread_by="id", skewed_like=table
    )


def join_by_root(
    links: DataFrame,
    lookup: DataFrame,
    how: str = "inner",
    table: DataFrame | None = None,
) -> DataFrame:
    """Like ``join_by_member``, for a lookup with one row per root ``id``."""
    return salted_join(
        links, lookup, "id", how, spread_by="member_id", skewed_like=table
    )


def get_valid_links(
    tables: Tables, model: DocumentModel, relation: Relation
) -> DataFrame:
    """Return the distinct ``(id, member_id)`` pairs whose root and member both exist, regardless of role."""
    links = select_links(tables, relation)
    roots = select_roots(tables, model).select("id")
    members = select_members(tables, relation).select("member_id")
    if is_small(members) or not has_string_ids([links, roots, members]):
        pairs = join_by_root(links.select("id", "member_id"), roots, "left_semi")
        return (
            join_by_member(pairs, members, "left_semi", table=links)
            .select("id", "member_id")
            .distinct()
        )
    links, roots, members = map(
        with_packed_ids, (links.select("id", "member_id"), roots, members)
    )
    # Use inner joins: Spark would push a semi-join below the packing and shuffle the unpacked strings.
    pairs = join_by_member(join_by_root(links, roots), members, table=links).distinct()
    return pairs.select(
        *(unpack_id(col(column)).alias(column) for column in links.columns)
    )


def has_role(role: str | None) -> Column:
    """Return a predicate for links with exactly this role; ``None`` matches every link."""
    return lit(True) if role is None else col("role") == role


def has_listed_role(relation: Relation) -> Column:
    """Return a predicate for links whose role maps to one of the document's lists. Never evaluates to null."""
    if relation.role_column is None:
        return lit(True)
    return col("role").isNotNull() & col("role").isin(*relation.lists.values())
