"""Reconciliation checks that diagnose differences between a collection and its source."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from reelindex.functions.times import micros_between
from reelindex.model import DocumentModel, Relation, Tables
from reelindex.operators.frames import union_all
from reelindex.operators.keys import digest
from reelindex.operators.links import (
    has_listed_role,
    join_by_member,
    join_by_root,
    select_links,
    select_members,
    select_roots,
)
from reelindex.operators.ordering import with_preceding_max
from reelindex.operators.skew import salted_join
from reelindex.schemas import TEXT


def compare_collections(
    stored: DataFrame, rebuilt: DataFrame, ignore_list_order: bool = False
) -> DataFrame:
    """Return one row per ``id`` that differs between two collections.

    ``status`` is ``missing`` (only in ``rebuilt``), ``leftover`` (only in ``stored``) or ``stale``. For a
    stale document, ``fields`` lists the differing columns, sorted. Comparisons are null-safe. Strings
    and string arrays are compared by SHA-256 hash to avoid shuffling the full documents.
    """

    def to_comparable(field: StructField) -> Column:
        column = col(field.name)
        data_type = field.dataType
        column = (
            sort_array(column)
            if ignore_list_order and isinstance(data_type, ArrayType)
            else column
        )
        types_match = (
            stored.schema[field.name].dataType.simpleString()
            == data_type.simpleString()
        )
        return (
            digest(column)
            if types_match and _is_string_or_string_array(data_type)
            else column
        ).alias(field.name)

    fields = sorted(
        (field for field in rebuilt.schema if field.name != "id"),
        key=lambda field: field.name,
    )
    names = [field.name for field in fields]
    values = list(map(to_comparable, fields))
    differing_fields = [
        when(~col(f"old.{name}").eqNullSafe(col(f"new.{name}")), name) for name in names
    ]
    old_id, new_id = col("old.id"), col("new.id")
    old = stored.select("id", *values).alias("old")
    new = rebuilt.select("id", *values).alias("new")
    joined = old.join(new, old_id == new_id, "full")
    return joined.select(
        coalesce(old_id, new_id).alias("id"),
        when(old_id.isNull(), "missing")
        .when(new_id.isNull(), "leftover")
        .otherwise("stale")
        .alias("status"),
        when(old_id == new_id, array_compact(array(*differing_fields)))
        .otherwise(array())
        .alias("fields"),
    ).filter((col("status") != "stale") | (size("fields") > 0))


def detect_collection_drift(
    stored: DataFrame, rebuilt: DataFrame, roots: DataFrame
) -> DataFrame:
    """Compare a stored collection with rebuilt documents, ignoring the order within lists.

    A stored document absent from ``rebuilt`` is ``unloadable`` if its ``id`` is in ``roots``, or an
    ``orphan`` if it is no longer in the source. The output otherwise matches ``compare_collections``.
    """
    source_ids = roots.select("id", lit("unloadable").alias("cause"))
    drift = compare_collections(stored, rebuilt, ignore_list_order=True).join(
        source_ids, "id", "left"
    )
    status = when(
        col("status") == "leftover", coalesce("cause", lit("orphan"))
    ).otherwise(col("status"))
    return drift.select("id", status.alias("status"), "fields")


def summarize_link_issues(tables: Tables, model: DocumentModel) -> DataFrame:
    """Count ``links`` and the distinct ``roots`` they reference, per ``link_table`` and ``issue``.

    Each link is assigned the first issue that applies: ``null_id``, ``absent_root``, ``absent_member``,
    ``other_role``, ``repeated`` (a duplicate of a valid link) or ``ok``.
    """
    classified = union_all(
        _classify_links(tables, model, relation) for relation in model.relations
    )
    return classified.groupBy("link_table", "issue").agg(
        F.sum("links").alias("links"), count_distinct("id").alias("roots")
    )


def _classify_links(
    tables: Tables, model: DocumentModel, relation: Relation
) -> DataFrame:
    links = select_links(tables, relation)
    link_counts = links.groupBy("id", "member_id", "role").agg(
        count("*").alias("copies")
    )
    roots = select_roots(tables, model).select("id", lit(True).alias("has_root"))
    members = select_members(tables, relation).select(
        "member_id", lit(True).alias("has_member")
    )
    joined = join_by_member(
        join_by_root(link_counts, roots, "left", table=links),
        members,
        "left",
        table=links,
    )
    issue = (
        when(col("id").isNull() | col("member_id").isNull(), "null_id")
        .when(col("has_root").isNull(), "absent_root")
        .when(col("has_member").isNull(), "absent_member")
        .when(~has_listed_role(relation), "other_role")
    )
    first_and_duplicate_counts = array(
        struct(
            coalesce(issue, lit("ok")).alias("issue"),
            lit(1).cast("long").alias("links"),
        ),
        struct(
            coalesce(issue, lit("repeated")).alias("issue"),
            (col("copies") - 1).alias("links"),
        ),
    )
    issue_counts = joined.select(
        lit(relation.link_table).alias("link_table"),
        "id",
        inline(first_and_duplicate_counts),
    )
    return issue_counts.filter(col("links") > 0)


def late_changes(records: DataFrame) -> DataFrame:
    """Return changes that first arrived after their feed had already seen an equal or newer ``updated_at``.

    A strict timestamp cursor would skip them. ``cursor_at`` is the cursor on arrival, and ``behind_micros`` the lag.
    """
    changes = records.groupBy("feed", "id", "updated_at").agg(
        F.min("received_at").alias("arrived_at")
    )
    # Simultaneous arrivals don't make each other late, so the cursor advances once per arrival time.
    latest_per_arrival = changes.groupBy("feed", "arrived_at").agg(
        F.max("updated_at").alias("newest")
    )
    cursors = with_preceding_max(
        latest_per_arrival, col("newest"), ["arrived_at"], ["feed"], "cursor_at"
    )
    arrivals = records.withColumnRenamed("received_at", "arrived_at")
    with_cursor = salted_join(
        changes, cursors, ["feed", "arrived_at"], spread_by="id", skewed_like=arrivals
    )
    late_df = with_cursor.filter(col("updated_at") <= col("cursor_at"))
    lag_micros = micros_between(col("updated_at"), col("cursor_at"))
    return late_df.select(
        "feed",
        "id",
        "updated_at",
        "arrived_at",
        "cursor_at",
        lag_micros.alias("behind_micros"),
    )


def compute_overlap_coverage(
    late_df: DataFrame, overlaps: Sequence[timedelta]
) -> DataFrame:
    """Count the ``late_changes`` ``recovered`` by polling with each overlap (lookback window), per feed."""
    overlap_seconds = [int(overlap.total_seconds()) for overlap in overlaps]
    outcomes = (
        expr(
            f"struct({seconds}L AS overlap_seconds, count_if(behind_micros < {seconds * 1_000_000}) AS recovered)"
        )
        for seconds in overlap_seconds
    )
    feed_stats = late_df.groupBy("feed").agg(
        count("*").alias("late_changes"), array(*outcomes).alias("outcomes")
    )
    return feed_stats.select("feed", "late_changes", inline("outcomes"))


def find_lost_updates(actions: DataFrame) -> DataFrame:
    """Return actions that are applied after a more recently built action on the same document.

    ``is_last`` flags the harmful cases: no later action follows, so the stale content persists.
    """
    actions = actions.select("action_id", "doc_id", "built_at").distinct()
    build_version = struct("built_at", "action_id")
    with_newest_prior = with_preceding_max(
        actions, build_version, ["action_id"], ["doc_id"], "rival"
    )
    out_of_order = with_newest_prior.filter(col("built_at") < col("rival.built_at"))
    last_actions = actions.groupBy("doc_id").agg(
        F.max("action_id").alias("action_id"), lit(True).alias("is_last")
    )
    return out_of_order.join(last_actions, ["doc_id", "action_id"], "left").select(
        "action_id",
        "doc_id",
        "built_at",
        col("rival.action_id").alias("newer_action_id"),
        col("rival.built_at").alias("newer_built_at"),
        col("is_last").isNotNull().alias("is_last"),
    )


def _is_string_or_string_array(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_string_or_string_array(field.dataType) for field in data_type)
    return (
        _is_string_or_string_array(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else data_type == TEXT
    )
