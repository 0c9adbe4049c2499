"""Detection of changed rows, and mapping them to the documents they affect.

A change is a row ``(feed, id, updated_at)``. It identifies the modified source row but carries no payload.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    map_contains_key,
    max_by,
    min_by,
)

from reelindex.functions.times import timestamp_literal
from reelindex.model import DocumentModel, Entity, Tables
from reelindex.operators.frames import is_small, union_all
from reelindex.operators.keys import aggregate_by_keys
from reelindex.operators.links import (
    join_by_member,
    join_by_root,
    select_links,
    select_members,
    select_roots,
)
from reelindex.operators.ordering import with_position
from reelindex.operators.sieve import prefilter_by_keys
from reelindex.schemas import UNPARSED_COLUMN
from reelindex.storage.scratch import materialize, with_known_size


@dataclass(frozen=True)
class TimeRange:
    """A time range from ``after`` (exclusive) to ``up_to`` (inclusive); ``None`` leaves that end unbounded."""

    after: datetime | None = None
    up_to: datetime | None = None

    def contains(self, timestamp: Column) -> Column:
        """Return a predicate that Spark pushes down to Parquet and JDBC scans. Null timestamps never match."""
        in_range = timestamp.isNotNull()
        if self.after is not None:
            in_range &= timestamp > timestamp_literal(self.after)
        if self.up_to is not None:
            in_range &= timestamp <= timestamp_literal(self.up_to)
        return in_range


def ranges_after_cursors(
    model: DocumentModel, cursors: Mapping[str, datetime]
) -> dict[str, TimeRange]:
    """Return the time range after each feed's cursor, or an unbounded range if the feed has no cursor."""
    return {feed: TimeRange(after=cursors.get(feed)) for feed in model.feeds}


def scan_changes(
    tables: Tables, model: DocumentModel, ranges: Mapping[str, TimeRange]
) -> DataFrame:
    """Return the changes of the given feeds, each filtered to its own time range."""
    scans = []
    for feed, time_range in ranges.items():
        entity = model.feeds[feed]
        changed_rows = tables[entity.table].filter(
            time_range.contains(col(entity.changed_at))
        )
        scans.append(
            changed_rows.select(lit(feed), entity.key, entity.changed_at).toDF(
                "feed", "id", "updated_at"
            )
        )
    return union_all(scans)


def has_invalid_timestamp(tables: Tables, entity: Entity) -> Column:
    """Return a predicate for rows whose change timestamp could not be parsed."""
    tracks_parse_errors = UNPARSED_COLUMN in tables[entity.table].columns
    return (
        map_contains_key(UNPARSED_COLUMN, entity.changed_at)
        if tracks_parse_errors
        else lit(False)
    )


def find_invalid_timestamp_changes(
    tables: Tables, model: DocumentModel, feeds: Iterable[str]
) -> list[DataFrame]:
    """Return the ``feed`` and ``id`` of rows with an unparseable timestamp, for each feed parsed from strings.

    A cursor cannot tell whether such a row was already processed, so every cycle that runs includes it.
    """
    invalid_changes = []
    for feed in feeds:
        entity = model.feeds[feed]
        if UNPARSED_COLUMN in tables[entity.table].columns:
            invalid_rows = tables[entity.table].filter(
                has_invalid_timestamp(tables, entity)
            )
            invalid_changes.append(
                invalid_rows.select(lit(feed), entity.key).toDF("feed", "id")
            )
    return invalid_changes


def compute_high_water_marks(changes: DataFrame) -> DataFrame:
    """Return the number of ``changes`` and the ``oldest`` and latest (``updated_at``) timestamps per ``feed``."""
    return changes.groupBy("feed").agg(
        count("*").alias("changes"),
        F.min("updated_at").alias("oldest"),
        F.max("updated_at").alias("updated_at"),
    )


def map_changes_to_roots(
    tables: Tables, model: DocumentModel, changes: DataFrame
) -> DataFrame:
    """Return ``(id, feed, changed_id)`` rows pairing a root id with changes to it or to a member in any role.

    Duplicate links produce duplicate rows, and the id may not exist in the root table.
    """
    root_changes = changes.filter(col("feed") == model.root.feed).select(
        "id", "feed", col("id").alias("changed_id")
    )
    mapped_changes = [root_changes]
    for relation in model.relations:
        if feed := relation.member.feed:
            changed_members = changes.filter(col("feed") == feed).select(
                col("id").alias("member_id")
            )
            all_links = select_links(tables, relation).filter(col("id").isNotNull())
            links = (
                all_links
                if is_small(changed_members)
                else prefilter_by_keys(all_links, changed_members)
            )
            links = join_by_member(links, changed_members, "left_semi", table=all_links)
            mapped_changes.append(
                links.select(
                    "id", lit(feed).alias("feed"), col("member_id").alias("changed_id")
                )
            )
    return union_all(mapped_changes)


def reached_by(feed: str, cycle: int = 0) -> str:
    """Return the name of the column flagging roots affected by ``feed`` in the current or a later ``cycle``."""
    return f"_reached_in_{cycle}_by_{feed}" if cycle else f"_reached_by_{feed}"


def flag_changed_root_ids(
    tables: Tables, model: DocumentModel, changes: DataFrame
) -> DataFrame:
    """Return each distinct non-null ``id`` from ``map_changes_to_roots``, with a ``reached_by`` flag per feed."""
    flags = (
        bool_or(col("feed") == feed).alias(reached_by(feed)) for feed in model.feeds
    )
    return aggregate_by_keys(
        map_changes_to_roots(tables, model, changes), ["id"], *flags
    )


def find_affected_roots(
    tables: Tables, model: DocumentModel, changes: DataFrame
) -> DataFrame:
    """Return one row per existing root that needs rebuilding, with the root's ``updated_at``.

    One column per feed, named after it, counts that feed's distinct changed rows that affect the root.
    """
    feed_counts = (count_if(col("feed") == feed).alias(feed) for feed in model.feeds)
    change_counts = (
        map_changes_to_roots(tables, model, with_known_size(changes))
        .distinct()
        .groupBy("id")
        .agg(*feed_counts)
    )
    roots = (
        tables[model.root.table]
        .select(model.root.key, model.root.changed_at)
        .toDF("id", "updated_at")
    )
    return roots.join(change_counts, "id")


def build_batch_manifest(changes: DataFrame, size: int = 500) -> DataFrame:
    """Split each feed's changes, oldest first, into batches of ``size`` and summarize each batch.

    ``splits_tie`` indicates that the next batch starts at this batch's ``high_water_mark``, so
    stopping here and resuming strictly after that timestamp would lose rows.
    """
    if size < 1:
        raise ValueError("a batch holds at least one change")
    numbered = with_position(changes, ["updated_at", "id"], group=["feed"])
    batches = numbered.groupBy(
        "feed", expr(f"(position - 1) DIV {size}").alias("batch_no")
    ).agg(
        count("*").alias("changes"),
        min_by("id", "position").alias("first_id"),
        max_by("id", "position").alias("last_id"),
        F.max("updated_at").alias("high_water_mark"),
        F.min("updated_at").alias("starts_at"),
    )
    next_batches = batches.select("feed", col("batch_no") - 1, "starts_at").toDF(
        "feed", "batch_no", "next_starts_at"
    )
    return (
        batches.join(next_batches, ["feed", "batch_no"], "left")
        .withColumn(
            "splits_tie", col("next_starts_at").eqNullSafe(col("high_water_mark"))
        )
        .drop("starts_at", "next_starts_at")
    )


def compute_rebuild_costs(tables: Tables, model: DocumentModel) -> DataFrame:
    """For each member (``feed``, ``id``), count the ``roots`` an edit would rebuild and their ``link_rows``."""
    all_links = union_all(
        select_links(tables, relation).select("id") for relation in model.relations
    )
    link_counts = all_links.groupBy("id").agg(count("*").alias("size"))
    link_counts = materialize(
        link_counts.join(select_roots(tables, model).select("id"), "id")
    )

    costs = []
    for relation in model.relations:
        links = select_links(tables, relation)
        root_member_pairs = join_by_root(
            links.select("id", "member_id").distinct(), link_counts, table=links
        )
        totals = root_member_pairs.groupBy("member_id").agg(
            count("*").alias("roots"), F.sum("size").alias("link_rows")
        )
        members = (
            select_members(tables, relation)
            .join(totals, "member_id", "left")
            .fillna(0, ["roots", "link_rows"])
        )
        feed = lit(relation.member.feed).alias("feed")
        costs.append(
            members.select(feed, col("member_id").alias("id"), "roots", "link_rows")
        )
    return union_all(costs)
