"""Reports on pending changes, their fan-out and their latency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from reelindex.catalogue import FILM_FEED, FILM_MODEL, GENRE_FEED, PERSON_FEED
from reelindex.operators import audits, changes, edits, sketches
from reelindex.operators.ordering import with_position
from reelindex.plans.inputs import load_film_tables, table
from reelindex.storage.cursors import CursorStore, read_cursors
from reelindex.storage.keyed_table import KeyedTable
from reelindex.storage.scratch import new_scratch_path


def change_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films, persons and genres changed since their feed's cursor, numbered oldest first per feed."""
    return with_position(
        _scan_pending_changes(spark, data_dir), ["updated_at", "id"], group=["feed"]
    )


def sync_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's pending change count with its oldest and newest timestamps."""
    return changes.compute_high_water_marks(
        _scan_pending_changes(spark, data_dir)
    ).withColumnRenamed("updated_at", "newest")


def change_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a backfill manifest that splits each feed into 500-row batches and marks safe checkpoint boundaries."""
    all_changes = changes.scan_changes(
        load_film_tables(spark, data_dir),
        FILM_MODEL,
        changes.ranges_after_cursors(FILM_MODEL, {}),
    )
    batches = changes.build_batch_manifest(all_changes)
    manifest = KeyedTable(
        spark,
        new_scratch_path(spark, "manifest"),
        batches.schema,
        key=("feed", "batch_no"),
    )
    manifest.replace(batches)
    return manifest.read()


def advance_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the saved cursors to the latest change records and return each feed's old and new cursor."""
    saved_cursors = table(spark, data_dir, "sync_cursors")
    change_records = table(spark, data_dir, "change_feed")
    store = CursorStore(spark, new_scratch_path(spark, "cursors"))
    store.table.replace(saved_cursors)
    store.advance(change_records)

    old_cursors = saved_cursors.withColumnRenamed("updated_at", "old_cursor")
    new_records = change_records.join(old_cursors, "feed", "left").filter(
        "old_cursor IS NULL OR updated_at > old_cursor"
    )
    change_counts = new_records.groupBy("feed").agg(
        count_distinct("id", "updated_at").alias("new_changes")
    )
    cursor_updates = (
        store.table.read()
        .join(old_cursors, "feed", "left")
        .join(change_counts, "feed", "left")
        .fillna({"new_changes": 0})
    )
    return cursor_updates.select(
        "feed", "old_cursor", col("updated_at").alias("new_cursor"), "new_changes"
    )


def affected_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films that the next sync cycle will rebuild, with the reasons for each rebuild."""
    return changes.find_affected_roots(
        load_film_tables(spark, data_dir),
        FILM_MODEL,
        _scan_pending_changes(spark, data_dir),
    ).select(
        "id",
        "updated_at",
        (col(FILM_FEED) > 0).alias("film_changed"),
        col(PERSON_FEED).alias("changed_persons"),
        col(GENRE_FEED).alias("changed_genres"),
    )


def change_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of updating each person or genre, in films rebuilt and link rows read."""
    return changes.compute_rebuild_costs(
        load_film_tables(spark, data_dir), FILM_MODEL
    ).withColumnRenamed("roots", "films")


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving changes, whose timestamp was at or before their feed's cursor on arrival."""
    return audits.late_changes(table(spark, data_dir, "change_feed"))


def overlap_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late changes per feed that an overlap window of one minute, hour, day or week would recover."""
    overlaps = [
        timedelta(minutes=1),
        timedelta(hours=1),
        timedelta(days=1),
        timedelta(weeks=1),
    ]
    return audits.compute_overlap_coverage(
        audits.late_changes(table(spark, data_dir, "change_feed")), overlaps
    )


def classify_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document affected by pending source edits as created, updated, no-op or rejected."""
    return edits.preview_edits(
        load_film_tables(spark, data_dir),
        FILM_MODEL,
        table(spark, data_dir, "source_edits"),
    )


def approx_rebuild_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct films affected by each day's change records, for sync capacity planning."""
    daily_volume = sketches.estimate_daily_affected_roots(
        load_film_tables(spark, data_dir),
        FILM_MODEL,
        table(spark, data_dir, "change_feed"),
    )
    return daily_volume.withColumnRenamed("approx_roots", "approx_films")


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per feed, for tuning the polling overlap window."""
    return sketches.estimate_delay_quantiles(table(spark, data_dir, "change_feed"))


def _scan_pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    cursors = read_cursors(table(spark, data_dir, "sync_cursors"), FILM_MODEL.feeds)
    return changes.scan_changes(
        load_film_tables(spark, data_dir),
        FILM_MODEL,
        changes.ranges_after_cursors(FILM_MODEL, cursors),
    )
