"""Streaming jobs, each of which replays a stored log from start to finish."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelindex.catalogue import FILM_SEARCH_MAPPING, FILM_MODEL
from reelindex.concurrency import run_concurrently
from reelindex.operators.actions import SET_BY_COLUMN
from reelindex.plans.inputs import load_catalogue_analyzer, create_empty_index, table
from reelindex.search.facets import count_by_bucket, create_facet_totals
from reelindex.sources.parquet import ParquetSource
from reelindex.storage.scratch import new_scratch_path
from reelindex.streaming.alerts import SearchAlerts
from reelindex.streaming.monitors import FeedActivity, LatestChanges
from reelindex.streaming.runner import replay
from reelindex.streaming.sync import apply_actions, sync_changes
from reelindex.sync.bulk import BulkTarget
from reelindex.sync.collection import Collection
from reelindex.sync.service import ChangeConsumer


def stream_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and upsert the films affected by streamed change records, and return the full collection."""
    return _run_streaming_sync(spark, data_dir).documents.read()


def stream_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the search index incrementally during a streaming sync and return its term statistics."""
    index = create_empty_index(spark, data_dir, FILM_SEARCH_MAPPING.top_level)
    _run_streaming_sync(spark, data_dir, [index.follow])
    return index.frequencies.read()


def stream_genre_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the genre counts incrementally during a streaming sync and return the counts before and after."""
    facet_totals = create_facet_totals(
        spark, new_scratch_path(spark, "facet"), "genres_names"
    )
    _run_streaming_sync(spark, data_dir, [facet_totals.follow])
    counts_before = count_by_bucket(
        table(spark, data_dir, "movie_docs"), "genres_names"
    ).toDF("genre_name", "documents_before")
    return counts_before.join(
        facet_totals.read().toDF("genre_name", "documents_after"), "genre_name", "full"
    ).fillna(0)


def stream_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact duplicate and late change records into one stored entry per changed row."""
    latest_changes = LatestChanges(spark, new_scratch_path(spark, "latest-changes"))
    latest_changes.job(_replay_as_stream(spark, data_dir, "change_feed")).drain(
        new_scratch_path(spark, "progress")
    )
    return latest_changes.entries.read()


def stream_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics per feed: record count, late records, maximum delay and high-water mark."""
    activity = FeedActivity(spark, new_scratch_path(spark, "feed-activity"))
    activity.job(_replay_as_stream(spark, data_dir, "change_feed")).drain(
        new_scratch_path(spark, "progress")
    )
    return activity.hours.read()


def stream_bulk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed update actions, which may arrive out of order, and return the full collection."""
    target = BulkTarget.in_folder(
        spark, FILM_MODEL, new_scratch_path(spark, "bulk"), any_order=True
    )
    target.documents.replace(
        table(spark, data_dir, "movie_docs").withColumn(SET_BY_COLUMN, lit(None))
    )
    apply_actions(_replay_as_stream(spark, data_dir, "bulk_actions"), target).drain(
        new_scratch_path(spark, "progress")
    )
    return (
        target.documents.read()
        .withColumn("last_action_id", col(f"{SET_BY_COLUMN}.id"))
        .drop(SET_BY_COLUMN)
    )


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per saved search and document when a streamed action makes the document match."""
    search_alerts = SearchAlerts(
        spark,
        new_scratch_path(spark, "alerts"),
        FILM_MODEL,
        FILM_SEARCH_MAPPING,
        load_catalogue_analyzer(spark, data_dir),
    )
    job = search_alerts.job(
        _replay_as_stream(spark, data_dir, "bulk_actions"),
        table(spark, data_dir, "search_requests"),
    )
    job.drain(new_scratch_path(spark, "progress"))
    return search_alerts.alerts.read()


def _replay_as_stream(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    return replay(table(spark, data_dir, log), new_scratch_path(spark, "arrivals"))


def _run_streaming_sync(
    spark: SparkSession, data_dir: str, followers: Sequence[ChangeConsumer] = ()
) -> Collection:
    source = ParquetSource(spark, data_dir)
    base_path = new_scratch_path(spark, "sync")
    collection = Collection(
        spark, FILM_MODEL, f"{base_path}/documents", f"{base_path}/quarantine"
    )

    def seed_collection() -> None:
        collection.documents.replace(source.read("movie_docs"))
        for consumer in followers:
            consumer(collection.documents)

    _, change_stream = run_concurrently(
        spark,
        [seed_collection, lambda: _replay_as_stream(spark, data_dir, "change_feed")],
    )
    sync_changes(change_stream, source, collection, followers).drain(
        f"{base_path}/progress"
    )
    return collection
