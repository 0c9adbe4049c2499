"""Streaming jobs recover from failures without losing or duplicating data."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from reelindex.catalogue import FILM_SEARCH_MAPPING, FILM_MODEL
from reelindex.functions.analysis import LOWERCASE_ANALYZER
from reelindex.operators.skew import salted_join
from reelindex.schemas import (
    BULK_ACTION_SCHEMA,
    CHANGE_RECORD_SCHEMA,
    SEARCH_REQUEST_SCHEMA,
)
from reelindex.search.facets import create_facet_totals
from reelindex.streaming.alerts import SearchAlerts
from reelindex.streaming.monitors import LatestChanges
from reelindex.streaming.runner import StreamJob, read_parquet_stream, replay
from reelindex.streaming.sync import sync_changes
from reelindex.sync.collection import Collection
from tests.small_catalogue import LOADED_AT, EditableSource, later
from tests.support import index_by_key, create_df, spark_settings


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends one file of change records and returns a stream over all files written."""

    def append_records(*records):
        df = create_df(
            spark,
            CHANGE_RECORD_SCHEMA,
            [(feed, key, updated_at, LOADED_AT) for feed, key, updated_at in records],
        )
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / "arrivals"))
        return read_parquet_stream(
            spark, str(tmp_path / "arrivals"), CHANGE_RECORD_SCHEMA, files_per_batch=1
        )

    return append_records


def drain_with_crash_and_restart(job, checkpoint_dir):
    """Fail the job after the next micro-batch is written but before it is committed, then restart it."""

    def handle_and_crash(batch_df):
        job.handle(batch_df)
        raise RuntimeError("crash")

    with pytest.raises(StreamingQueryException, match="crash"):
        replace(job, handle=handle_and_crash).drain(checkpoint_dir)
    job.drain(checkpoint_dir)


def test_replay_delivers_all_rows_in_multiple_micro_batches(spark, tmp_path):
    batches = []
    job = StreamJob(
        replay(spark.range(90), str(tmp_path / "arrivals")),
        lambda batch_df: batches.append(batch_df.collect()),
    )
    query = job.start(str(tmp_path / "progress"), every=timedelta(milliseconds=10))
    query.processAllAvailable()
    query.stop()
    assert len(batches) == 3
    assert sorted(row.id for batch in batches for row in batch) == list(range(90))


def test_restarted_sync_reprocesses_only_uncommitted_batch(spark, tmp_path, arrive):
    source = EditableSource(spark)
    checkpoint_dir = str(tmp_path / "progress")
    collection = Collection(
        spark, FILM_MODEL, str(tmp_path / "documents"), str(tmp_path / "quarantine")
    )
    facet = create_facet_totals(spark, str(tmp_path / "facet"), "genres_names")
    sync_changes(
        arrive(("genre_data", "g2", LOADED_AT)), source, collection, [facet.follow]
    ).drain(checkpoint_dir)
    committed_version = collection.documents.version

    source.edit("genre", "g1", name="Tragedy")
    source.outages = 2
    late_changes_df = arrive(
        ("genre_data", "g1", later(days=-999)), ("award_data", "f3", LOADED_AT)
    )
    drain_with_crash_and_restart(
        sync_changes(late_changes_df, source, collection, [facet.follow]),
        checkpoint_dir,
    )
    assert index_by_key(
        collection.documents.written_after(committed_version)
    ).keys() == {"f1", "f4"}
    assert dict(facet.read().collect()) == {"Tragedy": 2, "Sci-Fi": 2}


def test_replayed_batch_is_counted_once(spark, tmp_path, arrive):
    latest_changes = LatestChanges(spark, str(tmp_path / "latest"))
    checkpoint_dir = str(tmp_path / "progress")
    newer_record = ("films", "f1", later(days=2))
    older_record = ("films", "f1", later(days=1))
    latest_changes.job(arrive(newer_record)).drain(checkpoint_dir)
    drain_with_crash_and_restart(
        latest_changes.job(arrive(newer_record, older_record)), checkpoint_dir
    )
    assert latest_changes.entries.read().collect() == [(*newer_record, LOADED_AT, 2, 3)]


def test_alerts_distribute_hot_term_and_count_replayed_batch_once(
    spark, tmp_path, monkeypatch
):
    largest_partition_fractions = []

    def salted_join_spy(*args, **kwargs):
        joined_df = salted_join(*args, **kwargs)
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        largest_partition_fractions.append(max(partition_sizes) / sum(partition_sizes))
        return joined_df

    monkeypatch.setattr("reelindex.streaming.alerts.salted_join", salted_join_spy)
    actions_df = create_df(
        spark,
        BULK_ACTION_SCHEMA,
        [(n, f"d{n % 2}", '{"title":"hot hot"}', LOADED_AT) for n in range(600)],
    )
    requests_df = create_df(
        spark, SEARCH_REQUEST_SCHEMA, [(1, "match", "title", "hot", None)]
    )
    search_alerts = SearchAlerts(
        spark, str(tmp_path), FILM_MODEL, FILM_SEARCH_MAPPING, LOWERCASE_ANALYZER
    )
    with spark_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        job = search_alerts.job(actions_df, requests_df)
        job.handle(actions_df)
        job.handle(actions_df)
    assert sorted(search_alerts.alerts.read().collect()) == [
        (1, "d0", 0, 300),
        (1, "d1", 1, 300),
    ]
    assert max(largest_partition_fractions) < 0.25
