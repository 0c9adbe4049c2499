"""Jobs for the full load and incremental sync of the catalogue into its collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelindex.catalogue import FILM_FEED, GENRE_FEED, PERSON_FEED
from reelindex.functions.times import timestamp_literal
from reelindex.operators.frames import create_literal_df
from reelindex.plans.inputs import create_empty_sync_service, create_seeded_sync_service
from reelindex.schemas import INT, LONG, TEXT, TIMESTAMP_NTZ, record


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load: create the collection, write one nested document per valid film and save the cursors."""
    service = create_empty_sync_service(spark, data_dir)
    service.run_cycle()
    return service.documents.read()


def incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one sync cycle of all three feeds against the existing collection and return the full collection."""
    service = create_seeded_sync_service(spark, data_dir)
    service.run_cycle()
    return service.documents.read()


def sync_film_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the films whose own row changed and return the documents written."""
    return _sync_one_feed(spark, data_dir, FILM_FEED)


def sync_person_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only the films linked to a changed person and return the documents written."""
    return _sync_one_feed(spark, data_dir, PERSON_FEED)


def sync_genre_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only the films linked to a changed genre and return the documents written."""
    return _sync_one_feed(spark, data_dir, GENRE_FEED)


def catch_up_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog since the saved cursors in one-week windows and return one row per feed and cycle."""
    service = create_empty_sync_service(spark, data_dir)
    service.cursors.table.replace(service.source.read("sync_cursors"))
    rows = [
        (
            report.feed,
            cycle,
            report.changes,
            report.reached,
            report.written,
            report.cursor,
        )
        for cycle, reports in enumerate(service.catch_up(), start=1)
        for report in reports
    ]
    schema = record(
        feed=TEXT,
        cycle=INT,
        changes=LONG,
        films=LONG,
        written=LONG,
        cursor_at=TIMESTAMP_NTZ,
    )
    return create_literal_df(spark, rows, schema)


def _sync_one_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Run one cycle of ``feed`` and return the documents written, with their ``outcome`` and the new cursor."""
    service = create_seeded_sync_service(spark, data_dir)
    previous_version = service.documents.version
    cursor = next((report.cursor for report in service.run_cycle([feed])), None)
    existing = service.documents.read(as_of=previous_version).select(
        "id", lit("updated").alias("outcome")
    )
    written = service.documents.written_after(previous_version).join(
        existing, "id", "left"
    )
    return written.fillna({"outcome": "created"}).withColumn(
        "cursor_at", timestamp_literal(cursor)
    )
