"""Persisted aggregates over a stream of change records.

Neither monitor sets a watermark, because late records must not be dropped. Their state lives in
Spark's state store, partitioned across all tasks, and each batch writes only the rows it changed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, window

from reelindex.functions.times import micros_between
from reelindex.schemas import LONG, TEXT, TIMESTAMP_NTZ, record
from reelindex.storage.keyed_table import KeyedTable
from reelindex.streaming.runner import StreamJob


class FeedActivity:
    """Maintains the ``hours`` table: record volume, lateness and high-water mark per feed and arrival hour."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        late_after: timedelta = timedelta(seconds=60),
    ) -> None:
        schema = record(
            feed=TEXT,
            hour_start=TIMESTAMP_NTZ,
            records=LONG,
            late_records=LONG,
            max_delay_micros=LONG,
            high_water_mark=TIMESTAMP_NTZ,
        )
        self.hours = KeyedTable(spark, path, schema, key=("feed", "hour_start"))
        self.late_after = late_after

    def job(self, records_df: DataFrame) -> StreamJob:
        """Build the streaming job that keeps the table up to date."""
        delay_micros = micros_between(col("updated_at"), col("received_at"))
        hourly_df = records_df.groupBy("feed", window("received_at", "1 hour")).agg(
            count("*").alias("records"),
            count_if(delay_micros > self.late_after // timedelta(microseconds=1)).alias(
                "late_records"
            ),
            F.max(delay_micros).alias("max_delay_micros"),
            F.max("updated_at").alias("high_water_mark"),
        )
        return StreamJob(
            hourly_df.withColumn("hour_start", col("window.start")), self.hours.upsert
        )


class LatestChanges:
    """Maintains the ``entries`` table: the latest change, version count and delivery count per changed row."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        change_fields = {
            "feed": TEXT,
            "id": TEXT,
            "updated_at": TIMESTAMP_NTZ,
            "first_received_at": TIMESTAMP_NTZ,
        }
        version_schema = record(**change_fields, deliveries=LONG)
        entry_schema = record(**change_fields, versions=LONG, deliveries=LONG)
        self.versions = KeyedTable(
            spark,
            f"{folder}/versions",
            version_schema,
            key=("id", "feed", "updated_at"),
        )
        self.entries = KeyedTable(
            spark, f"{folder}/entries", entry_schema, key=("id", "feed")
        )

    def job(self, records_df: DataFrame) -> StreamJob:
        """Build the streaming job that keeps the table up to date.

        State is keyed by row version. Keeping a set of versions per row would put the entire
        history of a hot key into one state entry.
        """
        versions_df = records_df.groupBy(*self.versions.key).agg(
            F.min("received_at").alias("first_received_at"),
            count("*").alias("deliveries"),
        )
        return StreamJob(versions_df, self._store)

    def _store(self, changed_versions_df: DataFrame) -> None:
        self.versions.upsert(changed_versions_df)
        changed_keys_df = self.versions.written_after(self.entries.progress).select(
            "feed", "id"
        )
        entries_df = (
            self.versions.lookup(changed_keys_df)
            .groupBy("feed", "id")
            .agg(
                F.max("updated_at").alias("updated_at"),
                max_by("first_received_at", "updated_at").alias("first_received_at"),
                count("*").alias("versions"),
                F.sum("deliveries").alias("deliveries"),
            )
        )
        self.entries.upsert(entries_df, progress=self.versions.version)
