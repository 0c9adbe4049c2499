"""Helpers to read files as a stream and run a handler on each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelindex.operators.frames import TASK_BYTES, estimate_size_bytes
from reelindex.storage.scratch import COMPRESSION

_MIN_FILE_BYTES = 100_000


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay(log_df: DataFrame, folder: str, num_batches: int = 3) -> DataFrame:
    """Replay a stored log by appending its rows, unchanged, to ``folder`` and streaming that folder.

    Files are sized to produce about ``num_batches`` micro-batches, each spread across many tasks.
    """
    batch_bytes = estimate_size_bytes(log_df) // num_batches
    num_cores = log_df.sparkSession.sparkContext.defaultParallelism
    files_per_batch = max(
        1, batch_bytes // TASK_BYTES, min(num_cores, batch_bytes // _MIN_FILE_BYTES)
    )
    log_df.repartition(num_batches * files_per_batch).write.mode("append").option(
        "compression", COMPRESSION
    ).parquet(folder)
    return read_parquet_stream(
        log_df.sparkSession, folder, log_df.schema, files_per_batch
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the handler for its micro-batches.

    Spark replays interrupted batches, so ``handle`` must be idempotent. If the stream
    aggregates, each batch contains the groups that changed, with their complete new values.
    """

    stream: DataFrame
    handle: Callable[[DataFrame], None]

    def start(
        self, checkpoint_location: str, every: timedelta = timedelta(seconds=2.5)
    ) -> StreamingQuery:
        """Start a query that resumes from the checkpoint and processes new data until it is stopped."""
        interval = f"{every // timedelta(milliseconds=1)} milliseconds"
        return (
            self._writer(checkpoint_location).trigger(processingTime=interval).start()
        )

    def drain(self, checkpoint_location: str) -> None:
        """Process all data available since the checkpoint in micro-batches, then return."""
        self._writer(checkpoint_location).trigger(
            availableNow=True
        ).start().awaitTermination()

    def _writer(self, checkpoint_location: str):
        writer = self.stream.writeStream.outputMode("update").option(
            "checkpointLocation", checkpoint_location
        )
        return writer.foreachBatch(lambda batch_df, _: self.handle(batch_df))
