"""Keep a collection in sync from a stream instead of by polling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelindex.operators.actions import SET_BY_COLUMN
from reelindex.retry import ExponentialBackoff
from reelindex.sources.base import Source
from reelindex.streaming.runner import StreamJob
from reelindex.sync.bulk import BulkTarget
from reelindex.sync.collection import Collection
from reelindex.sync.service import ChangeConsumer


def sync_changes(
    records_df: DataFrame,
    source: Source,
    collection: Collection,
    consumers: Sequence[ChangeConsumer] = (),
    backoff: ExponentialBackoff = ExponentialBackoff(),
) -> StreamJob:
    """Build a job that rebuilds the documents affected by each batch of change records (``feed``, ``id``).

    Progress is tracked by stream offset rather than timestamp, so there is no watermark and late records
    are processed like any other. ``consumers`` are updated after every batch. While the source is
    unreachable, the batch is retried with exponential backoff.
    """

    def process_batch(batch_df: DataFrame) -> None:
        backoff.call(
            lambda: collection.update(source, batch_df.select("feed", "id").distinct()),
            source.is_outage,
        )
        for consumer in consumers:
            consumer(collection.documents)

    collection.documents.create_if_missing()
    return StreamJob(records_df, process_batch)


def apply_actions(actions_df: DataFrame, target: BulkTarget) -> StreamJob:
    """Build a job that merges possibly late or duplicate update actions, keeping each field's latest value."""
    if SET_BY_COLUMN not in target.documents.schema.names:
        raise ValueError("a stream needs a target that takes actions in any order")
    return StreamJob(actions_df, target.apply)
