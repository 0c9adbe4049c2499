"""Publish a stored collection to a search service.

Each task sends its partition in bounded chunks. Actions are full-document upserts or deletes and
therefore idempotent, so a retried task can safely resend a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.pandas.types import to_arrow_schema

from reelindex import retry
from reelindex.schemas import BOOLEAN, INT, TEXT, record
from reelindex.storage import search_service
from reelindex.storage.bulk_files import to_delete_actions, to_line_pairs
from reelindex.storage.keyed_table import KeyedTable
from reelindex.storage.scratch import scratch_space
from reelindex.storage.search_service import SearchService

cloudpickle.register_pickle_by_value(retry)
cloudpickle.register_pickle_by_value(search_service)

RECEIPT_SCHEMA = record(id=TEXT, status=INT, error=TEXT, deleted=BOOLEAN)


def push_actions(actions_df: DataFrame, service: SearchService) -> DataFrame:
    """Send each ``action_line`` and ``body_line`` pair and return one ``RECEIPT_SCHEMA`` row per action.

    Sending is lazy and is repeated every time the returned DataFrame is evaluated.
    """
    arrow_schema = to_arrow_schema(RECEIPT_SCHEMA)

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch.column(0).to_pylist())
        while chunk := list(islice(lines, service.chunk_size)):
            yield pa.RecordBatch.from_pylist(service.send_chunk(chunk), arrow_schema)

    return actions_df.select(concat_ws("\n", "action_line", "body_line")).mapInArrow(
        send_partition, RECEIPT_SCHEMA
    )


class Publisher:
    """Incrementally syncs a stored collection to a search service and records a receipt for each document."""

    def __init__(
        self,
        spark: SparkSession,
        receipts_path: str,
        service: SearchService,
        definition: Mapping,
    ) -> None:
        self.receipts = KeyedTable(spark, receipts_path, RECEIPT_SCHEMA)
        self.service = service
        self.definition = definition
        self._open_refusals: int | None = None

    def follow(self, collection: KeyedTable) -> int:
        """Publish changes since the last successful call and return the number of unresolved rejections.

        Rejected documents are retried whenever there are new changes, and once on publisher startup. After a
        full rebuild, documents that are no longer in the collection are deleted from the service.
        """
        with self.receipts.writes.listed_once():
            published_version = self.receipts.progress
            current_version = collection.version
            if published_version != current_version or (
                self._open_refusals is None and not self.refused().isEmpty()
            ):
                self.service.create_if_missing(self.definition)
                with scratch_space(collection.spark) as materialize:
                    actions_df = self._actions(
                        collection,
                        published_version,
                        current_version,
                        materialize(self._failed()),
                    )
                    self.receipts.upsert(
                        push_actions(actions_df, self.service), current_version
                    )
                self._open_refusals = self.refused().count()
        self._open_refusals = self._open_refusals or 0
        return self._open_refusals

    def refused(self) -> DataFrame:
        """Return the documents whose latest action was rejected, with the response ``status`` and ``error``."""
        return self._failed().drop("deleted")

    def _failed(self) -> DataFrame:
        return self.receipts.read().where(col("error").isNotNull())

    def _actions(
        self,
        collection: KeyedTable,
        published_version: int,
        current_version: int,
        failed_df: DataFrame,
    ) -> DataFrame:
        typed_id = col("id").cast(collection.schema["id"].dataType)
        upserts_df = collection.written_after(published_version, current_version)
        if collection.replaced_after(published_version):
            delete_candidates_df = self.receipts.read().where(
                "deleted IS NOT TRUE OR error IS NOT NULL"
            )
        else:
            delete_candidates_df = failed_df.where("deleted")
            retry_df = collection.lookup(
                failed_df.select(typed_id), current_version
            ).join(upserts_df, "id", "left_anti")
            upserts_df = upserts_df.unionByName(retry_df)
        deletes_df = delete_candidates_df.select(typed_id).join(
            upserts_df, "id", "left_anti"
        )
        return to_line_pairs(upserts_df, self.service.collection).union(
            to_delete_actions(deletes_df, self.service.collection)
        )
