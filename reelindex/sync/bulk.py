"""The sink of a bulk load: a collection that accepts raw update actions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reelindex.concurrency import run_concurrently
from reelindex.model import DocumentModel
from reelindex.operators.actions import validate_actions, merge_actions, tracking_schema
from reelindex.operators.frames import repartition_if_small
from reelindex.schemas import BULK_ACTION_SCHEMA, TEXT, extend_schema
from reelindex.storage.keyed_table import KeyedTable
from reelindex.storage.scratch import scratch_space


@dataclass(frozen=True)
class BulkTarget:
    """A ``documents`` table, plus a ``quarantine`` table holding rejected actions with their raw text and status."""

    model: DocumentModel
    documents: KeyedTable
    quarantine: KeyedTable

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        model: DocumentModel,
        folder: str,
        action_schema: StructType = BULK_ACTION_SCHEMA,
        any_order: bool = False,
    ) -> BulkTarget:
        """Create a target with both tables under ``folder``.

        By default, later batches override earlier ones. With ``any_order``, documents track which
        action set each field, and the highest ``action_id`` wins regardless of arrival order.
        """
        schema = (
            tracking_schema(model.schema, action_schema["action_id"].dataType)
            if any_order
            else model.schema
        )
        return cls(
            model,
            KeyedTable(spark, f"{folder}/documents", schema),
            KeyedTable(
                spark,
                f"{folder}/refused_actions",
                extend_schema(action_schema, status=TEXT),
                key=("action_id",),
            ),
        )

    def apply(self, actions_df: DataFrame) -> None:
        """Merge a batch of actions into the documents. This operation is idempotent."""
        with scratch_space(self.documents.spark) as persist:
            validated_df = persist(
                validate_actions(
                    repartition_if_small(actions_df, "action_id"), self.model
                )
            )
            run_concurrently(
                self.documents.spark,
                [
                    lambda: self.quarantine_refused(validated_df),
                    lambda: self._merge(validated_df),
                ],
            )

    def quarantine_refused(self, validated_df: DataFrame) -> None:
        """Deduplicate and quarantine the actions whose status isn't ``ok``."""
        self.quarantine.upsert(
            validated_df.filter(col("status") != "ok")
            .select(*self.quarantine.schema.names)
            .distinct()
        )

    def _merge(self, validated_df: DataFrame) -> None:
        existing_df = self.documents.lookup(
            validated_df.select(col("doc_id").alias("id"))
        )
        self.documents.upsert(merge_actions(existing_df, validated_df, self.model))
