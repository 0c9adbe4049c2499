"""A stored document collection and its quarantine table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, map_keys, size

from reelindex.model import DocumentModel
from reelindex.operators.changes import TimeRange, reached_by, flag_changed_root_ids
from reelindex.operators.denormalize import denormalize_changed, denormalize_subset
from reelindex.operators.validation import (
    is_storable,
    nameless_member_ids,
    rejection_reasons,
    unparsed_values,
)
from reelindex.schemas import LONG, NAMES, RAW_VALUES, UNPARSED_COLUMN, extend_schema
from reelindex.sources.base import Source
from reelindex.storage.keyed_table import VERSION_COLUMN, KeyedTable, ValidatedWrite
from reelindex.storage.scratch import scratch_space, with_known_size


@dataclass(frozen=True)
class WriteCounts:
    """Counts of the documents affected by one feed's changes (``reached``) and of the valid ones ``written``."""

    reached: int = 0
    written: int = 0


class Quarantine:
    """Stores the latest rejected version of each document, with its ``reasons`` and the ``nameless_ids`` to repair.

    A value that the source couldn't parse is also a rejection reason, and its raw text is kept in ``unreadable``.
    """

    def __init__(self, spark: SparkSession, model: DocumentModel, path: str) -> None:
        self.model = model
        schema = extend_schema(
            model.schema, reasons=NAMES, nameless_ids=NAMES, collection_version=LONG
        )
        self.table = KeyedTable(
            spark, path, extend_schema(schema, **{UNPARSED_COLUMN: RAW_VALUES})
        )

    def add_invalid(self, documents_df: DataFrame, collection_version: int = 0) -> None:
        """Upsert the documents that fail validation into the quarantine table."""
        validated_df = documents_df.withColumns(
            {
                "reasons": concat(
                    rejection_reasons(self.model),
                    map_keys(unparsed_values(documents_df)),
                ),
                UNPARSED_COLUMN: unparsed_values(documents_df),
                "nameless_ids": nameless_member_ids(self.model),
                "collection_version": lit(collection_version),
            }
        )
        self.table.upsert(validated_df.filter(size("reasons") > 0))

    def unresolved(self, collection: KeyedTable) -> DataFrame:
        """Return the entries not superseded by a valid document. ``is_stored`` flags those with an older valid version."""
        entries_df = self.table.read().join(
            collection.versions_of(self.table.written_keys()), "id", "left"
        )
        unresolved_df = entries_df.filter(
            coalesce(VERSION_COLUMN, lit(0)) <= col("collection_version")
        )
        return unresolved_df.withColumn(
            "is_stored", col(VERSION_COLUMN).isNotNull()
        ).drop(VERSION_COLUMN)


class Collection:
    """Documents of one model, rebuilt from a source whenever changes affect them.

    Changes only determine which documents to rebuild. Each document is built from all of its current
    source rows, so writes are idempotent and order-independent.
    """

    def __init__(
        self, spark: SparkSession, model: DocumentModel, path: str, quarantine_path: str
    ) -> None:
        self.spark = spark
        self.model = model
        self.documents = KeyedTable(spark, path, model.schema)
        self.quarantine = Quarantine(spark, model, quarantine_path)

    def update(self, source: Source, changes_df: DataFrame) -> ValidatedWrite:
        """Rebuild and upsert each document affected by ``changes_df`` once, leaving the others untouched."""
        with scratch_space(self.spark) as persist:
            changes_df = with_known_size(changes_df, persist)
            # Materialize the ids: re-reading a live source could give the root and its links different ids.
            affected_ids_df = persist(
                flag_changed_root_ids(
                    source.read_for_changes(self.model, changes_df),
                    self.model,
                    changes_df,
                )
            )
            documents_df = denormalize_subset(
                source.read_for_roots(self.model, affected_ids_df),
                self.model,
                affected_ids_df,
                persist,
            )
            return self._store(documents_df, replace=False)

    def load(
        self,
        source: Source,
        ranges: Mapping[str, TimeRange],
        replace: bool = False,
        built: DataFrame | None = None,
    ) -> ValidatedWrite:
        """Apply all changes within ``ranges``. Use instead of ``update`` when they affect nearly every document.

        With ``replace``, the result overwrites the whole collection. If the documents are already built,
        pass them as ``built`` to avoid recomputing them.
        """
        if built is None:
            built = denormalize_changed(
                source.read_all(self.model.tables), self.model, ranges
            )
        return self._store(built, replace)

    def tallies(self, write_result: ValidatedWrite) -> dict[str, WriteCounts]:
        """Return per-feed counts for the result of ``update`` or ``load``. Only the stored flag columns are read."""
        documents_df = write_result.accepted.selectExpr("*", "true AS _valid").union(
            write_result.refused.selectExpr("*", "false")
        )
        flag_columns = map(reached_by, self.model.feeds)
        counts_df = documents_df.selectExpr(
            *(
                f"array(count_if(`{flag}`), count_if(`{flag}` AND _valid))"
                for flag in flag_columns
            )
        )
        return {
            feed: WriteCounts(*counts)
            for feed, counts in zip(self.model.feeds, counts_df.first())
        }

    def _store(self, documents_df: DataFrame, replace: bool) -> ValidatedWrite:
        write_result = self.documents.write_screened(
            documents_df, is_storable(self.model, documents_df), replace
        )
        if write_result.refused.inputFiles():
            self.quarantine.add_invalid(write_result.refused, self.documents.version)
        return write_result
