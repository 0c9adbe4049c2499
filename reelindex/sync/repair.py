"""Reconcile a search service's collection with the source using as few actions as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelindex.operators.audits import compare_collections
from reelindex.operators.changes import ranges_after_cursors
from reelindex.operators.denormalize import denormalize_changed
from reelindex.operators.sieve import anti_join_by_keys
from reelindex.operators.validation import is_storable
from reelindex.storage import folders
from reelindex.storage.bulk_files import to_delete_actions, to_line_pairs, write_actions
from reelindex.storage.scratch import scratch_space
from reelindex.sync.service import SyncService


def write_repair_files(
    service: SyncService,
    indexed_df: DataFrame,
    collection: str,
    folder: str,
    chunk_size: int = 500,
) -> None:
    """Write bulk files that make the documents in ``indexed_df`` match a full load of the service's source.

    Missing and stale documents are sent in full, and those that are invalid or no longer in the source are
    deleted. Each id has at most one action, so the files are idempotent and can be applied in any order.
    Invalid documents go to the service's quarantine. An unreadable source is retried or fails the job: it
    never causes deletions.
    """
    source, model = service.source, service.model
    if folders.children(source.spark, folder):
        raise FileExistsError(f"{folder} isn't empty")

    with scratch_space(source.spark) as persist:

        def build_documents() -> DataFrame:
            source.check_present(model.tables)
            return persist(
                denormalize_changed(
                    source.read_all(model.tables),
                    model,
                    ranges_after_cursors(model, {}),
                )
            )

        documents_df = service.despite_outages(build_documents)
        service.collection.quarantine.add_invalid(
            documents_df, service.documents.version
        )
        expected_df = documents_df.filter(is_storable(model, documents_df)).select(
            *model.schema.names
        )
        drift_df = persist(
            compare_collections(indexed_df, expected_df, ignore_list_order=True)
        )
        mismatched_ids_df = drift_df.select("id")
        matching_ids_df = persist(
            expected_df.select("id").join(mismatched_ids_df, "id", "left_anti")
        )
        updates_df = to_line_pairs(
            anti_join_by_keys(
                expected_df.dropna(subset="id"),
                matching_ids_df,
                others=mismatched_ids_df,
            ),
            collection,
        )
        deletes_df = to_delete_actions(
            drift_df.filter("status = 'leftover'"), collection
        )
        write_actions(updates_df.unionByName(deletes_df), folder, chunk_size)
