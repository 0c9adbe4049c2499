"""Jobs that export and ingest documents as bulk actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import json_object_keys

from reelindex.catalogue import COLLECTION_NAME, FILM_MODEL
from reelindex.operators import actions, audits
from reelindex.operators.denormalize import build_loadable_documents
from reelindex.operators.frames import repartition_if_small
from reelindex.plans.inputs import load_film_tables, create_seeded_sync_service, table
from reelindex.storage.bulk_files import export_documents, read_line_pairs
from reelindex.storage.scratch import materialize, new_scratch_path
from reelindex.sync.bulk import BulkTarget
from reelindex.sync.repair import write_repair_files


def bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every valid film as an upsert action, 500 per file, and read the files back."""
    output_dir = new_scratch_path(spark, "export")
    export_documents(
        build_loadable_documents(load_film_tables(spark, data_dir), FILM_MODEL),
        COLLECTION_NAME,
        output_dir,
    )
    return read_line_pairs(spark, output_dir).drop("pair")


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one sync cycle and export only the documents it wrote, as an incremental update for a search service."""
    service = create_seeded_sync_service(spark, data_dir)
    output_dir = new_scratch_path(spark, "export")
    previous_version = service.documents.version
    service.run_cycle()
    export_documents(
        service.documents.written_after(previous_version), COLLECTION_NAME, output_dir
    )
    return read_line_pairs(spark, output_dir).drop("pair")


def repair_search_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one sync cycle, write update and delete actions for the drift that polling missed, and read them back."""
    service = create_seeded_sync_service(spark, data_dir)
    output_dir = new_scratch_path(spark, "repair")
    service.run_cycle()
    write_repair_files(service, service.documents.read(), COLLECTION_NAME, output_dir)
    action_type = json_object_keys("action_line")[0].alias("action")
    return read_line_pairs(spark, output_dir).select(
        "id", action_type, "action_line", "body_line", "chunk_file"
    )


def bulk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert accepted actions into the stored collection field by field and return the full collection."""
    target = BulkTarget.in_folder(spark, FILM_MODEL, new_scratch_path(spark, "bulk"))
    target.documents.replace(table(spark, data_dir, "movie_docs"))
    target.apply(table(spark, data_dir, "bulk_actions"))
    return target.documents.read()


def enforce_strict_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate actions against the strict schema, quarantine the rejected ones and return each action's status."""
    validated_actions = actions.validate_actions(
        repartition_if_small(table(spark, data_dir, "bulk_actions"), "action_id"),
        FILM_MODEL,
    )
    validation_results = materialize(validated_actions.drop("supplied", "values"))
    BulkTarget.in_folder(
        spark, FILM_MODEL, new_scratch_path(spark, "bulk")
    ).quarantine_refused(validation_results)
    return validation_results.select("action_id", "doc_id", "status").distinct()


def undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the undeclared fields in bulk actions, with their frequency and first occurrence."""
    return actions.undeclared_field_report(
        table(spark, data_dir, "bulk_actions"), FILM_MODEL.schema
    )


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numeric and string ratings as doubles, preserving zeros and flagging unparseable values."""
    return actions.extract_numeric_field(
        table(spark, data_dir, "bulk_actions"), "imdb_rating"
    )


def lost_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect race conditions between loaders, where an action overwrites more recently built content."""
    return audits.find_lost_updates(table(spark, data_dir, "bulk_actions"))
