"""Data quality audits of the source tables and the stored collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    exists,
    octet_length,
    size,
    trim,
)

from reelindex.catalogue import FILM_MODEL
from reelindex.model import names_of
from reelindex.operators import audits
from reelindex.operators.denormalize import denormalize_subset, build_loadable_documents
from reelindex.operators.ranking import top_n_rows
from reelindex.operators.validation import find_blocking_members, find_invalid_roots
from reelindex.plans.inputs import load_film_tables, table
from reelindex.storage.scratch import new_scratch_path, scratch_space
from reelindex.sync.collection import Quarantine

# Sentinel that upstream producers use for unknown values.
PLACEHOLDER = "N/A"


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine films that fail validation and return their rejection reasons and the IDs of the rows to fix."""
    tables = load_film_tables(spark, data_dir)
    quarantine = Quarantine(spark, FILM_MODEL, new_scratch_path(spark, "quarantine"))
    with scratch_space(spark) as materialize_fn:
        quarantine.add_invalid(
            denormalize_subset(
                tables,
                FILM_MODEL,
                materialize_fn(find_invalid_roots(tables, FILM_MODEL)),
                materialize_fn,
            )
        )
    return quarantine.table.read().select("id", "reasons", "nameless_ids")


def repair_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return persons and genres with a missing name, and the number of films each one blocks from loading."""
    return find_blocking_members(
        load_film_tables(spark, data_dir), FILM_MODEL
    ).withColumnRenamed("blocked", "blocked_films")


def collection_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored collection with the source to find missing, orphaned, unloadable and stale documents."""
    tables = load_film_tables(spark, data_dir)
    stored_docs = table(spark, data_dir, "movie_docs")
    return audits.detect_collection_drift(
        stored_docs,
        build_loadable_documents(tables, FILM_MODEL),
        tables[FILM_MODEL.root.table],
    )


def link_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, null-key, dangling, duplicate and unlisted-role rows in both link tables."""
    issues = audits.summarize_link_issues(load_film_tables(spark, data_dir), FILM_MODEL)
    return issues.replace("absent_root", "absent_film", "issue").withColumnRenamed(
        "roots", "films"
    )


def document_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored documents per film type that lack a rating, description or members, or contain ``N/A``."""
    text_values = concat(
        array("title", "description"), *map(names_of, FILM_MODEL.lists)
    )
    return (
        table(spark, data_dir, "movie_docs")
        .groupBy("filmwork_type")
        .agg(
            count("*").alias("documents"),
            count_if(col("imdb_rating").isNull()).alias("no_rating"),
            count_if(col("description").isNull() | (trim("description") == "")).alias(
                "no_description"
            ),
            *(
                count_if(size(list_name) == 0).alias(f"no_{list_name}")
                for list_name in FILM_MODEL.lists
            ),
            count_if(
                exists(text_values, lambda text: text.contains(PLACEHOLDER))
            ).alias("with_placeholder"),
        )
    )


def largest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 documents with the most nested members, which risk exceeding chunk size and search limits."""
    member_names = concat(*(f"{list_name}.name" for list_name in FILM_MODEL.lists))
    doc_sizes = table(spark, data_dir, "movie_docs").select(
        "id",
        "title",
        size(member_names).cast("long").alias("members"),
        octet_length(concat_ws("", "title", "description", member_names))
        .cast("long")
        .alias("text_bytes"),
    )
    return top_n_rows(doc_sizes, [desc("members"), "id"], 100).select(
        "rank", *doc_sizes.columns
    )
