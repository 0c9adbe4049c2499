"""Applying pending edits to source rows and previewing their effect on documents."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, struct, when

from reelindex.concurrency import run_concurrently
from reelindex.model import DocumentModel, Tables
from reelindex.operators.changes import map_changes_to_roots
from reelindex.operators.denormalize import denormalize_subset
from reelindex.operators.frames import union_all
from reelindex.operators.ranking import top_n_per_group
from reelindex.operators.sieve import anti_join_by_keys
from reelindex.operators.validation import is_valid
from reelindex.storage.scratch import materialize


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each ``(table_name, id)``, ordered by ``poll_no`` and then ``edit_id``."""
    return top_n_per_group(
        edits, ["table_name", "id"], [desc("poll_no"), desc("edit_id")], 1
    ).drop("rank")


def get_latest_edits_by_table(
    edits: DataFrame, model: DocumentModel
) -> dict[str, DataFrame]:
    """Return the materialized result of ``get_latest_edits`` for each editable table in the model.

    Each table's edits are materialized separately. Otherwise Spark would estimate every edited table to be at
    least as large as all edits combined, and shuffle the links instead of broadcasting a small table.
    """
    edits_by_table = {
        entity.table: get_latest_edits(edits.filter(col("table_name") == entity.table))
        for entity in model.entities
    }
    return dict(
        zip(
            edits_by_table,
            run_concurrently(
                edits.sparkSession,
                [partial(materialize, df) for df in edits_by_table.values()],
            ),
        )
    )


def apply_edits(
    df: DataFrame, table: str, model: DocumentModel, edits: DataFrame
) -> DataFrame:
    """Upsert the output of ``get_latest_edits`` into one table. Each edit replaces or inserts a whole row.

    An edit stores the row's key as ``id``, a member's name as ``name``, and all other columns under
    their own names. Link tables are never edited. Few rows other than the replaced ones are shuffled.
    """
    entity = next((entity for entity in model.entities if entity.table == table), None)
    if entity is None:
        return df
    column_mapping = {
        relation.name_column: "name"
        for relation in model.relations
        if relation.member == entity
    }
    column_mapping[entity.key] = "id"
    columns = (
        col(column_mapping.get(column, column)).alias(column) for column in df.columns
    )
    upserts = edits.filter(col("table_name") == table).select(*columns)
    return anti_join_by_keys(df, upserts.select(entity.key)).unionByName(upserts)


def preview_edits(tables: Tables, model: DocumentModel, edits: DataFrame) -> DataFrame:
    """Return the ``outcome`` for each document affected by the edits: rejected, created, noop or updated.

    Only the affected documents are built, once before and once after applying the edits.
    """
    latest_edits = get_latest_edits_by_table(edits, model)
    edited_tables = {
        **tables,
        **{
            table: apply_edits(tables[table], table, model, table_edits)
            for table, table_edits in latest_edits.items()
        },
    }
    changes = union_all(
        latest_edits[entity.table].select(lit(feed).alias("feed"), "id")
        for feed, entity in model.feeds.items()
    )
    affected_ids = materialize(
        map_changes_to_roots(edited_tables, model, changes).select("id").distinct()
    )

    document_if_valid = when(is_valid(model), struct(*model.schema.names))
    before = denormalize_subset(tables, model, affected_ids).select(
        "id", document_if_valid.alias("before")
    )
    after = denormalize_subset(edited_tables, model, affected_ids).select(
        "id", document_if_valid.alias("after")
    )
    outcome = (
        when(col("after").isNull(), "rejected")
        .when(col("before").isNull(), "created")
        .when(col("before") == col("after"), "noop")
        .otherwise("updated")
    )
    return after.join(before, "id", "left").select("id", outcome.alias("outcome"))
