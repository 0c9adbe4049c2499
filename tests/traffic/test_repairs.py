"""Tests for repairing a collection with many out-of-sync documents."""

from pyspark.sql.functions import col

from reelindex.catalogue import FILM_MODEL
from reelindex.storage.bulk_files import read_line_pairs, write_actions
from reelindex.sync.repair import write_repair_files
from reelindex.sync.service import SyncService
from reelindex.sync.settings import SyncSettings
from tests.support import create_df
from tests.traffic.measuring import (
    count_shuffled_rows_with_column,
    collect_shuffle_metrics,
)


def test_selects_repair_documents_without_shuffling_them(
    spark, source, expected, tmp_path, monkeypatch
):
    shuffles = []
    documents = list(expected.values())
    output_dir = str(tmp_path / "repair")

    def capture_shuffles_and_write(actions_df, *args):
        shuffles.extend(collect_shuffle_metrics(actions_df))
        write_actions(actions_df, *args)

    monkeypatch.setattr(
        "reelindex.sync.repair.write_actions", capture_shuffles_and_write
    )
    stored_df = create_df(
        spark,
        FILM_MODEL.schema,
        (row.values() for row in [*documents[:200], {**documents[0], "id": "gone"}]),
    )
    write_repair_files(
        SyncService(SyncSettings.in_folder(source, str(tmp_path / "sync"))),
        stored_df,
        "films",
        output_dir,
    )
    update_flags = (
        read_line_pairs(spark, output_dir)
        .select("id", col("body_line").isNotNull())
        .collect()
    )
    assert sorted(update_flags) == sorted(
        [("gone", False), *((row["id"], True) for row in documents[200:])]
    )
    assert count_shuffled_rows_with_column("description", shuffles) < 20
