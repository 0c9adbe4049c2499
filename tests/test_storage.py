"""Tests for keyed tables, running totals, cursors and scratch space."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit

from reelindex.schemas import CURSOR_SCHEMA, LONG, NAMES, TEXT, record
from reelindex.search.facets import create_facet_totals
from reelindex.storage.cursors import CursorStore
from reelindex.storage.keyed_table import KeyedTable
from reelindex.storage.scratch import new_scratch_path, scratch_space
from tests.support import create_df, get_physical_plan, spark_settings

SCHEMA = record(id=TEXT, value=LONG)


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, max_upserts=2)
    table.replace(create_df(spark, SCHEMA, [("a", 1), ("b", 2)]))
    return table


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()))


def test_upsert_replaces_all_rows_for_key_and_writes_only_new_rows(spark, table):
    table.upsert(create_df(spark, SCHEMA, [("b", 3), ("b", 4), ("c", 5)]))
    assert collect_sorted_tuples(table.read()) == [
        ("a", 1),
        ("b", 3),
        ("b", 4),
        ("c", 5),
    ]
    table.upsert(create_df(spark, SCHEMA, [("b", None)]))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", None), ("c", 5)]
    assert spark.read.parquet(f"{table.path}/*").count() == 6
    assert "SortMergeJoin" not in get_physical_plan(table.read())


def test_upsert_columns_preserves_other_columns(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), record(id=TEXT, title=TEXT, value=LONG))
    table.replace(create_df(spark, table.schema, [("a", "kept", 1)]))
    table.upsert_columns(create_df(spark, SCHEMA, [("a", None), ("b", 2)]))
    assert collect_sorted_tuples(table.read()) == [("a", "kept", None), ("b", None, 2)]


def test_create_if_missing_leaves_existing_table_unchanged(table):
    table.create_if_missing()
    assert (table.version, table.read().count()) == (1, 2)


@pytest.mark.parametrize("write", [KeyedTable.upsert, KeyedTable.replace])
def test_failed_write_is_not_committed_and_next_write_succeeds(spark, table, write):
    failing_df = spark.range(8).select(
        lit("a").alias("id"), expr("if(id < 7, id, raise_error('lost')) AS value")
    )
    with pytest.raises(PySparkException, match="lost"):
        write(table, failing_df, progress=9)
    assert (table.version, table.progress, collect_sorted_tuples(table.read())) == (
        1,
        0,
        [("a", 1), ("b", 2)],
    )
    table.upsert(create_df(spark, SCHEMA, [("a", 7)]))
    assert collect_sorted_tuples(table.read()) == [("a", 7), ("b", 2)]


def test_compaction_preserves_rows_history_and_progress(spark, table):
    for progress, row in enumerate([("a", 3), ("c", 4), ("d", 5)], start=1):
        table.upsert(create_df(spark, SCHEMA, [row]), progress)
    assert [Path(folder).name[:10] for folder in table.obsolete_folders()] == [
        f"{n:010d}" for n in (1, 2, 3)
    ]
    assert collect_sorted_tuples(table.read()) == [
        ("a", 3),
        ("b", 2),
        ("c", 4),
        ("d", 5),
    ]
    assert collect_sorted_tuples(table.read(as_of=2)) == [("a", 3), ("b", 2)]
    assert collect_sorted_tuples(table.written_after(2)) == [("c", 4), ("d", 5)]
    table.compact()
    assert table.progress == 3
    assert not table.replaced_after(1)


def test_small_upserts_are_compacted_without_rewriting_base_data(spark, table):
    table.replace(spark.range(20_000).selectExpr("string(id) AS id", "id AS value"))
    base_version = table.version
    for value in range(6):
        table.upsert(create_df(spark, SCHEMA, [(str(value % 4), -value)]))
    assert spark.read.parquet(f"{table.path}/*").count() < 20_100
    assert collect_sorted_tuples(table.written_after(base_version)) == [
        ("0", -4),
        ("1", -5),
        ("2", -2),
        ("3", -3),
    ]
    assert table.read().count() == 20_000

    active_folders = {
        Path(urlparse(file_uri).path).parent for file_uri in table.read().inputFiles()
    }
    assert len(active_folders) == 3
    assert (
        set(map(Path, table.obsolete_folders()))
        == set(Path(table.path).iterdir()) - active_folders
    )


def test_lookup_returns_latest_rows_for_keys(spark, table):
    table.upsert(create_df(spark, SCHEMA, [("b", 3), ("c", 4)]))
    keys_df = create_df(spark, "id string", [("b",), ("b",), ("absent",), (None,)])
    assert collect_sorted_tuples(table.lookup(keys_df)) == [("b", 3)]
    assert collect_sorted_tuples(table.lookup(keys_df, as_of=1)) == [("b", 2)]


@pytest.mark.parametrize(("limit", "accepted"), [(0, ""), (6, "a"), (9, "ab")])
def test_rejected_rows_are_returned_and_do_not_overwrite_stored_rows(
    spark, table, limit, accepted
):
    rows = [("a", 5, "x"), ("b", 7, "y"), ("c", None, "z")]
    result = table.write_screened(
        create_df(spark, "id string, value long, note string", rows),
        col("value") < limit,
    )
    assert collect_sorted_tuples(result.accepted) == [
        row for row in rows if row[0] in accepted
    ]
    assert collect_sorted_tuples(result.refused) == [
        row for row in rows if row[0] not in accepted
    ]
    assert collect_sorted_tuples(table.read()) == [
        ("a", 5 if "a" in accepted else 1),
        ("b", 7 if "b" in accepted else 2),
    ]


def test_facet_totals_retract_replaced_rows_without_double_counting(spark, tmp_path):
    documents = KeyedTable(
        spark, str(tmp_path / "documents"), record(id=TEXT, tags=NAMES), max_upserts=1
    )
    facet = create_facet_totals(spark, str(tmp_path / "facet"), "tags")
    documents.replace(
        create_df(spark, documents.schema, [("a", ["x", "x", "y", None]), ("b", ["y"])])
    )
    facet.follow(documents)
    assert collect_sorted_tuples(facet.read()) == [("x", 1), ("y", 2)]

    documents.upsert(create_df(spark, documents.schema, [("a", ["never seen"])]))
    documents.upsert(
        create_df(spark, documents.schema, [("a", ["y", "z"]), ("c", ["z"])])
    )
    facet.follow(documents)
    facet.follow(documents)
    assert collect_sorted_tuples(facet.read()) == [("y", 2), ("z", 2)]

    documents.replace(create_df(spark, documents.schema, [("d", ["x"])]))
    facet.follow(documents)
    assert collect_sorted_tuples(facet.read()) == [("x", 1)]


def test_cursors_preserve_microseconds_in_any_time_zone_and_advance_monotonically(
    spark, tmp_path
):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 250001)
    store = CursorStore(spark, str(tmp_path))
    with spark_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        store.save({"one": dst_gap_timestamp})
        store.advance(
            create_df(
                spark,
                CURSOR_SCHEMA,
                [("one", datetime(2020, 1, 1)), ("two", datetime(2020, 1, 1))],
            )
        )
        assert store.load(["one", "two", "three"]) == {
            "one": dst_gap_timestamp,
            "two": datetime(2020, 1, 1),
        }


def test_scratch_space_uses_shared_folder_and_removes_only_its_own_files(spark):
    shared_dir = Path(urlparse(new_scratch_path(spark, "any")).path).parent
    with scratch_space(spark) as materialize_outer, scratch_space(
        spark
    ) as materialize_inner:
        materialized_df = materialize_outer(spark.range(3))
        scratch_file = Path(
            urlparse(materialize_inner(materialized_df).inputFiles()[0]).path
        )
        assert scratch_file.is_relative_to(shared_dir) and scratch_file.exists()
    assert shared_dir.exists() and not scratch_file.exists()
