"""Tests for reading a table whose keys were upserted repeatedly, as happens with overlapping polls."""

from reelindex.schemas import TEXT, record
from reelindex.storage.keyed_table import KeyedTable
from tests.support import assert_same_rows
from tests.traffic.measuring import (
    create_long_texts_df,
    count_shuffled_rows_with_column,
    collect_shuffle_metrics,
)


def test_resolves_latest_rows_using_only_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), record(id=TEXT, text=TEXT))
    table.replace(create_long_texts_df(spark, 0, 600))
    table.upsert(create_long_texts_df(spark, 200, 700, 1))
    table.upsert(create_long_texts_df(spark, 400, 800, 2))
    expected_df = (
        create_long_texts_df(spark, 0, 200)
        .union(create_long_texts_df(spark, 200, 400, 1))
        .union(create_long_texts_df(spark, 400, 800, 2))
    )
    assert_same_rows(table.read(), expected_df)
    assert (
        count_shuffled_rows_with_column("text", collect_shuffle_metrics(table.read()))
        < 20
    )
