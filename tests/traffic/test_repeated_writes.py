"""Tests for reading a table after a restart has replayed a large write."""

from pyspark.sql.functions import col, lit

from reelindex.schemas import TEXT, record
from reelindex.storage.keyed_table import VERSION_COLUMN, KeyedTable
from tests.traffic.measuring import (
    create_long_texts_df,
    count_shuffled_rows_with_column,
    collect_shuffle_metrics,
)


def test_deduplicates_to_latest_version_without_shuffling_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), record(id=TEXT, text=TEXT))
    table.create_if_missing()
    table.write_screened(create_long_texts_df(spark, 0, 500), lit(True))
    table.write_screened(create_long_texts_df(spark, 0, 600), col("id") != "7")
    assert dict(
        table.read_with_versions().groupBy(VERSION_COLUMN).count().collect()
    ) == {2: 1, 3: 599}
    assert (
        count_shuffled_rows_with_column(
            "text", collect_shuffle_metrics(table.read_with_versions())
        )
        < 20
    )
