"""Tests that a full table overwrite skips the shuffle unless that would produce many small files."""

import pytest
from pyspark.sql import DataFrameWriter

from reelindex.schemas import TEXT, record
from reelindex.storage.keyed_table import KeyedTable
from tests.support import assert_same_rows, get_physical_plan, spark_settings
from tests.traffic.measuring import create_long_texts_df


@pytest.mark.parametrize(
    ("bucket_bytes", "buckets", "shuffles"), [(100, 4, 0), (3, 128, 1)]
)
def test_replace_shuffles_only_for_high_bucket_counts(
    spark, tmp_path, monkeypatch, bucket_bytes, buckets, shuffles
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr("reelindex.storage.keyed_table.BUCKET_BYTES", bucket_bytes)
    table = KeyedTable(spark, str(tmp_path), record(id=TEXT, text=TEXT))
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
        table.replace(create_long_texts_df(spark, 0, 30))
    assert (table.writes.live()[0].buckets, plans[0].count("Exchange")) == (
        buckets,
        shuffles,
    )
    assert_same_rows(
        table.lookup(create_long_texts_df(spark, 5, 9).select("id")),
        create_long_texts_df(spark, 5, 9),
    )
