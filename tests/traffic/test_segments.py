"""Tests that index postings and marker rows are built from the same size-bounded segments."""

from pyspark.sql.functions import input_file_name

from reelindex.functions.analysis import LOWERCASE_ANALYZER
from reelindex.operators.frames import get_input_bytes
from reelindex.search.index import IndexStore
from reelindex.search.postings import build_postings
from tests.support import assert_same_rows
from tests.traffic.measuring import (
    TEXT_BYTES,
    create_long_texts_df,
    count_shuffled_rows_with_column,
)

FIELDS = ["actors.name"]


def test_sorts_one_segment_per_task_and_shuffles_only_indexed_fields(
    spark, tmp_path, monkeypatch, shuffles
):
    actors_expr = "if(id % 10 = 0, array(), array(struct(text AS id, concat('Person ', id) AS name))) AS actors"
    create_long_texts_df(spark, 0, 400).selectExpr("id", actors_expr).coalesce(
        1
    ).write.parquet(str(tmp_path / "documents"))
    documents_df = spark.read.parquet(str(tmp_path / "documents"))
    num_segments = 2 * spark.sparkContext.defaultParallelism + 8
    monkeypatch.setattr(
        "reelindex.search.index.SEGMENT_BYTES",
        get_input_bytes(documents_df) // num_segments,
    )

    index = IndexStore(spark, str(tmp_path / "index"), FIELDS, LOWERCASE_ANALYZER)
    index.build(documents_df)

    markers_df = index.postings.read().filter("term IS NULL")
    markers_per_file = [
        count for _, count in markers_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(markers_per_file) == 400
    assert max(markers_per_file) < 100
    assert count_shuffled_rows_with_column("id", shuffles) == 400
    assert (
        sum(shuffle.size for shuffle in shuffles if "id" in shuffle.columns)
        < 400 * TEXT_BYTES / 10
    )
    assert_same_rows(
        index.open().postings, build_postings(documents_df, FIELDS, LOWERCASE_ANALYZER)
    )
