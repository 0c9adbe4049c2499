"""Tests for building an index that is large enough to be bucketed."""

from reelindex.functions.analysis import LOWERCASE_ANALYZER
from reelindex.search.index import IndexStore
from reelindex.search.postings import build_postings
from tests.support import assert_same_rows
from tests.traffic.measuring import count_shuffled_rows_with_column


def test_partitions_documents_into_segments_without_shuffling_postings(
    spark, tmp_path, monkeypatch, shuffles
):
    monkeypatch.setattr("reelindex.storage.keyed_table.BUCKET_BYTES", 2000)
    monkeypatch.setattr("reelindex.search.index.SEGMENT_BYTES", 200)
    documents_df = spark.range(300).selectExpr(
        "string(id) AS id", "concat('film w', id % 50) AS title"
    )
    index = IndexStore(spark, str(tmp_path), ["title"], LOWERCASE_ANALYZER)
    index.build(documents_df)
    assert index.postings.writes.live()[0].buckets == 4
    assert count_shuffled_rows_with_column("positions", shuffles) == 0
    assert min(shuffle.parts for shuffle in shuffles if "title" in shuffle.columns) > 12
    assert_same_rows(
        index.open().postings,
        build_postings(documents_df, ["title"], LOWERCASE_ANALYZER),
    )
