"""Tests for reading all postings of an index when the replaced documents are too many to broadcast."""

import pytest

from reelindex.functions.analysis import LOWERCASE_ANALYZER
from reelindex.operators.sieve import anti_join_by_keys
from reelindex.search.index import IndexStore
from reelindex.search.postings import build_postings
from reelindex.storage.scratch import materialize
from tests.support import assert_same_rows, create_df, spark_settings
from tests.traffic.measuring import (
    count_shuffled_rows_with_column,
    collect_scan_metrics,
    collect_shuffle_metrics,
)


def count_column_scans(column, df):
    return sum(column in scan.columns for scan in collect_scan_metrics(df))


def test_refreshed_index_postings_are_scanned_once_and_not_shuffled(spark, tmp_path):
    def create_titles_df(start, end, title):
        return spark.range(start, end).selectExpr(
            "sha2(string(id), 256) AS id", f"'{title}' AS title"
        )

    store = IndexStore(spark, str(tmp_path), ["title"], LOWERCASE_ANALYZER)
    store.build(create_titles_df(0, 1000, "old camp"))
    store.refresh(create_titles_df(500, 1500, "new camp"))
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5000"}):
        postings_df = store.open(keep=materialize).postings
        assert count_column_scans("tf", postings_df) == 1
        assert (
            count_shuffled_rows_with_column("tf", collect_shuffle_metrics(postings_df))
            == 0
        )
    current_df = create_titles_df(0, 500, "old camp").union(
        create_titles_df(500, 1500, "new camp")
    )
    assert_same_rows(
        postings_df, build_postings(current_df, ["title"], LOWERCASE_ANALYZER)
    )


@pytest.mark.parametrize(("words", "passes"), [(256, 1), (1, 2)])
def test_saturated_bloom_filter_keeps_rows_with_null_duplicate_or_false_positive_keys(
    spark, monkeypatch, words, passes
):
    monkeypatch.setattr("reelindex.operators.sieve.MAX_WORDS", words)
    numbered_df = spark.range(4000).selectExpr(
        "sha2(string(id), 256) AS id", "id AS number"
    )
    edge_cases_df = create_df(
        spark, "id string, number long", [(None, 0), (None, 1), ("", 1)]
    )
    df = materialize(numbered_df.union(numbered_df).union(edge_cases_df))
    excluded_keys_df, other_keys_df = (
        materialize(df.filter(f"number % 2 = {remainder}").select("id"))
        for remainder in (0, 1)
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        result_df = anti_join_by_keys(
            df, excluded_keys_df, other_keys_df, keep=materialize
        )
        assert count_column_scans("number", result_df) == passes
        assert_same_rows(result_df, df.join(excluded_keys_df, "id", "left_anti"))
