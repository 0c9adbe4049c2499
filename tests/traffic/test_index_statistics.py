"""Tests that term frequencies and field lengths are computed in one scan of the new postings."""

import pytest

from reelindex.functions.analysis import LOWERCASE_ANALYZER
from reelindex.search.index import IndexStore, field_lengths, term_frequencies
from tests.support import assert_same_rows, create_df
from tests.traffic.measuring import count_shuffled_rows_with_column

TITLES_SCHEMA = "id string, title string"


@pytest.fixture
def store(spark, tmp_path):
    return IndexStore(spark, str(tmp_path), ["title"], LOWERCASE_ANALYZER)


def test_scans_new_postings_once_and_skips_replaced_postings(spark, store, scans):
    for update, title in (
        (store.build, "old camp fire"),
        (store.refresh, "new camp site"),
    ):
        scans.clear()
        update(spark.range(100).selectExpr("string(id) AS id", f"'{title}' AS title"))
        assert len([scan for scan in scans if scan.columns & {"tf", "dl"}]) == 1
        assert count_shuffled_rows_with_column("tf", scans) >= 300
    assert store.lengths.read().collect() == [("title", 100, 300)]


def test_statistics_match_postings_with_null_ids_duplicate_ids_and_empty_texts(
    spark, store
):
    initial_rows = [
        ("a", "b c c"),
        ("a", "b c c"),
        (None, "b"),
        ("b", None),
        ("c", "gone"),
        ("d", "m z"),
    ]
    store.build(create_df(spark, TITLES_SCHEMA, initial_rows))
    store.refresh(
        create_df(
            spark,
            TITLES_SCHEMA,
            [
                ("a", "c"),
                (None, "x"),
                ("b", "y"),
                ("b", "y"),
                ("c", ""),
                ("d", "a m z"),
            ],
        )
    )
    store.refresh(create_df(spark, TITLES_SCHEMA, []))
    index = store.open()
    assert_same_rows(index.frequencies, term_frequencies(index.postings))
    assert (
        index.lengths.collect()
        == field_lengths(index.postings).collect()
        == [("title", 6, 8)]
    )


def test_field_lengths_catch_up_with_frequencies_after_failed_refresh(
    spark, store, monkeypatch
):
    store.build(create_df(spark, TITLES_SCHEMA, [("a", "one"), ("b", "two")]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("reelindex.search.index.field_lengths", lambda _: 1 / 0)
        store.refresh(create_df(spark, TITLES_SCHEMA, [("a", "one more")]))
    store.refresh(create_df(spark, TITLES_SCHEMA, [("b", "two more words")]))
    index = store.open()
    assert_same_rows(index.frequencies, term_frequencies(index.postings))
    assert index.lengths.collect() == [("title", 2, 5)]
