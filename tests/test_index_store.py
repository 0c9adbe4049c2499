"""Tests for incremental updates to a stored index and the physical plans used to build and query it."""

import math

import pytest

from reelindex.functions.analysis import LOWERCASE_ANALYZER, Analyzer
from reelindex.functions.relevance import Bm25
from reelindex.schemas import TEXT, record
from reelindex.search.index import IndexStore, SearchIndex
from reelindex.search.postings import build_postings
from reelindex.search.searcher import Searcher
from reelindex.storage.keyed_table import KeyedTable
from tests.support import assert_same_rows, index_by_key, create_df, get_physical_plan

TITLES_SCHEMA = record(id=TEXT, title=TEXT)


@pytest.fixture
def collection(spark, tmp_path):
    collection = KeyedTable(spark, str(tmp_path / "documents"), TITLES_SCHEMA)
    collection.replace(
        create_df(
            spark,
            TITLES_SCHEMA,
            [("a", "old camp camp"), ("b", "camp fire"), ("c", "lost")],
        )
    )
    return collection


@pytest.fixture
def store(spark, tmp_path, collection):
    store = IndexStore(spark, str(tmp_path / "index"), ["title"], LOWERCASE_ANALYZER)
    store.follow(collection)
    return store


def search(index, query_text):
    return Searcher(index).match("title", query_text)


def assert_matches_rebuilt_index(store, collection):
    stored_index = store.open()
    rebuilt_index = SearchIndex.of(
        collection.read(), store.fields, store.analyzer
    ).whole()
    for table in ("postings", "frequencies", "lengths"):
        assert_same_rows(getattr(stored_index, table), getattr(rebuilt_index, table))


def test_searcher_scores_boolean_fuzzy_and_phrase_queries(store):
    searcher = Searcher(store.open(), Bm25(k1=0))
    common_idf = math.log(1 + 1.5 / 2.5)
    rare_idf = math.log(1 + 2.5 / 1.5)
    assert searcher.all_of(("title", "camp"), ("title", "fire lost")).collect() == [
        ("b", pytest.approx(common_idf + rare_idf))
    ]
    assert searcher.match("title", "lots", fuzzy=True).collect() == [
        ("c", pytest.approx(0.75 * rare_idf))
    ]
    assert searcher.phrase("title", "camp camp").collect() == [("a", 1.0)]


def test_refresh_removes_stale_terms_and_is_idempotent(spark, store, collection):
    updates_df = create_df(
        spark, TITLES_SCHEMA, [("a", "new camp"), ("c", None), ("d", "new")]
    )
    collection.upsert(updates_df)
    store.refresh(updates_df)
    store.refresh(updates_df)
    assert index_by_key(search(store.open(), "old lost new")).keys() == {"a", "d"}
    assert_matches_rebuilt_index(store, collection)


def test_upserted_document_with_unchanged_text_is_not_reindexed(
    spark, store, collection
):
    previous_version = store.postings.version
    collection.upsert(
        create_df(
            spark, TITLES_SCHEMA, [("a", "old camp camp"), ("b", None), ("d", "new")]
        )
    )
    store.follow(collection)
    assert {
        row.id for row in store.postings.written_after(previous_version).collect()
    } == {"b", "d"}
    assert_matches_rebuilt_index(store, collection)


def test_statistics_recover_after_crash(spark, store, collection, monkeypatch):
    collection.upsert(create_df(spark, TITLES_SCHEMA, [("a", "first change")]))
    with monkeypatch.context() as patch:
        patch.setattr(store, "_update_statistics", lambda: None)
        store.follow(collection)
    collection.upsert(create_df(spark, TITLES_SCHEMA, [("b", "second change")]))
    store.follow(collection)
    assert_matches_rebuilt_index(store, collection)


def test_replacing_collection_triggers_full_reindex(spark, store, collection):
    collection.replace(create_df(spark, TITLES_SCHEMA, [("z", "camp")]))
    store.follow(collection)
    assert_matches_rebuilt_index(store, collection)


def test_term_filter_is_pushed_down_and_fallback_returns_same_hits(store, monkeypatch):
    pushdown_hits_df = search(store.open(), "camp fire")
    assert "In(term, [camp,fire])" in get_physical_plan(pushdown_hits_df)
    monkeypatch.setattr("reelindex.search.index.MAX_PUSHED_TERMS", 1)
    assert_same_rows(search(store.open(), "camp fire"), pushdown_hits_df)


def test_very_long_text_is_indexed_without_truncation(spark):
    words = [f"w{number % 100_000}" for number in range(200_000)]
    postings_df = build_postings(
        create_df(spark, TITLES_SCHEMA, [("a", " ".join(words))]),
        ["title"],
        LOWERCASE_ANALYZER,
    )
    positions_match_expr = "positions = array(bigint(substr(term, 2)), bigint(substr(term, 2)) + 100000) AS is_right"
    assert postings_df.selectExpr("tf", "dl", positions_match_expr).groupBy(
        1, 2, 3
    ).count().collect() == [(2, 200_000, True, 100_000)]


def test_large_collection_is_analyzed_once_without_shuffle_or_python_udf(
    collection, monkeypatch
):
    monkeypatch.setattr("reelindex.operators.frames.TASK_BYTES", 1)
    plan = get_physical_plan(
        build_postings(collection.read(), ["title"], Analyzer.standard()).filter(
            "term = 'camp'"
        )
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all") == 1
