"""Tests that the size of each match aggregation task stays bounded as the collection grows."""

from reelindex.catalogue import FILM_SEARCH_MAPPING
from reelindex.functions.analysis import LOWERCASE_ANALYZER
from reelindex.schemas import SEARCH_REQUEST_SCHEMA
from reelindex.search.index import SearchIndex
from reelindex.search.phrases import find_phrase_matches
from reelindex.search.requests import select_phrase_requests, score_requests
from tests.support import create_df
from tests.traffic.measuring import collect_shuffle_metrics


def test_partition_count_scales_with_match_count(spark, monkeypatch):
    monkeypatch.setattr("reelindex.operators.frames.GROUPED_ROWS", 100)
    documents_df = spark.range(1000).selectExpr(
        "string(id) AS id", "'camp fire' AS title"
    )
    index = SearchIndex.of(documents_df, ["title"], LOWERCASE_ANALYZER).whole()
    request_rows = [
        (request_id, kind, "title", "camp fire", None)
        for request_id, kind in enumerate(["match", "phrase"])
    ]
    requests_df = create_df(spark, SEARCH_REQUEST_SCHEMA, request_rows)
    scored_df = score_requests(index, documents_df, requests_df, FILM_SEARCH_MAPPING)
    for hits_df in (
        scored_df,
        find_phrase_matches(
            index, select_phrase_requests(requests_df, FILM_SEARCH_MAPPING)
        ),
    ):
        (hit_shuffle,) = (
            shuffle
            for shuffle in collect_shuffle_metrics(hits_df)
            if {"request_id", "id"} <= shuffle.columns
        )
        assert hit_shuffle.rows == 2000 and hit_shuffle.parts >= 20
        assert hits_df.count() == 1000
