"""Tests that compare the search jobs with a brute-force reference implementation."""

from statistics import mean

import pytest

from reelindex.catalogue import FILM_SEARCH_MAPPING
from reelindex.plans import search
from reelindex.plans.sync_sql import FULL_LOAD, INCREMENTAL_SYNC
from reelindex.search.requests import REQUEST_KINDS
from tests.plain_search import expand_term, get_first_page, plain_index, rank_by_score
from tests.support import assert_same_rows, group_by_key


def get_saved_requests(catalogue, kind):
    return [
        request
        for request in catalogue.rows("search_requests")
        if request["kind"] == kind
    ]


def get_first_page_hits(index, requests):
    return [
        hit
        for request in requests
        for hit in get_first_page(request["request_id"], index.scores(request))
    ]


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (search.match_search, "match"),
        (search.bool_must_search, "bool"),
        (search.nested_search, "nested"),
        (search.multi_match_search, "multi_match"),
        (search.fuzzy_search, "fuzzy"),
        (search.all_fields_search, "query_string"),
    ],
)
def test_first_page_matches_reference(spark, catalogue, job, kind):
    assert_same_rows(
        job(spark, catalogue.folder),
        get_first_page_hits(
            plain_index(catalogue), get_saved_requests(catalogue, kind)
        ),
    )


def test_fuzzy_expansions(spark, catalogue):
    index = plain_index(catalogue)
    expected = [
        dict(
            request_id=request["request_id"],
            field=field,
            query_term=query_term,
            term=term,
            edits=edits,
            weight=weight,
        )
        for request in get_saved_requests(catalogue, "fuzzy")
        for query_term in set(index.analyzer.terms(request["query_text"]))
        for field in FILM_SEARCH_MAPPING.search_box
        for term, edits, weight in expand_term(query_term, index.df[field])
    ]
    assert_same_rows(search.fuzzy_expansions(spark, catalogue.folder), expected)


def test_spelling_suggestions(spark, catalogue):
    index, expected = plain_index(catalogue), []
    for request in get_saved_requests(catalogue, "match"):
        field = request["field_name"]
        doc_freqs = index.df[field] if field in FILM_SEARCH_MAPPING.top_level else {}
        for query_term in (
            set(index.analyzer.terms(request["query_text"])) - doc_freqs.keys()
        ):
            candidates = sorted(
                (edits, -doc_freqs[term], term)
                for term, edits, _ in expand_term(query_term, doc_freqs, limit=None)
            )
            base_row = dict(
                request_id=request["request_id"], field=field, query_term=query_term
            )
            expected += [
                dict(base_row, suggestion=term, edits=edits, documents=-neg_doc_freq)
                for edits, neg_doc_freq, term in candidates[:1]
            ]
    assert_same_rows(search.spelling_suggestions(spark, catalogue.folder), expected)


def test_phrase_search(spark, catalogue):
    expected = [
        dict(request_id=request["request_id"], id=doc_id, occurrences=count)
        for request in get_saved_requests(catalogue, "phrase")
        for doc_id, count in plain_index(catalogue).phrase_occurrences(request).items()
    ]
    assert_same_rows(search.phrase_search(spark, catalogue.folder), expected)


def test_mixed_batch_returns_one_row_per_request(spark, catalogue):
    expected = []
    for request in catalogue.rows("search_requests"):
        response = dict(
            request_id=request["request_id"],
            kind=request["kind"],
            total_hits=None,
            top_ids=None,
        )
        if request["kind"] in REQUEST_KINDS:
            hits = plain_index(catalogue).hits_in_order(request)
            response.update(total_hits=len(hits), top_ids=hits[:10])
        expected.append(response)
    assert_same_rows(search.run_search_requests(spark, catalogue.folder), expected)


def test_facets_aggregate_over_all_hits(spark, catalogue):
    index, expected = plain_index(catalogue), []
    for request in get_saved_requests(catalogue, "multi_match"):
        hits = [index.documents[doc_id] for doc_id in index.scores(request)]
        buckets = group_by_key(
            (name, hit["imdb_rating"])
            for hit in hits
            for name in set(hit["genres_names"]) - {None}
        )
        for rank, name in enumerate(
            rank_by_score({name: len(ratings) for name, ratings in buckets.items()})[
                :100
            ],
            start=1,
        ):
            non_null_ratings = [
                rating for rating in buckets[name] if rating is not None
            ]
            bucket = dict(
                request_id=request["request_id"],
                rank=rank,
                genre_name=name,
                documents=len(buckets[name]),
            )
            expected.append(
                {
                    **bucket,
                    "mean_rating": mean(non_null_ratings) if non_null_ratings else None,
                }
            )
    assert_same_rows(search.search_with_facets(spark, catalogue.folder), expected)


def test_explain_scores_reports_term_contributions_for_top_hits(spark, catalogue):
    index, expected = plain_index(catalogue), []
    for request in get_saved_requests(catalogue, "match"):
        field, terms = request["field_name"], index.analyzer.terms(
            request["query_text"]
        )
        for doc_id in rank_by_score(index.scores(request))[:10]:
            term_counts = index.units[field][doc_id, -1]
            expected += [
                dict(
                    request_id=request["request_id"],
                    id=doc_id,
                    term=term,
                    query_tf=terms.count(term),
                    tf=term_counts[term],
                    dl=term_counts.total(),
                    df=index.df[field][term],
                    field_documents=len(index.units[field]),
                    mean_dl=index.mean_dl[field],
                    contribution=terms.count(term)
                    * index.weight(field, term_counts, term),
                )
                for term in term_counts.keys() & terms
            ]
    assert_same_rows(search.explain_scores(spark, catalogue.folder), expected)


def test_ranking_shift_compares_full_collections_before_and_after_sync(
    spark, catalogue
):
    shifts = {}
    for stage, index in (
        ("before", plain_index(catalogue)),
        ("after", plain_index(catalogue, INCREMENTAL_SYNC)),
    ):
        for hit in get_first_page_hits(index, get_saved_requests(catalogue, "match")):
            empty_shift = dict.fromkeys(
                ["rank_before", "score_before", "rank_after", "score_after"]
            )
            shift = shifts.setdefault((hit["request_id"], hit["id"]), empty_shift)
            shift.update({f"rank_{stage}": hit["rank"], f"score_{stage}": hit["score"]})
    expected = [
        dict(request_id=request_id, id=doc_id, **shift)
        for (request_id, doc_id), shift in shifts.items()
    ]
    assert_same_rows(search.ranking_shift_after_sync(spark, catalogue.folder), expected)


def test_acceptance_checks(spark, catalogue):
    index = plain_index(catalogue, FULL_LOAD)
    documents = index.documents.values()
    counts = {
        "all": len(documents),
        "one_writer": sum(
            len(document["writers_names"]) == 1 for document in documents
        ),
        "no_director": sum(not document["directors_names"] for document in documents),
        "genres": min(
            100,
            len({name for document in documents for name in document["genres_names"]}),
        ),
    }
    actor_clause = {"field_name": "actors.name", "query_text": "Velra Camp"}
    hits_by_check = {
        "placeholder": index.scores({"kind": "query_string", "query_text": "N//A"}),
        "fuzzy": index.scores({"kind": "fuzzy", "query_text": "camp"}),
        "actor": index.scores(
            {"kind": "nested", "field_name": "actors", "clauses": [actor_clause]}
        ),
    }
    expected = [
        dict(check_name=name, total=total, top_id=None)
        for name, total in counts.items()
    ]
    for name, hits in hits_by_check.items():
        expected.append(
            dict(
                check_name=name,
                total=len(hits),
                top_id=next(iter(rank_by_score(hits)), None),
            )
        )
    assert_same_rows(search.acceptance_checks(spark, catalogue.folder), expected)
