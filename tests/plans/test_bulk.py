"""Test the bulk update jobs against a reference that validates and applies actions sequentially."""

import json
from collections import Counter

import pytest

from reelindex.catalogue import FILM_SEARCH_MAPPING
from reelindex.plans import bulk, streams
from reelindex.plans.bulk_sql import CHANGED_DOCUMENTS
from reelindex.plans.sync_sql import FULL_LOAD, INCREMENTAL_SYNC
from tests import plain_actions
from tests.plain_search import ReferenceAnalyzer, get_field_values
from tests.support import assert_same_rows, index_by_key, group_by_key


def parse_actions(catalogue):
    actions = plain_actions.deduplicate_and_sort(catalogue.rows("bulk_actions"))
    return [
        (action, doc)
        for action in actions
        if (doc := plain_actions.parse_strict_json(action["doc"])) is not None
    ]


@pytest.mark.parametrize(
    ("job", "statement"),
    [(bulk.bulk_export, FULL_LOAD), (bulk.export_changes, CHANGED_DOCUMENTS)],
    ids=["everything", "changes"],
)
def test_exported_lines_round_trip_to_documents(spark, catalogue, job, statement):
    exported = index_by_key(job(spark, catalogue.folder))
    documents = index_by_key(catalogue.query(statement))
    assert documents and exported.keys() == documents.keys()
    for doc_id, row in exported.items():
        assert (
            row["action_line"]
            == '{"update":{"_index":"movies","_id":'
            + json.dumps(doc_id, ensure_ascii=False)
            + "}}"
        )
        assert json.loads(row["body_line"]) == {
            "doc": documents[doc_id],
            "doc_as_upsert": True,
        }
    assert all(
        size <= 500
        for size in Counter(row["chunk_file"] for row in exported.values()).values()
    )


def test_repair_reconciles_only_documents_that_differ_from_full_load(spark, catalogue):
    def sort_arrays(document):
        return {
            name: sorted(value, key=repr) if isinstance(value, list) else value
            for name, value in document.items()
        }

    stored, expected = (
        index_by_key(list(map(sort_arrays, catalogue.query(sql))))
        for sql in (INCREMENTAL_SYNC, FULL_LOAD)
    )
    actions = index_by_key(bulk.repair_search_service(spark, catalogue.folder))
    assert {row["action"] for row in actions.values()} == {"update", "delete"}
    for doc_id, row in actions.items():
        assert json.loads(row["action_line"]) == {
            row["action"]: {"_index": "movies", "_id": doc_id}
        }
        assert stored.pop(doc_id, None) != expected.get(doc_id)
        if row["body_line"] is not None:
            stored[doc_id] = sort_arrays(json.loads(row["body_line"])["doc"])
    assert stored == expected


def test_strict_mapping_statuses(spark, catalogue):
    expected = [
        dict(
            action_id=action["action_id"],
            doc_id=action["doc_id"],
            status=plain_actions.status(action["doc"]),
        )
        for action in plain_actions.deduplicate_and_sort(catalogue.rows("bulk_actions"))
    ]
    assert_same_rows(bulk.enforce_strict_mapping(spark, catalogue.folder), expected)


def test_undeclared_fields(spark, catalogue):
    parsed = parse_actions(catalogue)
    actions_by_field = group_by_key(
        (field, action)
        for action, doc in parsed
        for field in plain_actions.find_undeclared_fields(doc)
    )
    expected = [
        dict(
            parent=parent,
            field_name=name,
            actions=len(actions),
            documents=len({action["doc_id"] for action in actions}),
            first_built_at=min(action["built_at"] for action in actions),
        )
        for (parent, name), actions in actions_by_field.items()
    ]
    assert_same_rows(bulk.undeclared_fields(spark, catalogue.folder), expected)


def test_normalize_ratings(spark, catalogue):
    expected = [
        dict(action_id=action["action_id"], form=form, imdb_rating=rating)
        for action, doc in parse_actions(catalogue)
        if "imdb_rating" in doc
        for form, rating in [plain_actions.rating(doc["imdb_rating"])]
    ]
    assert_same_rows(bulk.normalize_ratings(spark, catalogue.folder), expected)


def test_bulk_upsert_matches_sequential_updates(spark, catalogue):
    expected = plain_actions.apply_actions(
        catalogue.rows("movie_docs"), catalogue.rows("bulk_actions")
    )
    assert_same_rows(bulk.bulk_upsert(spark, catalogue.folder), expected)


def test_streaming_upsert_handles_out_of_order_actions(spark, catalogue):
    actions = catalogue.rows("bulk_actions")
    last_action_ids = {
        action["doc_id"]: action["action_id"]
        for action in plain_actions.accepted(actions)
    }
    documents = plain_actions.apply_actions(catalogue.rows("movie_docs"), actions)
    expected = [
        {**document, "last_action_id": last_action_ids.get(document["id"])}
        for document in documents
    ]
    assert_same_rows(streams.stream_bulk_upsert(spark, catalogue.folder), expected)


def test_search_alerts(spark, catalogue):
    analyzer = ReferenceAnalyzer(catalogue.rows("stop_words"))
    searches = [
        (
            request["request_id"],
            request["field_name"],
            analyzer.terms(request["query_text"]),
        )
        for request in catalogue.rows("search_requests")
        if request["kind"] == "match"
        and request["field_name"] in FILM_SEARCH_MAPPING.top_level
    ]
    matches = []
    for action in plain_actions.accepted(catalogue.rows("bulk_actions")):
        doc = plain_actions.parse_strict_json(action["doc"])
        doc_terms = {
            field: set(analyzer.terms(*get_field_values(doc, field)))
            for field in FILM_SEARCH_MAPPING.top_level
        }
        matched_ids = (
            request_id
            for request_id, field, terms in searches
            if doc_terms[field].intersection(terms)
        )
        matches += [
            ((request_id, action["doc_id"]), action["action_id"])
            for request_id in matched_ids
        ]
    expected = [
        dict(
            request_id=request_id,
            doc_id=doc_id,
            first_action_id=min(action_ids),
            actions=len(action_ids),
        )
        for (request_id, doc_id), action_ids in group_by_key(matches).items()
    ]
    assert_same_rows(streams.stream_search_alerts(spark, catalogue.folder), expected)
