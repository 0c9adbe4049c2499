"""Tests for publishing documents to a search service. Responses are stubbed; no network connection is opened."""

import io
import json
import subprocess
import sys
import urllib.error
import uuid
from collections import Counter
from dataclasses import replace

import pytest
from pyspark import cloudpickle

from reelindex.catalogue import FILM_SEARCH_MAPPING, FILM_MODEL
from reelindex.functions.analysis import Analyzer
from reelindex.retry import ExponentialBackoff
from reelindex.schemas import TEXT, record
from reelindex.search.definition import build_collection_definition
from reelindex.storage.keyed_table import KeyedTable
from reelindex.storage.publisher import Publisher
from reelindex.storage.search_service import HttpTransport, SearchService
from reelindex.sync.service import SyncService
from reelindex.sync.settings import SyncSettings
from reelindex.workspace import Workspace
from tests.small_catalogue import EditableSource
from tests.support import index_by_key, create_df


def make_stub_service(*responses):
    """Return a service whose transport returns or raises the responses in order, and the list of recorded requests."""
    requests, responses = [], iter(responses)

    def transport(method, path, body):
        requests.append((method, path, body))
        if isinstance(response := next(responses), Exception):
            raise response
        return response

    return (
        SearchService(transport, "films", backoff=ExponentialBackoff(first=0)),
        requests,
    )


def outcomes(**statuses):
    return 200, json.dumps(
        {
            "items": [
                {"update": {"_id": key, "status": status}}
                for key, status in statuses.items()
            ]
        }
    )


@pytest.mark.parametrize("status", [409, 429, 500])
def test_retries_only_items_with_transient_failures(status):
    service, requests = make_stub_service(
        ConnectionResetError(), (503, ""), outcomes(a=201, b=status), outcomes(b=200)
    )
    results = service.send_chunk(["a1\na2", "b1\nb2"])
    assert [(result["id"], result["status"]) for result in results] == [
        ("a", 201),
        ("b", 200),
    ]
    assert [body for _, _, body in requests] == ["a1\na2\nb1\nb2\n"] * 3 + ["b1\nb2\n"]


def test_permanent_error_is_not_retried():
    service, _ = make_stub_service((401, "who are you"))
    with pytest.raises(RuntimeError, match="who are you"):
        service.send_chunk(["a1\na2"])


@pytest.mark.parametrize(
    ("status", "methods"), [(200, ["HEAD"]), (404, ["HEAD", "PUT"])]
)
def test_collection_is_created_only_if_missing(status, methods):
    service, requests = make_stub_service((status, ""), (200, ""))
    service.create_if_missing({"mappings": {}})
    assert [(method, path) for method, path, _ in requests] == [
        (method, "/films") for method in methods
    ]


def test_http_transport_builds_requests_and_translates_errors(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.full_url, request.data) == (
            "http://search.invalid/_bulk",
            "ё\n".encode(),
        )
        assert request.get_header("Content-type") == "application/x-ndjson"
        raise errors.pop(0)

    errors = [
        urllib.error.HTTPError("", 429, "", {}, io.BytesIO(b"busy")),
        urllib.error.URLError("no route"),
    ]
    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    transport = HttpTransport("http://search.invalid/")
    assert transport("POST", "/_bulk", "ё\n") == (429, "busy")
    with pytest.raises(ConnectionError):
        transport("POST", "/_bulk", "ё\n")


def make_recording_transport(folder, rejected_id):
    """Return a fake transport that records each bulk request in a file.

    It always rejects `rejected_id` and resets the connection on every other call, starting with the first.
    """
    calls = []

    def transport(method, path, body):
        calls.append(path)
        if len(calls) % 2:
            raise ConnectionResetError
        if method != "POST":
            return 200, ""
        action_lines = [
            line for line in map(json.loads, body.splitlines()) if "doc" not in line
        ]
        actions = [
            (op_type, line[op_type]["_id"]) for line in action_lines for op_type in line
        ]
        (folder / f"{uuid.uuid4()}.sent").write_text(
            " ".join("-" * (op_type == "delete") + key for op_type, key in actions)
        )
        rejection = {"status": 400, "error": {"type": "too_long"}}
        items = [
            {
                op_type: {
                    "_id": key,
                    **(rejection if key == rejected_id else {"status": 200}),
                }
            }
            for op_type, key in actions
        ]
        return 200, json.dumps({"items": items})

    return transport


def read_sent_requests(folder):
    return sorted(path.read_text() for path in folder.glob("*.sent"))


def test_publisher_sends_each_write_once_in_chunks_and_retries_rejected_documents(
    spark, tmp_path
):
    collection = KeyedTable(spark, str(tmp_path / "documents"), record(id=TEXT))
    service = SearchService(
        make_recording_transport(tmp_path, "e"),
        "films",
        chunk_size=2,
        backoff=ExponentialBackoff(first=0),
    )
    publisher = Publisher(spark, str(tmp_path / "receipts"), service, {})
    for keys in ("abcde", "af"):
        collection.upsert(create_df(spark, collection.schema, keys).coalesce(1))
        assert publisher.follow(collection) == publisher.follow(collection) == 1
    assert read_sent_requests(tmp_path) == ["a b", "a f", "c d", "e", "e"]
    assert index_by_key(publisher.refused()) == {
        "e": {"id": "e", "status": 400, "error": '{"type": "too_long"}'}
    }

    recovered_service = replace(
        service, transport=make_recording_transport(tmp_path, None)
    )
    assert (
        Publisher(spark, str(tmp_path / "receipts"), recovered_service, {}).follow(
            collection
        )
        == 0
    )
    assert read_sent_requests(tmp_path).count("e") == 3


def test_sync_retries_outages_reports_rejections_and_propagates_deletes_after_rebuild(
    spark, tmp_path
):
    source = EditableSource(spark)
    workspace = Workspace(spark, str(tmp_path))
    search_service = SearchService(
        make_recording_transport(tmp_path, "f2"),
        "films",
        backoff=ExponentialBackoff(first=0),
    )
    publisher = workspace.publisher(search_service)
    sync_service = SyncService(
        SyncSettings.in_folder(
            source, str(tmp_path), backoff=ExponentialBackoff(first=0)
        ),
        [publisher.follow],
    )
    source.outages = 2
    assert {report.undelivered for report in next(sync_service.poll())} == {1}
    rejected_df = workspace.rejected().select("id", "reasons")
    assert rejected_df.collect() == [
        ("f2", ['films answered 400: {"type": "too_long"}'])
    ]

    source.delete("film_work", "f3")
    source.outages = 2
    sync_service.rebuild()
    assert Counter(" ".join(read_sent_requests(tmp_path)).split()) == {
        "f1": 2,
        "f2": 2,
        "f3": 1,
        "f4": 2,
        "-f3": 1,
    }


def test_client_deserializes_on_executor_without_library_installed():
    client = SearchService(
        HttpTransport("http://search.invalid"), "films", chunk_size=7
    )
    script = "import pickle, sys; sys.modules['reelindex'] = None; print(pickle.load(sys.stdin.buffer).chunk_size)"
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=cloudpickle.dumps(client)
        ).strip()
        == b"7"
    )


def test_collection_definition_has_strict_mapping_and_matches_analyzer():
    definition = build_collection_definition(
        FILM_MODEL.schema, FILM_SEARCH_MAPPING, Analyzer(stop_words={"en": ["the"]})
    )
    text = {"type": "text", "analyzer": "ru_en"}
    keyword = {"type": "keyword"}
    fields = definition["mappings"]["properties"]
    assert (
        definition["mappings"]["dynamic"] == "strict"
        and list(fields) == FILM_MODEL.schema.names
    )
    assert (fields["id"], fields["imdb_rating"], fields["actors_names"]) == (
        keyword,
        {"type": "float"},
        text,
    )
    assert (
        fields["title"]
        == fields["genres_names"]
        == {**text, "fields": {"raw": keyword}}
    )
    assert fields["actors"] == {
        "type": "nested",
        "dynamic": "strict",
        "properties": {"id": keyword, "name": text},
    }

    filters = definition["settings"]["analysis"]["filter"]
    assert (
        filters["english_stop"]["stopwords"],
        filters["russian_stop"]["stopwords"],
    ) == (["the"], "_russian_")
