"""Tests for writing and reading bulk files and applying bulk actions to a stored collection."""

from datetime import datetime

import pytest

from reelindex.catalogue import FILM_MODEL
from reelindex.operators.denormalize import denormalize
from reelindex.schemas import BULK_ACTION_SCHEMA
from reelindex.storage.bulk_files import (
    FILE_ACTION_SCHEMA,
    export_documents,
    read_actions,
    read_line_pairs,
)
from reelindex.storage.scratch import materialize
from reelindex.sync.bulk import BulkTarget
from tests.small_catalogue import EditableSource
from tests.support import assert_same_rows, index_by_key, create_df, spark_settings


@pytest.fixture(scope="module")
def documents(spark):
    source = EditableSource(spark)
    source.edit("film_work", "f3", description='Two\r\nlines, "quotes", a \\,   and 😀')
    return materialize(denormalize(source.read_all(FILM_MODEL.tables), FILM_MODEL))


def actions(spark, *id_doc_pairs):
    return create_df(
        spark,
        BULK_ACTION_SCHEMA,
        [
            (action_id, "f1", doc, datetime(2024, 7, 1))
            for action_id, doc in id_doc_pairs
        ],
    )


def test_export_respects_chunk_size_and_round_trips(spark, tmp_path, documents):
    export_documents(
        documents.coalesce(1), "films", str(tmp_path / "files"), chunk_size=3
    )
    file_contents = [
        path.read_bytes() for path in sorted((tmp_path / "files").glob("part-*"))
    ]
    assert [content.count(b"\n") for content in file_contents] == [6, 2]
    assert all(
        content.startswith(b'{"update":{"_index":"films"') and content.endswith(b"\n")
        for content in file_contents
    )

    target = BulkTarget.in_folder(spark, FILM_MODEL, str(tmp_path), FILE_ACTION_SCHEMA)
    target.apply(read_actions(spark, str(tmp_path / "files")))
    assert_same_rows(target.documents.read(), documents)
    assert target.quarantine.read().isEmpty()


def test_repeated_export_does_not_duplicate_documents(spark, tmp_path, documents):
    for export_df in (documents.filter("id = 'f1'"), documents, documents):
        export_documents(export_df, "films", str(tmp_path))
    assert index_by_key(read_line_pairs(spark, str(tmp_path))).keys() == {
        "f1",
        "f2",
        "f3",
        "f4",
    }


def test_export_rejects_directory_with_unrelated_files(tmp_path, documents):
    (tmp_path / "notes.txt").write_text("keep me\n")
    with pytest.raises(FileExistsError):
        export_documents(documents, "films", str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_malformed_line_pair_does_not_affect_other_pairs(spark, tmp_path):
    # The malformed lines are synthetic test data.
    (tmp_path / "files").mkdir()
    action_line = '{"update":{"_id":"f1"}}'
    body_with_whitespace = (
        '{"doc_as_upsert": true, "doc": {"title": "One", "imdb_rating": "7.5"}}'
    )
    body_template = '{"doc":%s,"doc_as_upsert":true}'
    first_file_lines = [action_line, body_with_whitespace, "{cut", body_template % "{}"]
    second_file_lines = [
        action_line,
        body_template % '{"title":"cut',
        action_line,
        body_template % '{"title":"Two"}',
        action_line,
    ]
    (tmp_path / "files" / "1.ndjson").write_text("\r\n".join(first_file_lines) + "\r\n")
    (tmp_path / "files" / "2.ndjson").write_text("\n".join(second_file_lines))

    target = BulkTarget.in_folder(spark, FILM_MODEL, str(tmp_path), FILE_ACTION_SCHEMA)
    target.apply(read_actions(spark, str(tmp_path / "files")))
    assert target.documents.read().select("id", "title", "imdb_rating").collect() == [
        ("f1", "Two", 7.5)
    ]
    assert {row.body_line for row in target.quarantine.read().collect()} == {
        first_file_lines[3],
        second_file_lines[1],
        None,
    }


@pytest.mark.parametrize(
    ("any_order", "final_title"), [(False, "Older"), (True, "Newer")]
)
def test_late_batch_is_applied_idempotently(spark, tmp_path, any_order, final_title):
    target = BulkTarget.in_folder(spark, FILM_MODEL, str(tmp_path), any_order=any_order)
    target.apply(actions(spark, (5, '{"title":"Newer"}')))
    for _ in range(2):
        target.apply(
            actions(
                spark,
                (1, '{"title":"Older","imdb_rating":0}'),
                (2, '{"budget":1}'),
                (2, '{"budget":1}'),
            )
        )
    assert target.documents.read().select(
        "title", "imdb_rating", "genres"
    ).collect() == [(final_title, 0.0, None)]
    assert target.quarantine.read().select("doc", "status").collect() == [
        ('{"budget":1}', "unknown_field")
    ]


def test_reading_large_file_in_splits_preserves_line_pairs(
    spark, tmp_path, monkeypatch
):
    update_template = '{"update":{"_id":"%d"}}\n{"doc":{},"doc_as_upsert":true}\n'
    delete_template = '{"delete":{"_id":"%d"}}\n'
    (tmp_path / "large.ndjson").write_text(
        "".join(
            (update_template if key % 7 else delete_template) % key
            for key in range(300)
        )
    )
    (tmp_path / "small.ndjson").write_text(update_template % 300)
    unsplit_pairs = index_by_key(read_line_pairs(spark, str(tmp_path)))
    assert len(unsplit_pairs) == 301
    assert all(
        (row["body_line"] is None) == (int(key) % 7 == 0)
        for key, row in unsplit_pairs.items()
    )

    monkeypatch.setattr("reelindex.storage.bulk_files.WHOLE_FILE_BYTES", 1000)
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert index_by_key(read_line_pairs(spark, str(tmp_path))) == unsplit_pairs
