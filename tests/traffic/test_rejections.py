"""Tests for listing unresolved rejections when the same documents fail validation in every cycle."""

from reelindex.catalogue import FILM_MODEL
from reelindex.sync.collection import Collection
from tests.support import create_df
from tests.traffic.measuring import (
    FILM_COUNT,
    count_shuffled_rows_with_column,
    collect_shuffle_metrics,
)


def test_does_not_shuffle_superseded_rejections(spark, expected, tmp_path):
    collection = Collection(
        spark, FILM_MODEL, str(tmp_path / "documents"), str(tmp_path / "quarantine")
    )
    collection.documents.replace(
        create_df(spark, FILM_MODEL.schema, (row.values() for row in expected.values()))
    )
    null_title_df = create_df(
        spark,
        FILM_MODEL.schema,
        ({**row, "title": None}.values() for row in expected.values()),
    )
    for version in (1, 2, 3):
        collection.quarantine.add_invalid(null_title_df, version)
    unresolved_df = collection.quarantine.unresolved(collection.documents)
    assert unresolved_df.groupBy(
        "collection_version", "is_stored"
    ).count().collect() == [(3, True, FILM_COUNT)]
    assert (
        count_shuffled_rows_with_column(
            "reasons", collect_shuffle_metrics(unresolved_df)
        )
        < 1.1 * FILM_COUNT
    )


def test_does_not_shuffle_ids_of_never_rejected_documents(spark, expected, tmp_path):
    def create_documents_df(rows, **overrides):
        return create_df(
            spark, FILM_MODEL.schema, ({**row, **overrides}.values() for row in rows)
        )

    collection = Collection(
        spark, FILM_MODEL, str(tmp_path / "documents"), str(tmp_path / "quarantine")
    )
    new_doc, invalid_doc, repaired_doc, *valid_docs = expected.values()
    collection.documents.replace(
        create_documents_df([invalid_doc, repaired_doc, *valid_docs])
    )
    collection.quarantine.add_invalid(
        create_documents_df([new_doc, invalid_doc, repaired_doc], title=None),
        collection.documents.version,
    )
    collection.documents.upsert(create_documents_df([repaired_doc, *valid_docs]))
    unresolved_df = collection.quarantine.unresolved(collection.documents)
    assert sorted(unresolved_df.select("is_stored", "id").collect()) == [
        (False, new_doc["id"]),
        (True, invalid_doc["id"]),
    ]
    assert (
        count_shuffled_rows_with_column("id", collect_shuffle_metrics(unresolved_df))
        < 50
    )
