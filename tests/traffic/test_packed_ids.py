"""Tests that ids packed for a shuffle round-trip unchanged."""

from reelindex.catalogue import CREDIT_RELATION, FILM_MODEL
from reelindex.operators.denormalize import denormalize
from reelindex.operators.keys import unpack_id, with_packed_ids
from reelindex.operators.links import get_valid_links
from reelindex.plans.inputs import load_film_tables
from tests.support import assert_same_rows, collect_as_dicts, create_df, spark_settings
from tests.traffic.measuring import key


def test_only_canonical_uuids_pack_to_16_bytes_and_all_ids_round_trip(spark):
    uuid = key("any")
    ids = [
        uuid,
        uuid.upper(),
        f"{uuid}\n",
        uuid.replace("-", ""),
        "sixteen letters!",
        "",
        "\0",
        "Ёж",
        None,
    ]
    packed_df = with_packed_ids(
        create_df(spark, "id string, text string", zip(ids, ids))
    )
    assert packed_df.filter("length(id) = 16").select("text").collect() == [(uuid,)]
    assert dict(packed_df.select("text", unpack_id(packed_df["id"])).collect()) == dict(
        zip(ids, ids)
    )


def test_packing_preserves_documents_and_links_of_edge_case_catalogue(spark, catalogue):
    def build_documents_and_links():
        tables = load_film_tables(spark, catalogue.folder)
        return collect_as_dicts(denormalize(tables, FILM_MODEL)), collect_as_dicts(
            get_valid_links(tables, FILM_MODEL, CREDIT_RELATION)
        )

    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        unpacked_results = build_documents_and_links()
    for actual_rows, expected_rows in zip(
        build_documents_and_links(), unpacked_results
    ):
        assert_same_rows(actual_rows, expected_rows)
