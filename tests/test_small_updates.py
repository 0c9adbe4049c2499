"""Small updates to large tables use broadcast joins and read only the buckets that contain their keys."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from reelindex.catalogue import FILM_MODEL, PERSON_FEED
from reelindex.functions.analysis import LOWERCASE_ANALYZER
from reelindex.schemas import BULK_ACTION_SCHEMA, TEXT, record
from reelindex.search.index import IndexStore
from reelindex.search.searcher import Searcher
from reelindex.sources.parquet import ParquetSource
from reelindex.storage.keyed_table import KeyedTable
from reelindex.sync.bulk import BulkTarget
from reelindex.sync.service import SyncService
from reelindex.sync.settings import SyncSettings
from tests.small_catalogue import LOADED_AT, later
from tests.support import (
    assert_same_rows,
    index_by_key,
    create_df,
    get_physical_plan,
    spark_settings,
    write_tables,
)

FILM_COUNT = 20_000


@pytest.fixture(scope="module", autouse=True)
def as_if_large(spark):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        yield


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    return str(tmp_path_factory.mktemp("store"))


@pytest.fixture(scope="module")
def service(spark, tmp_path_factory, store):
    """Return a loaded sync service where one person has half of the credits and another has a pending change."""
    indices = range(FILM_COUNT)
    tables = {
        "film_work": [
            (f"f{n}", f"Film {n}", None, None, "movie", LOADED_AT) for n in indices
        ],
        "person": [(f"p{n}", f"Person {n}", later(days=int(n == 7))) for n in indices],
        "genre": [("g", "Drama", LOADED_AT)],
        "person_film_work": [
            (f"f{n}", person_id, "actor")
            for n in indices
            for person_id in (f"p{n}", "p0")
        ],
        "genre_film_work": [(f"f{n}", "g") for n in indices],
    }
    source = ParquetSource(
        spark, write_tables(tmp_path_factory.mktemp("source"), tables).folder
    )
    service = SyncService(SyncSettings.in_folder(source, store))
    service.run_cycle(up_to={PERSON_FEED: LOADED_AT})
    assert service.documents.read().filter("size(actors) = 2").count() == FILM_COUNT - 1
    return service


@pytest.fixture
def plans(service, monkeypatch):
    """Capture the physical plan of every subsequent Parquet write."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        captured_plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return captured_plans


def test_small_sync_cycle_does_not_shuffle_link_or_member_tables(service, plans):
    version_before = service.documents.version
    service.run_cycle()
    assert index_by_key(service.documents.written_after(version_before))["f7"][
        "actors_names"
    ] == ["Person 0", "Person 7"]
    assert plans and not any(
        "hashpartitioning(member_id" in plan or "_salt" in plan for plan in plans
    )


def test_small_bulk_update_filters_documents_with_broadcast_semi_join(
    spark, store, plans
):
    target = BulkTarget.in_folder(spark, FILM_MODEL, store)
    version_before = target.documents.version
    target.apply(
        create_df(
            spark, BULK_ACTION_SCHEMA, [(1, "f9", '{"imdb_rating":1}', LOADED_AT)]
        )
    )
    assert target.documents.written_after(version_before).select(
        "title", "imdb_rating"
    ).collect() == [("Film 9", 1.0)]
    semi_joins = [
        line for plan in plans for line in plan.splitlines() if "LeftSemi" in line
    ]
    assert semi_joins and all("BroadcastHashJoin" in line for line in semi_joins)


@pytest.fixture
def bucketed(spark, tmp_path, monkeypatch):
    """Yield a collection and its index, with the bucket size lowered so that both are partitioned."""
    monkeypatch.setattr("reelindex.storage.keyed_table.BUCKET_BYTES", 2000)
    collection = KeyedTable(
        spark, str(tmp_path / "documents"), record(id=TEXT, title=TEXT), max_upserts=1
    )
    collection.replace(
        spark.range(1000).selectExpr(
            "concat('f', id) AS id", "concat('film w', id % 50) AS title"
        )
    )
    index = IndexStore(spark, str(tmp_path / "index"), ["title"], LOWERCASE_ANALYZER)
    index.follow(collection)
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield collection, index


def find_table_scans(table_name, plans):
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if f"/{table_name}/0000000001-replace" in line
    ]


def test_single_document_update_and_single_term_search_prune_to_one_bucket(
    spark, bucketed, plans
):
    collection, index = bucketed
    plans.clear()
    collection.upsert(create_df(spark, collection.schema, [("f7", "film w8")]))
    index.follow(collection)
    hits_df = Searcher(index.open()).match("title", "w7")
    assert index_by_key(hits_df).keys() == {f"f{n}" for n in range(57, 1000, 50)}
    search_scans = find_table_scans("postings", [get_physical_plan(hits_df)])
    for scans in (
        find_table_scans("documents", plans),
        find_table_scans("postings", plans),
        search_scans,
    ):
        assert scans and all(
            re.search(r"PartitionFilters: \[[^]]*\(_bucket#\d+ = \d+\)", scan)
            for scan in scans
        )
    outlier_terms_df = index.frequencies.read().filter("df != 20").select("term", "df")
    assert dict(outlier_terms_df.collect()) == {"film": 1000, "w7": 19, "w8": 21}


def test_lookup_matches_join_across_folders_with_different_bucket_counts(
    spark, bucketed, monkeypatch
):
    collection, _ = bucketed
    for step in (3, 5, 7):
        collection.upsert(
            spark.range(0, 1000, step).selectExpr(
                "concat('f', id) AS id", f"'by {step}' AS title"
            )
        )
    keys_df = spark.range(100, 110).selectExpr("concat('f', id) AS id")
    assert any(
        write.kind == "compact" and write.buckets for write in collection.writes.live()
    )
    assert_same_rows(collection.lookup(keys_df), collection.read().join(keys_df, "id"))
    monkeypatch.setattr("reelindex.storage.keyed_table.MAX_PUSHED_KEYS", 2)
    assert_same_rows(collection.lookup(keys_df), collection.read().join(keys_df, "id"))
