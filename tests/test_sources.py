"""Tests for the Parquet and JDBC sources. JDBC tests use Spark's embedded Derby database in the test JVM."""

import uuid

import pytest
from pyspark.errors import AnalysisException

from reelindex.catalogue import FILM_MODEL
from reelindex.operators.changes import TimeRange, scan_changes
from reelindex.operators.denormalize import denormalize, denormalize_subset
from reelindex.schemas import DOUBLE, TABLE_SCHEMAS, TEXT, TIMESTAMP_NTZ
from reelindex.sources.jdbc import (
    JdbcSource,
    build_partition_predicates,
    build_uuid_predicates,
)
from reelindex.sources.landing import profile_columns, land_tables
from reelindex.sources.parquet import ParquetSource
from reelindex.sync.service import SyncService
from reelindex.sync.settings import SyncSettings
from tests.small_catalogue import LOADED_AT, EditableSource, later, build_small_tables
from tests.support import (
    assert_same_rows,
    index_by_key,
    create_df,
    get_physical_plan,
    write_tables,
)


@pytest.fixture
def parquet(spark, tmp_path):
    return ParquetSource(
        spark, write_tables(tmp_path, {**build_small_tables(), "genre": []}).folder
    )


def execute(spark, url, *statements):
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    for statement in statements:
        connection.createStatement().execute(statement)
    connection.close()


@pytest.fixture
def database_url(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    sql_types = {TEXT: "VARCHAR(200)", DOUBLE: "DOUBLE", TIMESTAMP_NTZ: "TIMESTAMP"}
    for table, rows in build_small_tables().items():
        columns = ", ".join(
            f"{field.name} {sql_types[field.dataType]}"
            for field in TABLE_SCHEMAS[table]
        )
        values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
        execute(
            spark,
            url,
            f"CREATE TABLE content.{table} ({columns})",
            f"INSERT INTO content.{table} VALUES {values}",
        )
    return url


def literal(value):
    return (
        "NULL"
        if value is None
        else str(value) if isinstance(value, float) else f"'{value}'"
    )


@pytest.mark.parametrize(
    "wanted", [{"studio": None}, {"person": ["age"]}, {"person": []}]
)
def test_land_tables_rejects_invalid_table_or_columns_before_writing(
    parquet, tmp_path, wanted
):
    with pytest.raises(ValueError):
        land_tables(parquet, {"film_work": None, **wanted}, str(tmp_path / "landing"))
    assert not (tmp_path / "landing").exists()


def test_land_tables_writes_selected_columns_and_does_not_overwrite(parquet, tmp_path):
    columns_by_table = {"person": ["full_name"], "genre": ["name"]}
    landing_dir = str(tmp_path / "landing")
    profile_df = profile_columns(
        land_tables(parquet, columns_by_table, landing_dir).read_all(columns_by_table)
    )
    assert sorted(map(tuple, profile_df.collect())) == [
        ("genre", "name", 0, 0, 0),
        ("person", "full_name", 6, 0, 5),
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        land_tables(parquet, columns_by_table, landing_dir)


def test_change_scan_pushes_down_cursor_filter_and_prunes_columns(
    spark, parquet, database_url
):
    for source in (parquet, JdbcSource(spark, database_url)):
        changes_df = scan_changes(
            source.read_all(["person"]),
            FILM_MODEL,
            {"person_data": TimeRange(after=LOADED_AT)},
        )
        plan = get_physical_plan(changes_df).lower()
        assert "greaterthan(updated_at" in plan
        assert "full_name" not in plan


@pytest.mark.parametrize("max_lookup_keys", [0, 2, 1000])
def test_incremental_sync_from_jdbc_source(
    spark, tmp_path, database_url, max_lookup_keys
):
    jdbc_source = JdbcSource(
        spark,
        database_url,
        slices=build_partition_predicates(FILM_MODEL, 3),
        max_lookup_keys=max_lookup_keys,
    )
    service = SyncService(SyncSettings.in_folder(jdbc_source, str(tmp_path / "store")))
    service.run_cycle()
    initial_version = service.documents.version

    expected_source = EditableSource(spark)
    expected_source.edit(
        "person", "p2", full_name="Ivan Vale", updated_at=later(microseconds=1)
    )
    update_clause = f"SET full_name = 'Ivan Vale', updated_at = '{later(microseconds=1)}' WHERE id = 'p2'"
    execute(spark, database_url, f"UPDATE content.person {update_clause}")
    service.run_cycle()
    assert index_by_key(service.documents.written_after(initial_version)).keys() == {
        "f1",
        "f4",
    }
    assert_same_rows(
        service.documents.read(),
        denormalize(expected_source.read_all(FILM_MODEL.tables), FILM_MODEL),
    )


def test_denormalize_subset_matches_filtered_full_denormalization(spark, database_url):
    tables = JdbcSource(spark, database_url).read_all(FILM_MODEL.tables)
    film_ids_df = create_df(
        spark, "id string", [("f1",), ("f3",), ("f4",), ("absent",)]
    )
    assert_same_rows(
        denormalize_subset(tables, FILM_MODEL, film_ids_df),
        denormalize(tables, FILM_MODEL).filter("id != 'f2'"),
    )


def test_small_key_lookup_is_pushed_down_to_database(spark, database_url):
    tables = JdbcSource(spark, database_url).read_for_roots(
        FILM_MODEL, create_df(spark, "id string", [("f2",), ("it's",)])
    )
    assert index_by_key(tables["person"]).keys() == {"p3", "p4"}
    assert "*In(FILM_WORK_ID" in get_physical_plan(tables["person_film_work"])


def test_only_connection_errors_count_as_outage(spark, database_url):
    source = JdbcSource(spark, database_url, namespace="elsewhere")
    with pytest.raises(Exception, match="ELSEWHERE") as missing_schema_error:
        source.read("person")
    assert not source.is_outage(missing_schema_error.value)
    assert source.is_outage(
        RuntimeError(
            "Job aborted\nCaused by: java.net.ConnectException: Connection refused"
        )
    )


@pytest.mark.parametrize("count", [1, 2, 7])
def test_uuid_partition_predicates_cover_every_row_exactly_once(spark, count):
    keys = [str(uuid.UUID(int=(i << 128) // 70)) for i in range(70)] + [None, "", "zzz"]
    df = create_df(spark, "id string", [(key,) for key in keys])
    partition_sizes = [
        df.filter(predicate).count() for predicate in build_uuid_predicates("id", count)
    ]
    assert sum(partition_sizes) == len(keys)
    assert (
        len(partition_sizes) == count
        and max(partition_sizes) - min(partition_sizes) <= 2
    )


def test_jdbc_string_columns_are_cast_or_quarantined(spark, tmp_path, database_url):
    def insert_films(**films):
        rows = (
            f"('{key}', 'Title', NULL, {literal(rating)}, 'movie', '{updated_at}')"
            for key, (rating, updated_at) in films.items()
        )
        execute(
            spark,
            database_url,
            f"INSERT INTO content.film_work VALUES {', '.join(rows)}",
        )

    columns = ", ".join(
        f"{name} VARCHAR(40)" for name in TABLE_SCHEMAS["film_work"].names
    )
    execute(
        spark,
        database_url,
        "DROP TABLE content.film_work",
        f"CREATE TABLE content.film_work ({columns})",
    )
    service = SyncService(
        SyncSettings.in_folder(JdbcSource(spark, database_url), str(tmp_path / "store"))
    )
    # The malformed values are synthetic test data.
    ratings = dict(a="7.5", b="", c=None, d="0", e="N/A", f="7,5", g="NaN", h="1e999")
    insert_films(
        **{key: (rating, LOADED_AT) for key, rating in ratings.items()},
        i=("7f", "unknown"),
    )
    service.run_cycle()
    insert_films(j=("1", later(days=1)), k=("2", "2024"))
    service.run_cycle()

    assert dict(service.documents.read().select("id", "imdb_rating").collect()) == dict(
        a=7.5, b=None, c=None, d=0, j=1
    )
    quarantined_rows = service.collection.quarantine.unresolved(
        service.documents
    ).collect()
    assert {row.id: (row.reasons, row.unreadable) for row in quarantined_rows} == {
        **{key: (["imdb_rating"], {"imdb_rating": ratings[key]}) for key in "efgh"},
        "i": (
            ["imdb_rating", "updated_at"],
            {"imdb_rating": "7f", "updated_at": "unknown"},
        ),
        "k": (["updated_at"], {"updated_at": "2024"}),
    }
