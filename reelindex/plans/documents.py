"""Jobs that build derived datasets: landing copies, flat exports and additional collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from reelindex.catalogue import CREDIT_RELATION, FILM_MODEL, GENRE_RELATION
from reelindex.model import DocumentModel, Entity, Relation
from reelindex.operators.denormalize import denormalize, flatten
from reelindex.operators.profiles import build_genre_profiles, build_person_profiles
from reelindex.operators.renames import patch_member_names
from reelindex.plans.inputs import load_film_tables, table
from reelindex.schemas import LONG, NAMES, TEXT, record
from reelindex.sources.landing import profile_columns, land_tables
from reelindex.sources.parquet import ParquetSource
from reelindex.storage.keyed_table import KeyedTable
from reelindex.storage.scratch import materialize, new_scratch_path

_ORDER_MEMBERS = ArrayType(record(id=LONG, name=TEXT))

ORDERS = DocumentModel(
    root=Entity("orders", key="o_orderkey"),
    fields={"status": "o_orderstatus"},
    relations=(
        Relation(
            member=Entity("supplier", key="s_suppkey"),
            name_column="s_name",
            link_table="lineitem",
            root_ref="l_orderkey",
            member_ref="l_suppkey",
            lists={"suppliers": None},
        ),
        Relation(
            member=Entity("part", key="p_partkey"),
            name_column="p_name",
            link_table="lineitem",
            root_ref="l_orderkey",
            member_ref="l_partkey",
            lists={"parts_a": "A", "parts_n": "N", "parts_r": "R"},
            role_column="l_returnflag",
        ),
    ),
    schema=record(
        id=LONG,
        status=TEXT,
        suppliers=_ORDER_MEMBERS,
        suppliers_names=NAMES,
        parts_a=_ORDER_MEMBERS,
        parts_n=_ORDER_MEMBERS,
        parts_r=_ORDER_MEMBERS,
    ),
)


def source_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the five source tables to a landing directory and profile every column for reconciliation."""
    landing_source = land_tables(
        ParquetSource(spark, data_dir),
        dict.fromkeys(FILM_MODEL.tables),
        new_scratch_path(spark, "landing"),
    )
    return profile_columns(landing_source.read_all(FILM_MODEL.tables))


def flat_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join films to their credits, preserving films without credits and dangling links."""
    flat_df = flatten(load_film_tables(spark, data_dir), FILM_MODEL, CREDIT_RELATION)
    return flat_df.selectExpr(
        "id AS film_id",
        "title",
        "member_id AS person_id",
        "name AS full_name",
        "role",
        "listed",
    )


def flat_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join films to their genres, preserving films without genres and dangling links."""
    flat_df = flatten(load_film_tables(spark, data_dir), FILM_MODEL, GENRE_RELATION)
    return flat_df.selectExpr(
        "id AS film_id", "title", "member_id AS genre_id", "name AS genre_name"
    )


def person_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one document per person with their roles, film count and 10 highest-rated films."""
    return _store_documents(
        build_person_profiles(load_film_tables(spark, data_dir)), "persons"
    ).read()


def genre_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one document per genre with its film count, mean rating and 10 highest-rated films."""
    return _store_documents(
        build_genre_profiles(load_film_tables(spark, data_dir)), "genres"
    ).read()


def denormalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested document per order, reusing the film denormalization logic with an integer-keyed model."""
    return denormalize(ParquetSource(spark, data_dir).read_all(ORDERS.tables), ORDERS)


def patch_embedded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stale person and genre names in the stored collection and return the patched member lists."""
    collection = _store_documents(table(spark, data_dir, "movie_docs"), "documents")
    member_lists = collection.read().drop(*FILM_MODEL.fields)
    patched_lists = materialize(
        patch_member_names(member_lists, load_film_tables(spark, data_dir), FILM_MODEL)
    )
    collection.upsert_columns(patched_lists.drop("patched"))
    return patched_lists.select("id", "patched", *member_lists.drop("id").columns)


def _store_documents(documents: DataFrame, name: str) -> KeyedTable:
    spark = documents.sparkSession
    collection = KeyedTable(spark, new_scratch_path(spark, name), documents.schema)
    collection.replace(documents)
    return collection
