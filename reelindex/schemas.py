"""Explicit schemas for the jobs' input tables. Schemas are never inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType([*schema.fields, *record(**fields).fields])


# Sources that cast types record unparseable values in this column, as a map of field name to raw text.
UNPARSED_COLUMN = "unreadable"
RAW_VALUES = MapType(TEXT, TEXT)

NAMES = ArrayType(TEXT)
MEMBERS = ArrayType(record(id=TEXT, name=TEXT))

FILM_DOCUMENT_SCHEMA = record(
    id=TEXT,
    imdb_rating=DOUBLE,
    title=TEXT,
    description=TEXT,
    filmwork_type=TEXT,
    genres_names=NAMES,
    genres=MEMBERS,
    directors_names=NAMES,
    actors_names=NAMES,
    writers_names=NAMES,
    directors=MEMBERS,
    actors=MEMBERS,
    writers=MEMBERS,
)

CURSOR_SCHEMA = record(feed=TEXT, updated_at=TIMESTAMP_NTZ)
CHANGE_RECORD_SCHEMA = record(
    feed=TEXT, id=TEXT, updated_at=TIMESTAMP_NTZ, received_at=TIMESTAMP_NTZ
)
BULK_ACTION_SCHEMA = record(
    action_id=LONG, doc_id=TEXT, doc=TEXT, built_at=TIMESTAMP_NTZ
)
SEARCH_REQUEST_SCHEMA = record(
    request_id=LONG,
    kind=TEXT,
    field_name=TEXT,
    query_text=TEXT,
    clauses=ArrayType(record(field_name=TEXT, query_text=TEXT)),
)

TABLE_SCHEMAS = {
    "film_work": record(
        id=TEXT,
        title=TEXT,
        description=TEXT,
        rating=DOUBLE,
        type=TEXT,
        updated_at=TIMESTAMP_NTZ,
    ),
    "person": record(id=TEXT, full_name=TEXT, updated_at=TIMESTAMP_NTZ),
    "genre": record(id=TEXT, name=TEXT, updated_at=TIMESTAMP_NTZ),
    "person_film_work": record(film_work_id=TEXT, person_id=TEXT, role=TEXT),
    "genre_film_work": record(film_work_id=TEXT, genre_id=TEXT),
    "sync_cursors": CURSOR_SCHEMA,
    "source_edits": record(
        edit_id=LONG,
        poll_no=INT,
        table_name=TEXT,
        id=TEXT,
        title=TEXT,
        description=TEXT,
        rating=DOUBLE,
        type=TEXT,
        name=TEXT,
        updated_at=TIMESTAMP_NTZ,
    ),
    "change_feed": CHANGE_RECORD_SCHEMA,
    "movie_docs": FILM_DOCUMENT_SCHEMA,
    "bulk_actions": BULK_ACTION_SCHEMA,
    "search_requests": SEARCH_REQUEST_SCHEMA,
    "stop_words": record(word=TEXT, lang=TEXT),
    "orders": record(o_orderkey=LONG, o_orderstatus=TEXT),
    "lineitem": record(
        l_orderkey=LONG, l_partkey=LONG, l_suppkey=LONG, l_returnflag=TEXT
    ),
    "part": record(p_partkey=LONG, p_name=TEXT),
    "supplier": record(s_suppkey=LONG, s_name=TEXT),
    "documents": record(doc_id=LONG, text=TEXT),
}
