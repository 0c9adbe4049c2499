"""Helpers for writing test tables, reading them without Spark and comparing results."""

from collections import defaultdict
from contextlib import contextmanager
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelindex.operators.frames import create_literal_df
from reelindex.schemas import TABLE_SCHEMAS


class Catalogue:
    """A directory of Parquet tables that can be read as Python dicts or queried with DuckDB."""

    def __init__(self, folder):
        self.folder = str(folder)

    def rows(self, table):
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def query(self, statement):
        result = self._database.sql(statement)
        return [dict(zip(result.columns, values)) for values in result.fetchall()]

    @cached_property
    def _database(self):
        connection = duckdb.connect()
        for path in Path(self.folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection


def write_tables(folder, tables):
    """Write each table to Parquet. Rows may be dicts, or tuples in schema column order."""
    for table, rows in tables.items():
        schema = TABLE_SCHEMAS[table]
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            f"{folder}/{table}.parquet",
        )
    return Catalogue(folder)


def create_df(spark, schema, rows):
    return create_literal_df(
        spark, rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def collect_as_dicts(df):
    return df.toArrow().to_pylist()


def index_by_key(rows, key="id"):
    """Return a dict of rows indexed by the key column, asserting that the key is unique."""
    rows = collect_as_dicts(rows) if isinstance(rows, DataFrame) else rows
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def assert_same_rows(actual, expected):
    """Assert that two non-empty results have the same rows in any order.

    Column names and column order must match. Floats are compared with a tolerance for rounding error.
    """

    def sort_key(row):
        return repr(
            [
                round(value, 3) + 0 if isinstance(value, float) else value
                for value in row.values()
            ]
        )

    def approx_if_float(value):
        return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value

    actual, expected = (
        collect_as_dicts(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} != {list(expected_row)}"
        approx_row = {
            name: approx_if_float(value) for name, value in expected_row.items()
        }
        assert actual_row == approx_row, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    assert expected, "the comparison covered no row"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def spark_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def build_job_sql_params(*module_pairs):
    """Build pytest parameters that pair each job with the SQL constant of the same name in upper case."""
    return [
        pytest.param(job, getattr(sql_module, name.upper()), id=name)
        for job_module, sql_module in module_pairs
        for name, job in vars(job_module).items()
        if name.islower() and hasattr(sql_module, name.upper())
    ]
