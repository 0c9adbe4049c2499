"""Fixtures for tests that bound shuffle volume, using the query plans for tables too large to broadcast."""

import pytest
from pyspark.sql import DataFrameWriter

from reelindex.catalogue import FILM_MODEL
from reelindex.operators.denormalize import denormalize
from reelindex.sources.parquet import ParquetSource
from tests.support import index_by_key, spark_settings, write_tables
from tests.traffic.measuring import (
    build_catalogue_tables,
    collect_scan_metrics,
    collect_shuffle_metrics,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.enabled": "false",
        "shuffle.partitions": "2",
    }
    with spark_settings(
        spark, {f"spark.sql.{name}": value for name, value in settings.items()}
    ):
        yield


@pytest.fixture(scope="session")
def source(spark, tmp_path_factory):
    return ParquetSource(
        spark,
        write_tables(
            tmp_path_factory.mktemp("source"), build_catalogue_tables()
        ).folder,
    )


@pytest.fixture(scope="session")
def expected(source):
    """Return the expected documents keyed by id, built with the query plans for small tables."""
    return index_by_key(denormalize(source.read_all(FILM_MODEL.tables), FILM_MODEL))


@pytest.fixture
def shuffles(monkeypatch):
    """Capture shuffle metrics for every subsequent Parquet write."""
    shuffle_metrics = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, path):
        shuffle_metrics.extend(collect_shuffle_metrics(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    return shuffle_metrics


@pytest.fixture
def scans(monkeypatch):
    """Capture scan metrics for every subsequent Parquet write."""
    scan_metrics = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, path):
        scan_metrics.extend(collect_scan_metrics(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    return scan_metrics
