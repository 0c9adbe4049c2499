"""Input loaders and factories shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelindex.catalogue import FILM_SEARCH_MAPPING, FILM_MODEL
from reelindex.concurrency import run_concurrently
from reelindex.functions.analysis import Analyzer
from reelindex.model import Tables
from reelindex.search.index import IndexStore
from reelindex.sources.parquet import ParquetSource
from reelindex.storage.scratch import new_scratch_path
from reelindex.sync.service import SyncService
from reelindex.sync.settings import SyncSettings


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return ParquetSource(spark, data_dir).read(name)


def load_film_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Load the catalogue's five relational tables."""
    return ParquetSource(spark, data_dir).read_all(FILM_MODEL.tables)


def load_catalogue_analyzer(spark: SparkSession, data_dir: str) -> Analyzer:
    """Load the English and Russian analyzer with the stop words from ``data_dir``."""
    return Analyzer.from_table(table(spark, data_dir, "stop_words"))


def create_empty_sync_service(spark: SparkSession, data_dir: str) -> SyncService:
    """Create a sync service with no stored documents or cursors."""
    return SyncService(
        SyncSettings.in_folder(
            ParquetSource(spark, data_dir), new_scratch_path(spark, "sync")
        )
    )


def create_seeded_sync_service(spark: SparkSession, data_dir: str) -> SyncService:
    """Create a sync service seeded with copies of ``movie_docs`` and ``sync_cursors``, leaving the originals unchanged."""
    service = create_empty_sync_service(spark, data_dir)
    seed_targets = {
        "movie_docs": service.documents,
        "sync_cursors": service.cursors.table,
    }
    run_concurrently(
        spark,
        [
            partial(target.replace, service.source.read(table_name))
            for table_name, target in seed_targets.items()
        ],
    )
    return service


def create_empty_index(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = FILM_SEARCH_MAPPING.text_fields,
) -> IndexStore:
    """Create an empty index store that uses the catalogue's analyzer."""
    return IndexStore(
        spark,
        new_scratch_path(spark, "index"),
        fields,
        load_catalogue_analyzer(spark, data_dir),
    )
