"""Source for tables stored as Parquet."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelindex.operators.frames import get_input_bytes
from reelindex.schemas import TABLE_SCHEMAS
from reelindex.sources.base import Source
from reelindex.sources.conversion import convert
from reelindex.storage.folders import get_file_fingerprints


class ParquetSource(Source):
    """Reads from a directory with one ``<table>.parquet`` file or dataset per table.

    With ``untyped``, columns may be stored as other types, such as strings, and are cast to the declared schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, StructType] = TABLE_SCHEMAS,
        untyped: bool = False,
    ) -> None:
        super().__init__(spark, schemas)
        self.folder = str(folder).rstrip("/")
        self.untyped = untyped

    def path_of(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def check_present(self, tables: Iterable[str]) -> None:
        """Raise ``FileNotFoundError`` if a table has no Parquet files.

        Even an empty table has a file, so an empty directory indicates a failed copy or a missing mount.
        """
        for table, df in self.read_all(tables).items():
            if not get_input_bytes(df):
                raise FileNotFoundError(f"{self.path_of(table)} holds no Parquet file")

    def revision(self, tables: Iterable[str]) -> Hashable:
        """Return the tables' file fingerprints. Parquet data only changes by adding, removing or rewriting files."""
        return tuple(
            get_file_fingerprints(self.spark, self.path_of(table)) for table in tables
        )

    def _scan(self, table: str, schema: StructType) -> DataFrame:
        reader = self.spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        if self.untyped:
            return convert(reader.parquet(self.path_of(table)), schema)
        return reader.schema(schema).parquet(self.path_of(table))
