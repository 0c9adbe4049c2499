"""Abstract base class for data sources."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Hashable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelindex.model import DocumentModel, Tables
from reelindex.schemas import TABLE_SCHEMAS


class Source(ABC):
    """A set of named tables with declared schemas. Each read reflects the table's current state."""

    def __init__(
        self, spark: SparkSession, schemas: Mapping[str, StructType] = TABLE_SCHEMAS
    ) -> None:
        self.spark = spark
        self.schemas = schemas

    def read(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally selecting ``columns``. Raise ``ValueError`` for undeclared tables or columns."""
        if table not in self.schemas:
            raise ValueError(
                f"unknown table {table!r}; declared are {sorted(self.schemas)}"
            )
        schema = self.schemas[table]
        if columns is None:
            return self._scan(table, schema)
        if not columns or not set(columns) <= set(schema.names):
            raise ValueError(
                f"can't read columns {list(columns)} of {table}; declared are {schema.names}"
            )
        return self._scan(table, schema).select(*columns)

    def read_all(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Read the given tables into a dict keyed by table name."""
        return {table: self.read(table) for table in tables}

    def read_for_changes(self, model: DocumentModel, changes: DataFrame) -> Tables:
        """Read the model's link tables, including at least the links of the members in ``changes`` (``feed``, ``id``).

        Sources that support key lookups override this to read fewer rows.
        """
        return self.read_all(relation.link_table for relation in model.relations)

    def read_for_roots(self, model: DocumentModel, roots: DataFrame) -> Tables:
        """Read the model's tables, including at least the rows needed to build the documents for ``roots`` (``id``).

        Sources that support key lookups override this to read fewer rows.
        """
        return self.read_all(model.tables)

    def check_present(self, tables: Iterable[str]) -> None:
        """Raise if any table is missing, so that a job doesn't mistake a missing table for missing rows."""
        self.read_all(tables)

    def revision(self, tables: Iterable[str]) -> Hashable | None:
        """Return a fingerprint that changes whenever the tables change, or ``None`` if the source can't provide one."""
        return None

    def is_outage(self, error: Exception) -> bool:
        """Return whether ``error`` means the source was unreachable, in which case a later retry may succeed."""
        return isinstance(error, (ConnectionError, TimeoutError))

    @abstractmethod
    def _scan(self, table: str, schema: StructType) -> DataFrame:
        """Read a full table with its declared schema, plus ``UNPARSED_COLUMN`` if any cast can fail."""
