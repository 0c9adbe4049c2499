"""JDBC source for tables in a relational database."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reelindex.model import DocumentModel, Tables
from reelindex.schemas import TABLE_SCHEMAS
from reelindex.sources.base import Source
from reelindex.sources.conversion import convert

# JDBC errors indicating that the database is down, starting up or unreachable.
_CONNECTION_ERROR_PATTERN = re.compile(
    r"java\.net\.(Connect|Socket|SocketTimeout|NoRouteToHost|UnknownHost)Exception"
    r"|java\.sql\.SQL(TransientConnection|NonTransientConnection|Recoverable|Timeout)Exception"
    r"|the database system is (starting up|shutting down)|terminating connection"
)


def build_uuid_predicates(column: str, num_partitions: int) -> list[str]:
    """Build SQL predicates that split a random UUID column into equal ranges, matching each row exactly once."""
    bounds = [
        f"'{uuid.UUID(int=(i << 128) // num_partitions)}'"
        for i in range(1, num_partitions)
    ]
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f"{column} >= {lower} AND {column} < {upper}"
        for lower, upper in pairwise(bounds)
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {bounds[-1]}",
    ]


def build_partition_predicates(
    model: DocumentModel, num_partitions: int
) -> dict[str, list[str]]:
    """Build UUID range predicates for every table in a model.

    Link tables are partitioned by root key because member keys can be skewed.
    """
    partition_columns = {entity.table: entity.key for entity in model.entities}
    partition_columns.update(
        {relation.link_table: relation.root_ref for relation in model.relations}
    )
    return {
        table: build_uuid_predicates(column, num_partitions)
        for table, column in partition_columns.items()
    }


class JdbcSource(Source):
    """Reads tables from one database schema, with predicate pushdown and column pruning.

    Args:
        url: JDBC URL. The JDBC driver must be on Spark's classpath.
        namespace: Database schema that contains the tables.
        properties: Additional Spark JDBC reader options, such as ``user``, ``password`` or ``fetchsize``.
        slices: Partition predicates for each large table, used to read it in parallel.
        max_lookup_keys: Maximum number of keys to push down as an ``IN`` list. Spark doesn't push down
            join keys, so this lets small sync cycles use database indexes. Larger key sets are joined in Spark.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        namespace: str = "content",
        properties: Mapping[str, str] | None = None,
        slices: Mapping[str, Sequence[str]] | None = None,
        max_lookup_keys: int = 1000,
        schemas: Mapping[str, StructType] = TABLE_SCHEMAS,
    ) -> None:
        super().__init__(spark, schemas)
        if not re.fullmatch(r"\w+", namespace):
            raise ValueError(f"not a plain schema name: {namespace!r}")
        self.url = url
        self.namespace = namespace
        self.properties = {"fetchsize": "5000", **(properties or {})}
        self.slices = slices or {}
        self.max_lookup_keys = max_lookup_keys

    def read_for_changes(self, model: DocumentModel, changes_df: DataFrame) -> Tables:
        tables = {}
        for relation in model.relations:
            member_ids = self._few(
                changes_df.filter(col("feed") == relation.member.feed)
            )
            tables[relation.link_table] = self._look_up(
                relation.link_table, relation.member_ref, member_ids
            )
        return tables

    def read_for_roots(self, model: DocumentModel, roots_df: DataFrame) -> Tables:
        root_ids = self._few(roots_df)
        if root_ids is None:
            return super().read_for_roots(model, roots_df)
        tables = {
            model.root.table: self._look_up(model.root.table, model.root.key, root_ids)
        }
        for relation in model.relations:
            member = relation.member
            links_df = tables[relation.link_table] = self._look_up(
                relation.link_table, relation.root_ref, root_ids
            )
            tables[member.table] = self._look_up(
                member.table, member.key, self._few(links_df, relation.member_ref)
            )
        return tables

    def is_outage(self, error: Exception) -> bool:
        return super().is_outage(error) or bool(
            _CONNECTION_ERROR_PATTERN.search(str(error))
        )

    def _few(self, df: DataFrame, column: str = "id") -> list | None:
        """Collect a column's distinct non-null values, or return ``None`` if they exceed ``max_lookup_keys``."""
        key_rows = df.select(column).dropna().distinct().take(self.max_lookup_keys + 1)
        return (
            [row[0] for row in key_rows]
            if len(key_rows) <= self.max_lookup_keys
            else None
        )

    def _look_up(self, table: str, column: str, keys: list | None) -> DataFrame:
        if keys is None:
            return self.read(table)
        return self._query(table, self.schemas[table], slices=None).filter(
            col(column).isin(keys)
        )

    def _scan(self, table: str, schema: StructType) -> DataFrame:
        return self._query(table, schema, self.slices.get(table))

    def _query(
        self, table: str, schema: StructType, slices: Sequence[str] | None
    ) -> DataFrame:
        df = self.spark.read.jdbc(
            self.url,
            f"{self.namespace}.{table}",
            predicates=slices and list(slices),
            properties=self.properties,
        )
        return convert(df, schema)
