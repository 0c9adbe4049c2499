"""Per-feed cursors (high-water marks): the timestamp of the latest change whose documents have been written."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelindex.operators.frames import create_literal_df
from reelindex.schemas import CURSOR_SCHEMA
from reelindex.storage.keyed_table import KeyedTable


def read_cursors(cursors_df: DataFrame, feeds: Iterable[str]) -> dict[str, datetime]:
    """Collect the given feeds' cursors to the driver so that they can be pushed down as scan filters."""
    return {
        row.feed: row.updated_at
        for row in cursors_df.filter(col("feed").isin(*feeds)).collect()
    }


class CursorStore:
    """Persists cursors in a ``(feed, updated_at)`` table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, CURSOR_SCHEMA, key=("feed",))

    def load(self, feeds: Iterable[str]) -> dict[str, datetime]:
        """Return the saved cursors for the given feeds, omitting feeds that have never run."""
        return read_cursors(self.table.read(), feeds)

    def save(self, cursors: Mapping[str, datetime | None]) -> None:
        """Set the given feeds' cursors, leaving other feeds unchanged. ``None`` clears a cursor."""
        updates_df = create_literal_df(
            self.table.spark, cursors.items(), CURSOR_SCHEMA
        ).dropna()
        unchanged_df = self.table.read().filter(~col("feed").isin(*cursors))
        self.table.replace(unchanged_df.unionByName(updates_df).coalesce(1))

    def advance(self, watermarks_df: DataFrame) -> None:
        """Advance each feed's cursor to its latest ``updated_at`` in ``watermarks_df``. Cursors never move back."""
        combined_df = self.table.read().unionByName(
            watermarks_df.select("feed", "updated_at")
        )
        self.table.replace(
            combined_df.groupBy("feed")
            .agg(F.max("updated_at").alias("updated_at"))
            .dropna()
        )
