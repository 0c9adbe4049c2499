"""Incrementally maintained sums over a keyed table. An update aggregates and writes only the changed rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelindex.storage.keyed_table import KeyedTable
from reelindex.storage.scratch import scratch_space


@dataclass(frozen=True)
class RunningTotals:
    """Sums of the non-key columns of ``table``, grouped by its key.

    ``contributions`` maps rows of the source table to rows with the columns of ``table``. The
    first measure must be a count: a group is treated as deleted when it reaches zero.
    """

    table: KeyedTable
    contributions: Callable[[DataFrame], DataFrame]

    def read(
        self, as_of: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Return the groups with a positive count. Takes the same options as ``KeyedTable.read``."""
        return self.table.read(as_of, buckets).filter(col(self._measures[0]) > 0)

    def follow(
        self,
        source_table: KeyedTable,
        read_delta: Callable[[int], DataFrame] | None = None,
    ) -> None:
        """Add the rows written since the last call and subtract the rows they replaced.

        The totals record the last processed version, so repeating the call or retrying after a crash never
        double-counts. The delta is computed from ``source_table`` unless ``read_delta`` supplies it for that
        version: one row per key with its ``compute_net_change`` result, or its full sums after an overwrite.
        """
        processed_version = self.table.progress
        current_version = source_table.version
        if processed_version == current_version:
            return
        if source_table.replaced_after(processed_version):
            totals_df = (
                read_delta(processed_version)
                if read_delta
                else self._sum(self.contributions(source_table.read(current_version)))
            )
            self.table.replace(totals_df, current_version)
            return
        with scratch_space(self.table.spark) as persist:
            delta_df = (
                read_delta(processed_version)
                if read_delta
                else persist(
                    self._change(source_table, processed_version, current_version)
                )
            )
            delta_df = delta_df.filter(_any_nonzero_sql(self._measures))
            existing_df = self.table.lookup(delta_df.select(*self.table.key))
            self.table.upsert(
                self._sum(existing_df.unionByName(delta_df)), current_version
            )

    @property
    def _measures(self) -> list[str]:
        return [name for name in self.table.schema.names if name not in self.table.key]

    def _sum(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.table.key).agg(
            *(F.sum(name).alias(name) for name in self._measures)
        )

    def _change(
        self, source_table: KeyedTable, processed_version: int, current_version: int
    ) -> DataFrame:
        written_df = source_table.written_after(processed_version, current_version)
        replaced_df = source_table.lookup(
            written_df.select(*source_table.key), processed_version
        )
        return compute_net_change(
            self.contributions(written_df),
            self.contributions(replaced_df),
            self.table.key,
        )


def compute_net_change(
    added_df: DataFrame, removed_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the sums of ``added_df`` minus those of ``removed_df`` by ``keys``, omitting unchanged groups."""
    measures = [name for name in added_df.columns if name not in keys]
    signed_df = added_df.unionByName(
        removed_df.withColumns({name: -col(name) for name in measures})
    )
    return (
        signed_df.groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .filter(_any_nonzero_sql(measures))
    )


def _any_nonzero_sql(measures: Sequence[str]) -> str:
    return " OR ".join(f"`{name}` != 0" for name in measures)
