"""Merge-on-read upserts on plain Parquet.

Parquet files are immutable, and rewriting a large collection for a few changes is wasteful. Each
commit therefore goes to a new directory (see ``reelindex.storage.versions``), and reads resolve each
key to the latest commit that contains it. A DataFrame returned by a read is a stable snapshot.
Concurrent writers are not supported.

Large overwrites and compactions are partitioned by hash bucket and sorted within files, so partition
pruning and Parquet page indexes let point lookups skip most of the data.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    col,
    collect_set,
    explode,
    expr,
)
from pyspark.sql.types import StructType

from reelindex.functions.literals import sql_in_condition
from reelindex.operators.frames import (
    TASK_BYTES,
    estimate_size_bytes,
    get_input_bytes,
    is_small,
    create_literal_df,
    union_all,
)
from reelindex.operators.keys import aggregate_by_keys, semi_join_by_keys
from reelindex.operators.sieve import prefilter_by_keys, anti_join_by_keys
from reelindex.schemas import INT, LONG, TEXT, extend_schema
from reelindex.storage import folders
from reelindex.storage.scratch import COMPRESSION, Materialize
from reelindex.storage.versions import Commit, CommitLog

VERSION_COLUMN = "_version"

# Target bucket size. Bucket counts are powers of two, so they always divide MAX_BUCKETS.
BUCKET_BYTES = TASK_BYTES
MAX_BUCKETS = 4096
# In an overwrite, each task writes one file per bucket, up to this many buckets. Beyond that, the files
# would be so small that it is cheaper to shuffle the rows first.
MAX_FILES_PER_TASK = 64
# Maximum number of keys pushed down to the Parquet reader as a filter.
MAX_PUSHED_KEYS = 5000

_DEFAULT_NUM_BUCKETS = 16
_WRITE_OPTIONS = {
    "compression": COMPRESSION,
    # Fits about 100,000 ids, so that frequently repeated ids stay dictionary-encoded.
    "parquet.dictionary.page.size": TASK_BYTES // 32,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
# Partition columns for validated writes and bucketed writes, respectively.
_ACCEPTED_COLUMN = "_accepted"
_BUCKET_COLUMN = "_bucket"


def compute_bucket_id(sql_expr: str) -> Column:
    """Hash the value of a SQL expression to a bucket id in ``[0, MAX_BUCKETS)``."""
    return expr(f"int(pmod(xxhash64(string({sql_expr})), {MAX_BUCKETS}))")


@dataclass(frozen=True)
class ValidatedWrite:
    """The persisted result of a validated write. Only the ``accepted`` rows are part of the table."""

    accepted: DataFrame
    refused: DataFrame


@dataclass(frozen=True)
class KeyedTable:
    """A versioned Parquet table that supports upserts by ``key``.

    Keys must be non-null. A key may have multiple rows, which are replaced together. Once
    ``max_upserts`` commits accumulate on top of the base commit, they are compacted to keep reads fast.
    Files are sorted by ``sort_by`` to enable data skipping on those columns. ``bucket_by`` is the
    SQL expression hashed to assign a row's bucket, and defaults to the first key column.

    A derived table passes its upstream table's version as ``progress``. This checkpoint is
    committed atomically with the rows, so the two stay consistent after a crash.

    ``marker`` is an optional SQL predicate that must match at least one row per key in every commit.
    When it is set, only matching rows are read to determine which older rows are superseded.

    An overwrite without a shuffle uses at most ``max_unshuffled_buckets`` buckets, a power of two.
    A lookup then opens one file per writer task, regardless of the bucket count.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = ("id",)
    sort_by: tuple[str, ...] = ()
    bucket_by: str | None = None
    marker: str | None = None
    max_upserts: int = 30
    max_unshuffled_buckets: int = MAX_FILES_PER_TASK

    @cached_property
    def writes(self) -> CommitLog:
        """The table's commit log."""
        return CommitLog(self.spark, self.path)

    @property
    def version(self) -> int:
        """The version of the latest completed commit, or 0 if the table doesn't exist."""
        return next((commit.version for commit in self.writes.complete()), 0)

    @property
    def progress(self) -> int:
        """The checkpoint recorded by the latest completed commit, or 0 if there is none."""
        return next((commit.progress for commit in self.writes.complete()), 0)

    def create_if_missing(self) -> bool:
        """Create an empty table with the declared schema if none exists, and return whether it was created."""
        is_missing = not self.version
        if is_missing:
            self.replace(self.read())
        return is_missing

    def replace(self, df: DataFrame, progress: int = 0) -> None:
        """Atomically overwrite the table with ``df``."""
        self._add(df, "replace", progress)

    def upsert(self, df: DataFrame, progress: int = 0) -> None:
        """Upsert ``df`` by key, writing only the given rows."""
        self._add(df, "upsert", progress)

    def upsert_columns(self, df: DataFrame) -> None:
        """Upsert a subset of columns, including nulls. Other columns are preserved, or null for new keys."""
        existing_df = self.lookup(df.select(*self.key)).drop(
            *df.drop(*self.key).columns
        )
        self.upsert(df.join(existing_df, list(self.key), "left"))

    def write_screened(
        self, df: DataFrame, is_accepted: Column, replace: bool = False
    ) -> ValidatedWrite:
        """Upsert the accepted rows, or ``replace`` the table with them, and return the accepted and rejected rows.

        ``df`` is computed and written once. The result also includes columns outside the table schema.
        """
        extra_columns = [
            column for column in df.columns if column not in self.schema.names
        ]
        flagged_df = df.withColumn(_ACCEPTED_COLUMN, is_accepted.eqNullSafe(True))
        commit = self._add(
            flagged_df,
            "replace" if replace else "upsert",
            further=[*extra_columns, _ACCEPTED_COLUMN],
        )
        schema = StructType(
            [*self.schema, *(df.schema[column] for column in extra_columns)]
        )
        return ValidatedWrite(
            accepted=self._read_folders(self._paths_of(commit), schema),
            refused=self._read_folders(self._paths_of(commit, accepted=False), schema),
        )

    def compact(self) -> None:
        """Merge the latest commits into one, preserving each row's original version.

        Leading commits more than twice the size of all later commits combined are skipped, so a series of
        small upserts never triggers a rewrite of most of the table.
        """
        commits = self.writes.live()
        sizes = [estimate_size_bytes(self._scan([commit])) for commit in commits]
        start = 0
        while start < len(commits) - 2 and sizes[start] > 2 * sum(sizes[start + 1 :]):
            start += 1
        since = commits[start - 1].version + 1 if start else 0
        commit = Commit(
            self._next_version(),
            "compact",
            since,
            self.progress,
            _choose_num_buckets(sum(sizes[start:])),
        )
        self._store(self._newest_rows(commits[start:]), commit)

    def read(
        self,
        as_of: int | None = None,
        buckets: Collection[int] | None = None,
        keep: Materialize | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot at version ``as_of``.

        If ``buckets`` (ids from ``compute_bucket_id``) is given, other buckets may be pruned.
        If ``keep`` is given, a job on the keys may run eagerly to avoid a second pass during a full read.
        """
        return self._newest_rows(
            self.writes.live(as_of), buckets=buckets, keep=keep
        ).drop(VERSION_COLUMN)

    def read_with_versions(self, as_of: int | None = None) -> DataFrame:
        """Read a snapshot with a ``_version`` column identifying the commit that wrote each row."""
        return self._newest_rows(self.writes.live(as_of))

    def written_keys(self) -> DataFrame:
        """Return the table's keys without a shuffle. The result may contain duplicates."""
        return self._scan(self.writes.live()).select(*self.key)

    def versions_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the key and ``_version`` of rows matching ``keys_df``. The result may include other keys."""
        commits = self.writes.live()
        return self._without_hidden(
            prefilter_by_keys(self._scan(commits), keys_df), commits
        ).select(*self.key, VERSION_COLUMN)

    def lookup(
        self, keys_df: DataFrame, as_of: int | None = None, exact: bool = True
    ) -> DataFrame:
        """Return the rows of ``read(as_of)`` that match ``keys_df``, which has some or all of the key columns.

        The scan is filtered first, so a small key set never shuffles the table, and a large one shuffles
        little more than the matching rows. Callers that join on the keys anyway can avoid that shuffle too
        with ``exact=False``, in which case the result may include other keys.
        """
        commits = self.writes.live(as_of)
        bucket_col = self._bucket_value
        if bucket_col not in keys_df.columns or not any(
            commit.buckets for commit in commits
        ):
            return self._rows_of(commits, keys_df, exact)
        key_rows = (
            keys_df.select(bucket_col, compute_bucket_id(bucket_col))
            .dropna()
            .distinct()
            .take(MAX_PUSHED_KEYS + 1)
        )
        if len(key_rows) > MAX_PUSHED_KEYS:
            return self._rows_of(commits, keys_df, exact)
        df = self._newest_rows(
            commits, keys_df.distinct(), {bucket for _, bucket in key_rows}
        ).drop(VERSION_COLUMN)
        is_string = self.schema[bucket_col].dataType == TEXT
        return (
            df.filter(sql_in_condition(bucket_col, (value for value, _ in key_rows)))
            if is_string
            else df
        )

    def written_after(self, version: int, as_of: int | None = None) -> DataFrame:
        """Return the rows of ``read(as_of)`` written after ``version``, without scanning older commits."""
        newer_commits = [
            commit for commit in self.writes.live(as_of) if commit.version > version
        ]
        return (
            self._newest_rows(newer_commits)
            .filter(col(VERSION_COLUMN) > version)
            .drop(VERSION_COLUMN)
        )

    def replaced_after(self, version: int) -> bool:
        """Return whether the table was overwritten after ``version``, in which case keys may have been removed."""
        newer_commits = takewhile(
            lambda commit: commit.version > version, self.writes.complete()
        )
        return version == 0 or any(commit.kind == "replace" for commit in newer_commits)

    def obsolete_folders(self, as_of: int | None = None) -> list[str]:
        """List the directories not needed to read version ``as_of`` or later, for a retention job to delete."""
        live_commits = self.writes.live(as_of)
        older_commits = (
            commit
            for commit in self.writes.begun()
            if live_commits and commit.version < live_commits[-1].version
        )
        return [
            f"{self.path}/{commit.name}"
            for commit in older_commits
            if commit not in live_commits
        ]

    def _add(
        self, df: DataFrame, kind: str, progress: int = 0, further: Sequence[str] = ()
    ) -> Commit:
        if kind == "upsert" and len(self.writes.live()) > self.max_upserts:
            self.compact()
        num_buckets = (
            _choose_num_buckets(get_input_bytes(df)) if kind == "replace" else 0
        )
        if num_buckets <= MAX_FILES_PER_TASK:
            num_buckets = min(num_buckets, self.max_unshuffled_buckets)
        commit = Commit(
            self._next_version(), kind, progress=progress, buckets=num_buckets
        )
        cast_exprs = [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in self.schema
        ]
        versioned_df = df.selectExpr(
            *cast_exprs,
            f"{commit.version}L AS {VERSION_COLUMN}",
            *(f"`{name}`" for name in further),
        )
        self._store(versioned_df, commit)
        return commit

    @property
    def _bucket_value(self) -> str:
        return self.bucket_by or self.key[0]

    def _store(self, df: DataFrame, commit: Commit) -> None:
        partition_cols = [_ACCEPTED_COLUMN] if _ACCEPTED_COLUMN in df.columns else []
        if commit.buckets:
            partition_cols.append(_BUCKET_COLUMN)
            df = df.withColumn(
                _BUCKET_COLUMN, compute_bucket_id(self._bucket_value) % commit.buckets
            )
            if commit.kind == "compact" or commit.buckets > MAX_FILES_PER_TASK:
                # Rebalance so that each bucket gets a few evenly sized files, even when the data is skewed.
                df = df.hint("rebalance", _BUCKET_COLUMN)
        if self.sort_by or commit.buckets:
            df = df.sortWithinPartitions(*partition_cols, *(self.sort_by or self.key))
        self.writes.begin(commit)
        df.write.partitionBy(partition_cols).options(**_WRITE_OPTIONS).parquet(
            f"{self.path}/{commit.name}"
        )

    def _next_version(self) -> int:
        return max((commit.version for commit in self.writes.begun()), default=0) + 1

    def _rows_of(
        self, commits: Sequence[Commit], keys_df: DataFrame, exact: bool
    ) -> DataFrame:
        if is_small(keys_df):
            return self._newest_rows(commits, keys_df.distinct()).drop(VERSION_COLUMN)
        df = self._without_hidden(
            prefilter_by_keys(self._scan(commits), keys_df), commits
        )
        return (semi_join_by_keys(df, keys_df) if exact else df).select(
            *self.schema.names
        )

    def _newest_rows(
        self,
        commits: Sequence[Commit],
        keys_df: DataFrame | None = None,
        buckets: Collection[int] | None = None,
        keep: Materialize | None = None,
    ) -> DataFrame:
        df = self._scan(commits, keys_df, buckets)
        if len(commits) < 2 or (keys_df is None and buckets is None):
            return self._without_hidden(df, commits, keep)
        updates_df = self._scan(
            commits[1:], keys_df, buckets if self._bucket_value in self.key else None
        )
        return self._not_older_than(df, updates_df)

    def _without_hidden(
        self, df: DataFrame, commits: Sequence[Commit], keep: Materialize | None = None
    ) -> DataFrame:
        """Drop superseded rows. For each key, ``df`` must contain either all or none of its rows in ``commits``."""
        if len(commits) < 2:
            return df
        # Only the keys of later commits are needed to find superseded rows, and Spark broadcasts them if small.
        # Otherwise, resolve versions on the key and version columns alone, unless those make up most of the row.
        updates_df = self._scan(commits[1:])
        updated_keys_df = updates_df.select(*self.key, VERSION_COLUMN)
        if is_small(updated_keys_df) or 3 * estimate_size_bytes(
            updated_keys_df
        ) > 2 * estimate_size_bytes(updates_df):
            return self._not_older_than(df, updates_df)
        history_df = aggregate_by_keys(
            df.filter(self.marker or "true"),
            self.key,
            collect_set(VERSION_COLUMN).alias("_all"),
        )
        max_version = array_max("_all")
        stale_df = history_df.select(
            *self.key, explode(array_remove("_all", max_version)).alias(VERSION_COLUMN)
        )
        return anti_join_by_keys(
            df,
            stale_df,
            others=history_df.select(*self.key, max_version.alias(VERSION_COLUMN)),
            keep=keep,
        )

    def _not_older_than(self, df: DataFrame, updates_df: DataFrame) -> DataFrame:
        updates_df = (
            updates_df.filter(self.marker or "true")
            .groupBy(*self.key)
            .agg(F.max(VERSION_COLUMN).alias(VERSION_COLUMN))
        )
        key_condition = " AND ".join(
            f"stored.`{column}` = later.`{column}`" for column in self.key
        )
        is_superseded = expr(
            f"{key_condition} AND stored.{VERSION_COLUMN} < later.{VERSION_COLUMN}"
        )
        return df.alias("stored").join(
            updates_df.alias("later"), is_superseded, "left_anti"
        )

    def _scan(
        self,
        commits: Sequence[Commit],
        keys_df: DataFrame | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        schema = extend_schema(self.schema, **{VERSION_COLUMN: LONG})
        unbucketed_paths = [
            path
            for commit in commits
            if not commit.buckets
            for path in self._paths_of(commit)
        ]
        bucketed_dfs = (
            self._read_buckets(commit, schema, buckets)
            for commit in commits
            if commit.buckets
        )
        df = union_all([self._read_folders(unbucketed_paths, schema), *bucketed_dfs])
        return (
            df
            if keys_df is None
            else df.join(keys_df, keys_df.columns, "left_semi").selectExpr(
                *schema.names
            )
        )

    def _read_buckets(
        self, commit: Commit, schema: StructType, buckets: Collection[int] | None
    ) -> DataFrame:
        df = self._read_folders(
            self._paths_of(commit), extend_schema(schema, **{_BUCKET_COLUMN: INT})
        )
        if buckets is not None:
            df = df.filter(
                col(_BUCKET_COLUMN).isin(
                    sorted({bucket % commit.buckets for bucket in buckets})
                )
            )
        return df.drop(_BUCKET_COLUMN)

    def _read_folders(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(*paths)
        return df if _BUCKET_COLUMN in schema.names else df.drop(_BUCKET_COLUMN)

    def _paths_of(self, commit: Commit, accepted: bool = True) -> list[str]:
        """Return the directory of a commit's accepted or rejected rows, or an empty list if it has none."""
        commit_dir = f"{self.path}/{commit.name}"
        target_dir, other_dir = (
            f"{commit_dir}/{_ACCEPTED_COLUMN}={str(flag).lower()}"
            for flag in (accepted, not accepted)
        )
        if folders.exists(self.spark, target_dir):
            return [target_dir]
        was_validated = folders.exists(self.spark, other_dir)
        return [commit_dir] if accepted and not was_validated else []


def _choose_num_buckets(size_bytes: int | None) -> int:
    if size_bytes is None:
        return _DEFAULT_NUM_BUCKETS
    return (
        min(MAX_BUCKETS, 1 << (size_bytes // BUCKET_BYTES).bit_length())
        if size_bytes >= BUCKET_BYTES
        else 0
    )
