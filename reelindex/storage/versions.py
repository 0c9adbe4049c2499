"""The commit log of a keyed table, stored as one numbered folder per commit::

    movies/0000000001-replace-in-64/
    movies/0000000002-upsert/
    movies/0000000003-upsert/
    movies/0000000004-compact-from-2/

A commit is visible only after Spark writes its ``_SUCCESS`` marker, so readers never see a failed write.
All other metadata is encoded in the folder name, so there is no separate record to get out of sync with the files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from reelindex.storage import folders

_FOLDER_NAME_PATTERN = re.compile(
    r"(\d{10})-(replace|upsert|compact)(?:-from-(\d+))?(?:-at-(\d+))?(?:-in-(\d+))?"
)


@dataclass(frozen=True)
class Commit:
    """A single write to a table, stored in its own folder.

    Attributes:
        version: The version number, starting at 1.
        kind: ``replace`` for a full overwrite, ``upsert`` for a write by key, or ``compact`` for a compaction.
        compacted_from: The oldest version that a compaction covers.
        progress: The writer's progress marker at the time of the commit.
        buckets: The number of hash buckets the data is partitioned into, or 0 if unpartitioned.
    """

    version: int
    kind: str
    compacted_from: int = 0
    progress: int = 0
    buckets: int = 0

    @property
    def name(self) -> str:
        """The name of the commit's folder."""
        suffixes = {
            "from": self.compacted_from,
            "at": self.progress,
            "in": self.buckets,
        }
        return f"{self.version:010d}-{self.kind}" + "".join(
            f"-{label}-{value}" for label, value in suffixes.items() if value
        )


class CommitLog:
    """Lists the commits in a table's folder."""

    def __init__(self, spark: SparkSession, table: str) -> None:
        self.spark, self.table = spark, table
        self._listed: list[Commit] | None = None

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the folder listing within the block. Only safe for the table's single writer, which sees every commit."""
        previous_listing, self._listed = self._listed, self.begun()
        try:
            yield
        finally:
            self._listed = previous_listing

    def begin(self, commit: Commit) -> None:
        """Add a commit that is about to be written to the cached listing, if there is one."""
        if self._listed is not None:
            self._listed.append(commit)

    def begun(self) -> list[Commit]:
        """Return all commits, including incomplete ones, oldest first."""
        if self._listed is not None:
            return self._listed
        matches = filter(
            None,
            map(
                _FOLDER_NAME_PATTERN.fullmatch, folders.children(self.spark, self.table)
            ),
        )
        return [
            Commit(
                int(match[1]),
                match[2],
                *(int(value or 0) for value in match.groups()[2:]),
            )
            for match in matches
        ]

    def complete(self) -> Iterator[Commit]:
        """Return the completed commits, newest first."""
        return filter(self._is_complete, reversed(self.begun()))

    def live(self, as_of: int | None = None) -> list[Commit]:
        """Return the commits that make up the current snapshot, or the one at version ``as_of``, oldest first."""
        live_commits: list[Commit] = []
        max_version = as_of
        for commit in reversed(self.begun()):
            if (
                max_version is None or commit.version <= max_version
            ) and self._is_complete(commit):
                live_commits.insert(0, commit)
                max_version = (
                    commit.version if commit.kind == "upsert" else commit.compacted_from
                ) - 1
                if max_version < 1:
                    break
        return live_commits

    def _is_complete(self, commit: Commit) -> bool:
        return folders.exists(self.spark, f"{self.table}/{commit.name}/_SUCCESS")
