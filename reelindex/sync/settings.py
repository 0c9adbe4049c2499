"""Sync configuration: source, output paths, and polling and retry settings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from itertools import permutations

from reelindex.catalogue import FILM_MODEL
from reelindex.model import DocumentModel
from reelindex.retry import ExponentialBackoff
from reelindex.sources.base import Source


@dataclass(frozen=True)
class SyncSettings:
    """Sync settings, validated before any job starts.

    Attributes:
        source: The relational source tables.
        target: The folder that stores the collection.
        cursor_store: The folder that stores the feed cursors.
        quarantine: The folder that stores rejected documents.
        model: How the tables are denormalized into documents.
        overlap: The lookback window before each feed's cursor, rescanned to catch late commits.
        pause: The delay between polls.
        backoff: The retry policy for source outages.
    """

    source: Source
    target: str
    cursor_store: str
    quarantine: str
    model: DocumentModel = FILM_MODEL
    overlap: timedelta = timedelta(0)
    pause: timedelta = timedelta(seconds=2.5)
    backoff: ExponentialBackoff = ExponentialBackoff()

    def __post_init__(self) -> None:
        folders = [self.target, self.cursor_store, self.quarantine]
        if not all(folders):
            raise ValueError("target, cursor store and quarantine each need a folder")
        if any(
            f"{path}/".startswith(f"{other_path.rstrip('/')}/")
            for path, other_path in permutations(folders, 2)
        ):
            raise ValueError(
                "target, cursor store and quarantine must not share a folder"
            )
        if self.overlap < timedelta(0) or self.pause < timedelta(0):
            raise ValueError("overlap and pause can't be negative")
        if not self.model.feeds:
            raise ValueError("the model watches no table")
        undeclared_tables = [
            table for table in self.model.tables if table not in self.source.schemas
        ]
        if undeclared_tables:
            raise ValueError(
                f"the source doesn't declare the tables {undeclared_tables}"
            )

    @classmethod
    def in_folder(cls, source: Source, folder: str, **options) -> SyncSettings:
        """Create settings that store the collection, cursors and quarantine in subfolders of ``folder``."""
        return cls(
            source,
            f"{folder}/documents",
            f"{folder}/cursors",
            f"{folder}/quarantine",
            **options,
        )
