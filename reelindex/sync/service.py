"""Polling sync: detect changes, rebuild the affected documents, then save progress.

Cursors are saved last, so a crash at any earlier point causes reprocessing on restart but no data loss.
A cycle always includes all rows with the same timestamp, so a cursor never splits them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from time import sleep
from typing import TypeVar

from pyspark.sql import DataFrame, Row

from reelindex.concurrency import run_concurrently
from reelindex.functions.times import shift_time_bound
from reelindex.operators.changes import (
    TimeRange,
    compute_high_water_marks,
    ranges_after_cursors,
    scan_changes,
    find_invalid_timestamp_changes,
)
from reelindex.operators.frames import (
    get_input_bytes,
    is_small,
    create_literal_df,
    union_all,
)
from reelindex.schemas import CURSOR_SCHEMA
from reelindex.storage.cursors import CursorStore
from reelindex.storage.keyed_table import KeyedTable, ValidatedWrite
from reelindex.storage.scratch import scratch_space, with_known_size
from reelindex.sync.collection import Collection
from reelindex.sync.settings import SyncSettings
from reelindex.sync.shared_build import SharedDocumentBuild

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# Once this fraction of a large member table has changed, most documents are affected, as each has several members.
FULL_SCAN_THRESHOLD = 0.25

# Callback that updates something derived from the collection, such as a search index. A consumer that
# delivers documents returns the number rejected by the destination.
ChangeConsumer = Callable[[KeyedTable], int | None]


@dataclass(frozen=True)
class FeedReport:
    """Metrics for one feed in one cycle, and the ``cursor`` that it saved.

    ``undelivered`` counts the stored documents, across all feeds and cycles, that a search service still rejects.
    """

    feed: str
    changes: int
    reached: int
    written: int
    cursor: datetime
    undelivered: int = 0


class SyncService:
    """Keeps one collection in sync with its source. All feeds share a single writer, so they can't race.

    While the source is unreachable, every kind of cycle is retried with exponential backoff.
    """

    def __init__(
        self, settings: SyncSettings, followers: Sequence[ChangeConsumer] = ()
    ) -> None:
        self.settings = settings
        self.followers = followers
        self.source = settings.source
        self.model = settings.model
        self.collection = Collection(
            self.source.spark, self.model, settings.target, settings.quarantine
        )
        self.cursors = CursorStore(self.source.spark, settings.cursor_store)

    @property
    def documents(self) -> KeyedTable:
        """The table that stores the collection's documents."""
        return self.collection.documents

    def despite_outages(self, operation: Callable[[], Result]) -> Result:
        """Run an operation that reads the source, retrying with backoff while the source is unreachable."""
        return self.settings.backoff.call(operation, self.source.is_outage)

    def backlog(self) -> DataFrame:
        """Return each feed's ``cursor``, number of pending ``changes`` and their ``oldest`` and ``newest`` timestamps."""
        cursors = self.cursors.load(self.model.feeds)
        cursors_df = create_literal_df(
            self.source.spark,
            [(feed, cursors.get(feed)) for feed in self.model.feeds],
            CURSOR_SCHEMA,
        )
        pending_df = compute_high_water_marks(
            self._changes(ranges_after_cursors(self.model, cursors))
        )
        backlog_df = cursors_df.toDF("feed", "cursor").join(pending_df, "feed", "left")
        return backlog_df.withColumnRenamed("updated_at", "newest").fillna(
            {"changes": 0}
        )

    def ranges_of(
        self,
        feeds: Iterable[str],
        cursors: Mapping[str, datetime],
        up_to: Mapping[str, datetime],
    ) -> dict[str, TimeRange]:
        """Return the time range that a cycle scans for each of ``feeds``, including the overlap window."""
        start_times = {
            feed: shift_time_bound(cursor, -self.settings.overlap)
            for feed, cursor in cursors.items()
        }
        return {
            feed: TimeRange(start_times.get(feed), up_to.get(feed)) for feed in feeds
        }

    def run_cycle(
        self,
        feeds: Iterable[str] | None = None,
        up_to: Mapping[str, datetime] | None = None,
        shared: SharedDocumentBuild | None = None,
    ) -> list[FeedReport]:
        """Process the pending changes of ``feeds`` (all by default) and return a report for each feed that had any.

        A feed without a cursor is read in full, so the first cycle is a full load. ``up_to``
        defers a feed's later changes to another cycle. A cycle that affects most documents reuses them
        from the ``shared`` build when they are available there.
        """
        feeds = list(self.model.feeds if feeds is None else feeds)
        if unknown_feeds := [feed for feed in feeds if feed not in self.model.feeds]:
            raise ValueError(
                f"unknown feeds {unknown_feeds}; the model has {list(self.model.feeds)}"
            )
        return self.despite_outages(
            partial(
                self._run_cycle, feeds, self.cursors.load(feeds), up_to or {}, shared
            )
        )

    def poll(self) -> Iterator[list[FeedReport]]:
        """Run cycles over all feeds for as long as the caller iterates, sleeping between cycles."""
        while True:
            yield self.run_cycle()
            sleep(self.settings.pause.total_seconds())

    def catch_up(
        self, span: timedelta = timedelta(days=7)
    ) -> Iterator[list[FeedReport]]:
        """Process the backlog in separately committed cycles until nothing is pending.

        In each cycle, a feed processes the changes timestamped less than ``span`` after its oldest pending change.
        """
        if span <= timedelta(0):
            raise ValueError("a cycle must span some time")
        cursors = self.cursors.load(self.model.feeds)
        self.documents.create_if_missing()
        while feed_stats := self.despite_outages(
            lambda: _collect_high_water_marks(
                self._changes(ranges_after_cursors(self.model, cursors))
            )
        ):
            up_to = {
                feed: shift_time_bound(stats.oldest, span - timedelta.resolution)
                for feed, stats in feed_stats.items()
            }
            reports = self.despite_outages(
                partial(self._run_cycle, list(feed_stats), cursors, up_to)
            )
            cursors.update({report.feed: report.cursor for report in reports})
            yield reports

    def rebuild(self) -> list[FeedReport]:
        """Rebuild the whole collection alongside the live one, then switch to it and reset the cursors.

        This picks up changes that polling can't detect: deleted rows, link-only edits and late commits.
        """
        return self.despite_outages(self._rebuild)

    def _rebuild(self) -> list[FeedReport]:
        unbounded_ranges = ranges_after_cursors(self.model, {})
        feed_stats = _collect_high_water_marks(self._changes(unbounded_ranges))
        write_result = self.collection.load(self.source, unbounded_ranges, replace=True)
        new_cursors = {
            feed: feed_stats[feed].updated_at if feed in feed_stats else None
            for feed in unbounded_ranges
        }
        return self._commit(feed_stats, write_result, new_cursors, saved={})

    def _run_cycle(
        self,
        feeds: Sequence[str],
        cursors: Mapping[str, datetime],
        up_to: Mapping[str, datetime],
        shared: SharedDocumentBuild | None = None,
    ) -> list[FeedReport]:
        ranges = self.ranges_of(feeds, cursors, up_to)
        is_full_load = ranges.get(self.model.root.feed) == TimeRange()

        with self.documents.writes.listed_once(), scratch_space(
            self.source.spark
        ) as persist:
            is_new_table, feed_stats = not self.documents.version, {}
            tables = self.source.read_all(
                self.model.feeds[feed].table for feed in feeds
            )
            if feeds:
                # High-water marks and changes come from the same scan, so newer rows are left for the next cycle.
                changes_df = scan_changes(tables, self.model, ranges)
                changes_df = (
                    changes_df if is_full_load else with_known_size(changes_df, persist)
                )
                feed_stats = _collect_high_water_marks(changes_df)
            self.documents.create_if_missing()
            if not feed_stats:
                self._update_followers()
                return []

            if is_full_load or self._are_sweeping(feed_stats):
                bounded_ranges = {
                    feed: TimeRange(ranges[feed].after, stats.updated_at)
                    for feed, stats in feed_stats.items()
                }
                prebuilt_df = shared.documents(ranges) if shared else None
                write_result = self.collection.load(
                    self.source,
                    bounded_ranges,
                    replace=is_full_load and is_new_table,
                    built=prebuilt_df,
                )
            else:
                changed_keys_df = union_all(
                    [
                        changes_df.select("feed", "id"),
                        *find_invalid_timestamp_changes(tables, self.model, feeds),
                    ]
                )
                write_result = self.collection.update(self.source, changed_keys_df)
            new_cursors = {
                feed: max(stats.updated_at, cursors.get(feed, datetime.min))
                for feed, stats in feed_stats.items()
            }
            return self._commit(feed_stats, write_result, new_cursors, saved=cursors)

    def _are_sweeping(self, feed_stats: Mapping[str, Row]) -> bool:
        """Return whether a full source scan is cheaper than first resolving the changes to the affected documents."""
        tables = self.source.read_all(
            entity.table for entity in self.model.feeds.values()
        )
        if find_invalid_timestamp_changes(tables, self.model, self.model.feeds):
            return False
        member_tables = {
            feed: tables[self.model.feeds[feed].table]
            for feed in feed_stats
            if feed != self.model.root.feed
        }
        return any(
            not is_small(df)
            and get_input_bytes(df)
            and feed_stats[feed].changes >= FULL_SCAN_THRESHOLD * df.count()
            for feed, df in member_tables.items()
        )

    def _changes(self, ranges: Mapping[str, TimeRange]) -> DataFrame:
        tables = self.source.read_all(self.model.feeds[feed].table for feed in ranges)
        return scan_changes(tables, self.model, ranges)

    def _update_followers(self) -> int:
        undelivered_count = sum(
            consumer(self.documents) or 0 for consumer in self.followers
        )
        if undelivered_count:
            log.warning(
                "%d stored documents are refused by the search service",
                undelivered_count,
            )
        return undelivered_count

    def _commit(
        self,
        feed_stats: Mapping[str, Row],
        write_result: ValidatedWrite,
        cursors: Mapping[str, datetime | None],
        saved: Mapping[str, datetime],
    ) -> list[FeedReport]:
        undelivered_count = self._update_followers()
        save_tasks = (
            []
            if cursors.items() <= saved.items()
            else [partial(self.cursors.save, cursors)]
        )
        write_counts, *_ = run_concurrently(
            self.source.spark,
            [partial(self.collection.tallies, write_result), *save_tasks],
        )
        reports = [
            FeedReport(
                feed,
                stats.changes,
                write_counts[feed].reached,
                write_counts[feed].written,
                cursors[feed],
                undelivered_count,
            )
            for feed, stats in sorted(feed_stats.items())
        ]
        for report in reports:
            log.info("%s", report)
        return reports


def _collect_high_water_marks(changes_df: DataFrame) -> dict[str, Row]:
    """Collect the high-water mark row of each feed that has changes, keyed by feed."""
    return {row.feed: row for row in compute_high_water_marks(changes_df).collect()}
