"""Resumable initial load, run in bounded steps that each commit their progress."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, coalesce, col, when

from reelindex.operators.changes import (
    TimeRange,
    build_batch_manifest,
    ranges_after_cursors,
    scan_changes,
)
from reelindex.schemas import BOOLEAN, LONG, TEXT, TIMESTAMP_NTZ, record
from reelindex.storage.keyed_table import KeyedTable
from reelindex.storage.scratch import scratch_space
from reelindex.sync.service import FULL_SCAN_THRESHOLD, FeedReport, SyncService
from reelindex.sync.shared_build import SharedDocumentBuild

MANIFEST_SCHEMA = record(
    feed=TEXT,
    batch_no=LONG,
    changes=LONG,
    high_water_mark=TIMESTAMP_NTZ,
    splits_tie=BOOLEAN,
)

Step = Mapping[str, TimeRange]

# Upper bound on the number of steps per feed that can be large enough to share a build.
_LOOKAHEAD_STEPS = int(1 / FULL_SCAN_THRESHOLD)


class Backfill:
    """Plans the load once as a stored batch manifest, then runs the batches the cursors haven't passed yet.

    In each step, every feed processes ``batches_per_step`` batches of ``batch_size`` changes. If that is unset,
    its batches are divided evenly into ``num_steps`` steps. A step is extended as needed to avoid splitting rows
    with the same timestamp. Steps that each affect most documents share one source scan while the source is unchanged.
    """

    def __init__(
        self,
        service: SyncService,
        manifest_path: str,
        batch_size: int = 500,
        batches_per_step: int | None = None,
        num_steps: int = 3,
    ) -> None:
        if (
            min(
                batch_size,
                num_steps,
                1 if batches_per_step is None else batches_per_step,
            )
            < 1
        ):
            raise ValueError("batches and steps can't be empty")
        self.service = service
        self.manifest = KeyedTable(
            service.source.spark,
            manifest_path,
            MANIFEST_SCHEMA,
            key=("batch_no", "feed"),
        )
        self.batch_size = batch_size
        self.batches_per_step = batches_per_step
        self.steps = num_steps

    def run(self) -> Iterator[list[FeedReport]]:
        """Run and commit steps until the manifest is exhausted. Committed steps are skipped after a restart."""
        self.service.documents.create_if_missing()
        if not self.manifest.version:
            self.service.despite_outages(self._plan)
        while steps := self._next_steps():
            yield from self._run_steps(steps)

    def _run_steps(self, steps: Sequence[Step]) -> Iterator[list[FeedReport]]:
        """Run the steps. Stop early if the caller moves the cursors between steps, as the rest must be replanned."""
        service = self.service
        cursor_store = self.service.cursors
        with scratch_space(service.source.spark) as persist:
            shared_build = SharedDocumentBuild(
                service.source, service.model, self._large(steps), persist
            )
            for step in steps:
                end_times = {
                    feed: time_range.up_to for feed, time_range in step.items()
                }
                reports = service.run_cycle(
                    end_times, up_to=end_times, shared=shared_build
                )
                # The boundary row may have been updated since planning. The step still covered the whole range.
                if {report.feed: report.cursor for report in reports} != end_times:
                    cursor_store.save(end_times)
                saved_version = cursor_store.table.version
                yield reports
                if cursor_store.table.version != saved_version:
                    return

    def _plan(self) -> None:
        model = self.service.model
        tables = self.service.source.read_all(
            entity.table for entity in model.feeds.values()
        )
        self.manifest.replace(
            build_batch_manifest(
                scan_changes(tables, model, ranges_after_cursors(model, {})),
                self.batch_size,
            )
        )

    def _next_steps(self) -> list[Step]:
        """Return the time ranges of the next few steps after the saved cursors."""
        steps = []
        cursors = self.service.cursors.load(self.service.model.feeds)
        while len(steps) < _LOOKAHEAD_STEPS and (
            end_times := self._next_marks(cursors)
        ):
            steps.append(self.service.ranges_of(end_times, cursors, up_to=end_times))
            cursors |= end_times
        return steps

    def _next_marks(self, cursors: Mapping[str, datetime]) -> dict[str, datetime]:
        """Return the end time of the next step for each feed with pending batches."""
        high_water_mark = col("high_water_mark")
        batch_no = col("batch_no")
        pending_df = self.manifest.read().filter(
            _batch_ends_in_range(ranges_after_cursors(self.service.model, cursors))
        )
        batches_per_step = self.batches_per_step or ceil(
            (F.max(batch_no) + 1) / self.steps
        )
        min_end_batch_df = pending_df.groupBy("feed").agg(
            (F.min(batch_no) + batches_per_step - 1).alias("least")
        )
        safe_end_time = F.min(
            when((batch_no >= col("least")) & ~col("splits_tie"), high_water_mark)
        )
        return dict(
            pending_df.join(min_end_batch_df, "feed")
            .groupBy("feed")
            .agg(coalesce(safe_end_time, F.max(high_water_mark)))
            .collect()
        )

    def _large(self, steps: Sequence[Step]) -> list[Step]:
        """Return the ``steps`` that cover enough of a member feed to affect most documents."""
        change_count = col("changes")
        is_large = (
            F.sum(when(_batch_ends_in_range(step), change_count))
            >= FULL_SCAN_THRESHOLD * F.sum(change_count)
            for step in steps
        )
        flags_by_feed = dict(
            self.manifest.read().groupBy("feed").agg(array(*is_large)).collect()
        )
        flags_by_feed.pop(self.service.model.root.feed, None)
        return [
            step for step, *flags in zip(steps, *flags_by_feed.values()) if any(flags)
        ]


def _batch_ends_in_range(ranges: Mapping[str, TimeRange]) -> Column:
    """Return a predicate that is true for manifest batches ending within their feed's time range."""
    high_water_mark = col("high_water_mark")
    return reduce(
        or_,
        (
            (col("feed") == feed) & time_range.contains(high_water_mark)
            for feed, time_range in ranges.items()
        ),
    )
