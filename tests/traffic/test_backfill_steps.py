"""Tests that backfill steps that each affect most documents share one scan of an unchanged source."""

import pytest

from reelindex.catalogue import FILM_FEED, FILM_MODEL, GENRE_FEED, PERSON_FEED
from reelindex.operators.changes import TimeRange
from reelindex.operators.denormalize import denormalize_changed
from reelindex.sources.parquet import ParquetSource
from reelindex.storage.scratch import materialize
from reelindex.sync.backfill import Backfill
from reelindex.sync.service import SyncService
from reelindex.sync.settings import SyncSettings
from reelindex.sync.shared_build import SharedDocumentBuild
from tests.small_catalogue import LOADED_AT, EditableSource, later, build_small_tables
from tests.support import assert_same_rows, index_by_key, write_tables
from tests.traffic.measuring import (
    CAST_SIZE,
    FILM_COUNT,
    build_catalogue_tables,
    key,
    count_shuffled_rows_with_column,
)

CYCLES = [
    {GENRE_FEED: TimeRange(up_to=LOADED_AT)},
    dict.fromkeys([FILM_FEED, PERSON_FEED], TimeRange(up_to=LOADED_AT)),
    dict.fromkeys([FILM_FEED, PERSON_FEED], TimeRange(LOADED_AT, later(days=1))),
]


def make_backfill(source, base_dir):
    service = SyncService(SyncSettings.in_folder(source, f"{base_dir}/store"))
    return Backfill(service, f"{base_dir}/manifest", batch_size=100)


def test_three_large_steps_scan_credits_once(source, expected, tmp_path, scans):
    backfill = make_backfill(source, tmp_path)
    person_reports = [
        report
        for step in backfill.run()
        for report in step
        if report.feed == PERSON_FEED
    ]
    assert [(report.written, report.cursor) for report in person_reports] == [
        (202, later(days=n)) for n in (399, 799, 1199)
    ]
    assert count_shuffled_rows_with_column("role", scans) == FILM_COUNT * CAST_SIZE
    assert index_by_key(backfill.service.documents.read()) == expected


def test_step_picks_up_file_and_cursor_changes_since_previous_step(spark, tmp_path):
    tables = build_catalogue_tables()
    backfill = make_backfill(
        ParquetSource(spark, write_tables(tmp_path, tables).folder), tmp_path
    )
    steps = backfill.run()
    next(steps)
    write_tables(tmp_path, {"genre": [("g", "Crime", LOADED_AT)]})
    next(steps)
    documents_by_id = index_by_key(backfill.service.documents.read())
    assert [
        documents_by_id[key(film)]["genres_names"] for film in ("f100", "f300")
    ] == [["Drama"], ["Crime"]]
    backfill.service.cursors.save({PERSON_FEED: later(days=2000)})
    assert list(steps) == []


def test_shared_build_matches_per_cycle_build_with_nulls_and_duplicates(
    spark, tmp_path
):
    tables = build_small_tables()
    tables["film_work"] += [
        (film_id, None, None, None, "movie", later(days=1))
        for film_id in (None, "f3", "f5", "f5")
    ]
    tables["person"] += [
        ("p3", None, later(days=1)),
        (None, "No Key", later(days=1)),
        ("p9", "No Time", None),
    ]
    tables["person_film_work"] += [
        (None, "p3", "actor"),
        ("f1", None, "actor"),
        ("f4", "p3", None),
    ]
    source = ParquetSource(spark, write_tables(tmp_path, tables).folder)
    empty_cycle = {PERSON_FEED: TimeRange(after=later(days=1))}
    shared_build = SharedDocumentBuild(
        source, FILM_MODEL, [*CYCLES, empty_cycle], materialize
    )
    for ranges in CYCLES:
        assert_same_rows(
            shared_build.documents(ranges),
            denormalize_changed(source.read_all(FILM_MODEL.tables), FILM_MODEL, ranges),
        )
    assert shared_build.documents(empty_cycle).isEmpty()


def test_skips_shared_build_for_last_cycle_or_source_without_change_detection(
    spark, source
):
    def fail_on_materialize(_):
        pytest.fail("documents were set aside")

    assert (
        SharedDocumentBuild(source, FILM_MODEL, CYCLES, fail_on_materialize).documents(
            CYCLES[-1]
        )
        is None
    )
    assert (
        SharedDocumentBuild(
            EditableSource(spark), FILM_MODEL, CYCLES, fail_on_materialize
        ).documents(CYCLES[0])
        is None
    )
