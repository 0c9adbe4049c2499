"""Tests for sync cycles: incremental writes, cursor handling and failure recovery."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from reelindex.catalogue import FILM_FEED, FILM_MODEL, GENRE_FEED, PERSON_FEED
from reelindex.retry import ExponentialBackoff
from reelindex.sources.parquet import ParquetSource
from reelindex.storage import folders
from reelindex.storage.bulk_files import read_line_pairs
from reelindex.sync.backfill import Backfill
from reelindex.sync.repair import write_repair_files
from reelindex.sync.service import FeedReport, SyncService
from reelindex.sync.settings import SyncSettings
from tests.small_catalogue import LOADED_AT, EditableSource, later
from tests.support import assert_same_rows, index_by_key


@pytest.fixture
def source(spark):
    return EditableSource(spark)


@pytest.fixture
def settings(source, tmp_path):
    return SyncSettings.in_folder(source, str(tmp_path))


@pytest.fixture
def loaded(settings):
    service = SyncService(settings)
    service.run_cycle()
    return service


def get_documents_written_by_cycle(service, **kwargs):
    version_before = service.documents.version
    service.run_cycle(**kwargs)
    return index_by_key(service.documents.written_after(version_before))


def crash(_):
    raise RuntimeError("crash")


def test_first_cycle_runs_full_load_and_second_is_noop(loaded):
    documents = index_by_key(loaded.documents.read())
    nora = {"id": "p1", "name": "Nora Field"}
    assert documents["f1"] == {
        "id": "f1",
        "imdb_rating": 8.6,
        "title": "Camp",
        "description": None,
        "filmwork_type": "movie",
        "genres_names": ["Drama", "Sci-Fi"],
        "genres": [{"id": "g1", "name": "Drama"}, {"id": "g2", "name": "Sci-Fi"}],
        "directors_names": ["Nora Field"],
        "actors_names": ["Nora Field"],
        "writers_names": ["Ivan Stone"],
        "directors": [nora],
        "actors": [nora],
        "writers": [{"id": "p2", "name": "Ivan Stone"}],
    }
    assert documents["f2"]["imdb_rating"] == 0.0
    assert [value for value in documents["f3"].values() if isinstance(value, list)] == [
        []
    ] * 8
    assert documents["f4"]["actors_names"] == ["Ivan Stone", "Ivan Stone"]
    assert loaded.cursors.load(FILM_MODEL.feeds) == dict.fromkeys(
        FILM_MODEL.feeds, LOADED_AT
    )

    versions_before = loaded.documents.version, loaded.cursors.table.version
    assert loaded.run_cycle() == []
    assert (loaded.documents.version, loaded.cursors.table.version) == versions_before


def test_empty_source_still_creates_collection(source, settings):
    source.tables = dict.fromkeys(source.tables, [])
    service = SyncService(settings)
    assert service.run_cycle() == []
    assert service.documents.version == 1
    assert service.documents.read().schema == FILM_MODEL.schema


def test_renaming_person_rebuilds_their_films_in_any_role(loaded, source):
    source.edit("person", "p1", full_name="Nora Vale", updated_at=later(days=1))
    written_documents = get_documents_written_by_cycle(loaded)
    assert written_documents.keys() == {"f1", "f4"}
    assert written_documents["f1"]["directors_names"] == ["Nora Vale"]
    assert written_documents["f1"]["writers_names"] == ["Ivan Stone"]


def test_cycle_reports_per_feed_counts_for_single_write(loaded, source):
    source.edit("genre", "g2", updated_at=later(days=1))
    source.edit("film_work", "f1", rating=None, updated_at=later(days=2))
    source.edit("person", "p6", updated_at=later(days=3))
    assert loaded.run_cycle() == [
        FeedReport(FILM_FEED, changes=1, reached=1, written=1, cursor=later(days=2)),
        FeedReport(GENRE_FEED, changes=1, reached=2, written=2, cursor=later(days=1)),
        FeedReport(PERSON_FEED, changes=1, reached=0, written=0, cursor=later(days=3)),
    ]
    assert index_by_key(loaded.documents.read())["f1"]["imdb_rating"] is None


def test_syncing_one_feed_leaves_other_feeds_pending(loaded, source):
    source.edit("film_work", "f3", updated_at=later(days=1))
    source.edit("person", "p3", updated_at=later(days=1))
    assert get_documents_written_by_cycle(loaded, feeds=[PERSON_FEED]).keys() == {"f2"}
    assert loaded.cursors.load([FILM_FEED, PERSON_FEED]) == {
        FILM_FEED: LOADED_AT,
        PERSON_FEED: later(days=1),
    }


def test_late_commit_is_synced_only_within_overlap_window(loaded, source, settings):
    source.edit("film_work", "f2", title="Late", updated_at=later(minutes=-30))
    source.edit("film_work", "f3", title="Too late", updated_at=later(hours=-1))
    assert get_documents_written_by_cycle(loaded) == {}

    service_with_overlap = SyncService(replace(settings, overlap=timedelta(hours=1)))
    assert get_documents_written_by_cycle(
        service_with_overlap, feeds=[FILM_FEED]
    ).keys() == {"f1", "f2", "f4"}
    assert service_with_overlap.cursors.load([FILM_FEED]) == {FILM_FEED: LOADED_AT}


def test_overlap_does_not_underflow_datetime_min(settings):
    service = SyncService(replace(settings, overlap=timedelta(hours=1)))
    service.cursors.save({FILM_FEED: datetime.min})
    assert len(get_documents_written_by_cycle(service, feeds=[FILM_FEED])) == 4


def test_invalid_document_is_quarantined_until_source_is_fixed(loaded, source):
    quarantine = loaded.collection.quarantine
    source.edit("person", "p3", full_name=None, updated_at=later(days=1))
    assert get_documents_written_by_cycle(loaded) == {}
    entry = index_by_key(quarantine.unresolved(loaded.documents))["f2"]
    assert (entry["reasons"], entry["nameless_ids"]) == (["actors.name"], ["p3"])
    assert loaded.cursors.load([PERSON_FEED]) == {PERSON_FEED: later(days=1)}

    source.edit("person", "p3", full_name="Nora Hill", updated_at=later(days=2))
    loaded.run_cycle()
    assert quarantine.unresolved(loaded.documents).isEmpty()


def test_crash_before_cursor_commit_loses_no_changes_with_tied_timestamps(
    loaded, source, settings
):
    source.tables["film_work"] += [
        (f"new{n}", "Tied", None, None, "movie", later(days=1)) for n in range(501)
    ]
    with pytest.raises(RuntimeError, match="crash"):
        SyncService(settings, [crash]).run_cycle()
    assert loaded.cursors.load([FILM_FEED]) == {FILM_FEED: LOADED_AT}

    assert len(get_documents_written_by_cycle(SyncService(settings))) == 501
    assert len(index_by_key(loaded.documents.read())) == 505
    assert loaded.cursors.load([FILM_FEED]) == {FILM_FEED: later(days=1)}


def test_row_committed_during_cycle_is_synced_in_next_cycle(loaded, source, settings):
    source.edit("film_work", "f1", updated_at=later(days=1))
    SyncService(
        settings, [lambda _: source.edit("film_work", "f3", updated_at=later(days=2))]
    ).run_cycle()
    assert get_documents_written_by_cycle(loaded).keys() == {"f3"}


def test_rebuild_applies_hard_deletes_missed_by_polling(loaded, source):
    source.delete("film_work", "f3")
    source.delete("person_film_work", "f2")
    source.tables["genre"] = []
    assert get_documents_written_by_cycle(loaded) == {}

    snapshot_df = loaded.documents.read()
    loaded.rebuild()
    documents = index_by_key(loaded.documents.read())
    assert documents.keys() == {"f1", "f2", "f4"}
    assert documents["f2"]["actors"] == []
    assert loaded.cursors.load(FILM_MODEL.feeds).keys() == {FILM_FEED, PERSON_FEED}
    assert snapshot_df.count() == 4


def test_polling_sleeps_between_cycles_and_backs_off_during_outage(
    source, settings, monkeypatch
):
    sleep_durations = []
    pending_errors = [ConnectionRefusedError()] * 3
    original_scan = source._scan

    def flaky_scan(table, schema):
        if pending_errors:
            raise pending_errors.pop()
        return original_scan(table, schema)

    monkeypatch.setattr(source, "_scan", flaky_scan)
    monkeypatch.setattr("reelindex.retry.sleep", sleep_durations.append)
    monkeypatch.setattr("reelindex.sync.service.sleep", sleep_durations.append)
    polls = SyncService(settings).poll()
    assert [len(next(polls)), len(next(polls))] == [3, 0]
    assert sleep_durations == [0.1, 0.2, 0.4, 2.5]


@pytest.mark.parametrize(
    "fault",
    [
        {"target": ""},
        {"target": "store", "quarantine": "store/"},
        {"target": "store", "cursor_store": "store/cursors"},
        {"overlap": timedelta(seconds=-1)},
    ],
)
def test_invalid_settings_are_rejected(settings, fault):
    with pytest.raises(ValueError):
        replace(settings, **fault)


def test_unknown_feed_is_rejected(settings):
    with pytest.raises(ValueError, match="studio_data"):
        SyncService(settings).run_cycle(["studio_data"])


def test_backoff_delay_doubles_up_to_ten_seconds():
    assert list(ExponentialBackoff(attempts=10).waits()) == [
        0.1,
        0.2,
        0.4,
        0.8,
        1.6,
        3.2,
        6.4,
        10,
        10,
    ]


@pytest.mark.parametrize(("is_transient", "expected_calls"), [(True, 3), (False, 1)])
def test_backoff_raises_when_retries_are_exhausted_or_error_is_not_transient(
    is_transient, expected_calls
):
    calls = []
    with pytest.raises(RuntimeError):
        ExponentialBackoff(first=0, attempts=3).call(
            lambda: crash(calls.append(1)), lambda _: is_transient
        )
    assert len(calls) == expected_calls


def test_run_cycle_and_catch_up_retry_during_outage(source, loaded):
    for day, run_sync in enumerate(
        [loaded.run_cycle, lambda: list(loaded.catch_up())], start=1
    ):
        source.edit("film_work", "f1", title=f"Day {day}", updated_at=later(days=day))
        source.outages = 2
        run_sync()
        assert index_by_key(loaded.documents.read())["f1"]["title"] == f"Day {day}"


def test_cycle_with_overlap_lists_collection_once_and_skips_saving_unchanged_cursors(
    settings, loaded, monkeypatch
):
    service = SyncService(replace(settings, overlap=timedelta(hours=1)))
    cursor_version = loaded.cursors.table.version
    listed_folders = []
    original_children = folders.children
    monkeypatch.setattr(
        folders,
        "children",
        lambda spark, folder: listed_folders.append(folder)
        or original_children(spark, folder),
    )
    assert service.run_cycle()
    assert (
        listed_folders.count(settings.target) == 1
        and service.cursors.table.version == cursor_version
    )


def test_backfill_resumes_without_repeating_steps_or_splitting_tied_timestamps(
    source, loaded, tmp_path
):
    for key, day in {"f1": 1, "f2": 2, "f3": 2, "f4": 3}.items():
        source.edit("film_work", key, updated_at=later(days=day))

    def create_backfill():
        service = SyncService(
            SyncSettings.in_folder(source, str(tmp_path / "stepwise"))
        )
        return Backfill(
            service, str(tmp_path / "manifest"), batch_size=1, batches_per_step=1
        )

    def get_change_counts(reports):
        return {report.feed: report.changes for report in reports}

    source.outages = 1
    assert get_change_counts(next(create_backfill().run())) == {
        FILM_FEED: 1,
        PERSON_FEED: 6,
        GENRE_FEED: 3,
    }
    source.edit("film_work", "f4", updated_at=later(days=9))
    assert list(map(get_change_counts, create_backfill().run())) == [{FILM_FEED: 2}, {}]
    assert_same_rows(
        create_backfill().service.documents.read(), loaded.documents.read()
    )
    assert get_change_counts(create_backfill().service.run_cycle()) == {FILM_FEED: 1}


def test_repair_is_noop_for_consistent_collection_and_rejects_empty_source_folders(
    spark, loaded, tmp_path
):
    write_repair_files(
        loaded, loaded.documents.read(), "films", str(tmp_path / "nothing")
    )
    assert read_line_pairs(spark, str(tmp_path / "nothing")).isEmpty()

    for table in FILM_MODEL.tables:
        (tmp_path / "bare" / f"{table}.parquet").mkdir(parents=True)
    unmounted_service = SyncService(
        replace(loaded.settings, source=ParquetSource(spark, tmp_path / "bare"))
    )
    with pytest.raises(FileNotFoundError):
        write_repair_files(
            unmounted_service,
            loaded.documents.read(),
            "films",
            str(tmp_path / "deletions"),
        )
    assert not (tmp_path / "deletions").exists()
