"""Tests for a sync cycle that processes a large fraction of the members, as a backfill step does."""

from reelindex.catalogue import PERSON_FEED
from reelindex.sync.service import FeedReport, SyncService
from reelindex.sync.settings import SyncSettings
from tests.small_catalogue import later
from tests.support import index_by_key
from tests.traffic.measuring import (
    CAST_SIZE,
    FILM_COUNT,
    key,
    count_shuffled_rows_with_column,
)


def test_shuffles_credits_once_before_aggregation(source, expected, tmp_path, shuffles):
    service = SyncService(SyncSettings.in_folder(source, str(tmp_path)))
    watermark = later(days=399)
    affected_ids = [key(f"f{n % FILM_COUNT}") for n in range(-2, 200)]
    assert service.run_cycle([PERSON_FEED], {PERSON_FEED: watermark}) == [
        FeedReport(PERSON_FEED, 400, 202, 202, watermark)
    ]
    assert index_by_key(service.documents.read()) == {
        film_id: expected[film_id] for film_id in affected_ids
    }
    aliased_link_count = sum(
        shuffle.rows for shuffle in shuffles if {"id", "member_id"} <= shuffle.columns
    )
    shuffled_link_count = aliased_link_count + count_shuffled_rows_with_column(
        "film_work_id", shuffles
    )
    assert shuffled_link_count <= FILM_COUNT * (CAST_SIZE + 1)
