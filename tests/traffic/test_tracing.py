"""Tests for mapping changes to root documents when the changes are too large to broadcast."""

from reelindex.catalogue import FILM_MODEL, PERSON_FEED
from reelindex.operators.changes import map_changes_to_roots
from tests.support import create_df
from tests.traffic.measuring import (
    key,
    count_shuffled_rows_with_column,
    collect_shuffle_metrics,
)


def test_shuffles_only_links_of_changed_members(spark, source):
    changes_df = create_df(
        spark,
        "feed string, id string",
        [(PERSON_FEED, key(f"p{n}")) for n in range(100, 200)],
    )
    affected_df = map_changes_to_roots(
        source.read_all(FILM_MODEL.tables), FILM_MODEL, changes_df
    )
    assert {row.id for row in affected_df.collect()} == {
        key(f"f{n}") for n in range(48, 100)
    }
    assert (
        300
        <= count_shuffled_rows_with_column(
            "film_work_id", collect_shuffle_metrics(affected_df)
        )
        < 330
    )
