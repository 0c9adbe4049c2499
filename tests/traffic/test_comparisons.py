"""Tests for comparing two collections."""

from reelindex.operators.audits import compare_collections
from tests.support import create_df
from tests.traffic.measuring import (
    TEXT_BYTES,
    create_long_texts_df,
    collect_shuffle_metrics,
)


def test_compares_texts_without_shuffling_them(spark):
    drift_df = compare_collections(
        create_long_texts_df(spark, 0, 500),
        create_long_texts_df(spark, 2, 501).union(create_long_texts_df(spark, 1, 2, 1)),
    )
    assert sorted(drift_df.collect()) == [
        ("0", "leftover", []),
        ("1", "stale", ["text"]),
        ("500", "missing", []),
    ]
    assert (
        sum(shuffle.size for shuffle in collect_shuffle_metrics(drift_df))
        < 500 * TEXT_BYTES / 10
    )


def test_distinguishes_arrays_differing_only_in_nulls_or_element_boundaries(spark):
    arrays = [
        None,
        [],
        [None],
        [""],
        ["null"],
        ["a", None],
        [None, "a"],
        ["a", "b"],
        ["ab"],
        ['a","b'],
    ]
    pairs = [(left, right) for left in arrays for right in arrays]
    stored_df, fresh_df = (
        create_df(spark, "id long, names array<string>", enumerate(side))
        for side in zip(*pairs)
    )
    stale_ids = {row.id for row in compare_collections(stored_df, fresh_df).collect()}
    assert stale_ids == {i for i, (left, right) in enumerate(pairs) if left != right}
