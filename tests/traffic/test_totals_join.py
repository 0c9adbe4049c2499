"""Tests for joining rows with their per-key totals."""

import pytest

from reelindex.operators.skew import join_with_totals
from tests.support import assert_same_rows
from tests.traffic.measuring import (
    count_shuffled_rows_with_column,
    collect_shuffle_metrics,
)


@pytest.mark.parametrize(("room", "shuffled"), [(0, 1999), (1000, 199), (100_000, 0)])
def test_shuffles_only_rows_whose_keys_do_not_fit_in_broadcast(
    spark, monkeypatch, room, shuffled
):
    monkeypatch.setattr("reelindex.operators.skew.COMMON_KEY_BYTES", room)
    df = spark.range(2000).selectExpr(
        "id", "string(if(id % 10 = 0, nullif(id, 0), id % 10)) AS term"
    )
    totals_df = df.groupBy("term").count()
    joined_df = join_with_totals(df, totals_df, ["term"], count="count")
    assert_same_rows(joined_df, df.join(totals_df, "term"))
    assert (
        count_shuffled_rows_with_column("id", collect_shuffle_metrics(joined_df))
        == shuffled
    )
