"""Tests for applying edits to a table when the edits are too large to broadcast."""

import pytest

from reelindex.catalogue import FILM_MODEL
from reelindex.operators.edits import apply_edits
from tests.support import assert_same_rows
from tests.traffic.measuring import (
    create_long_texts_df,
    count_shuffled_rows_with_column,
    collect_shuffle_metrics,
)


@pytest.mark.parametrize(("words", "most_shuffled"), [(1, 1000), (1024, 110)])
def test_shuffles_only_replaced_rows(spark, monkeypatch, words, most_shuffled):
    monkeypatch.setattr("reelindex.operators.sieve.MAX_WORDS", words)
    film_edits_df = create_long_texts_df(spark, 900, 1100, 1).selectExpr(
        "*", "'film_work' AS table_name"
    )
    person_edits_df = create_long_texts_df(spark, 0, 100, 2).selectExpr(
        "*", "'person' AS table_name"
    )
    edited_df = apply_edits(
        create_long_texts_df(spark, 0, 1000),
        "film_work",
        FILM_MODEL,
        film_edits_df.union(person_edits_df),
    )
    assert_same_rows(
        edited_df,
        create_long_texts_df(spark, 0, 900).union(
            create_long_texts_df(spark, 900, 1100, 1)
        ),
    )
    assert (
        count_shuffled_rows_with_column("text", collect_shuffle_metrics(edited_df))
        <= most_shuffled
    )
