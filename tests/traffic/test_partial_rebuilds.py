"""Tests for rebuilding a subset of documents with too many ids to broadcast."""

from reelindex.catalogue import FILM_MODEL
from reelindex.operators.denormalize import denormalize_subset
from tests.support import index_by_key, create_df, spark_settings
from tests.traffic.measuring import (
    CAST_SIZE,
    key,
    count_shuffled_rows_with_column,
    collect_shuffle_metrics,
)


def test_shuffles_only_requested_films_and_their_credits(spark, source, expected):
    film_ids = [key(f"f{n}") for n in range(200)]
    documents_df = denormalize_subset(
        source.read_all(FILM_MODEL.tables),
        FILM_MODEL,
        create_df(spark, "id string", zip(film_ids)),
    )
    assert index_by_key(documents_df) == {
        film_id: expected[film_id] for film_id in film_ids
    }
    shuffles = collect_shuffle_metrics(documents_df)
    assert count_shuffled_rows_with_column("description", shuffles) < 220
    assert count_shuffled_rows_with_column("role", shuffles) < 220 * CAST_SIZE


def test_small_subset_with_too_many_credits_to_broadcast_shuffles_only_linked_persons(
    spark, source, expected
):
    film_ids = [key(f"f{n}") for n in range(0, 50, 10)]
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500"}):
        documents_df = denormalize_subset(
            source.read_all(FILM_MODEL.tables),
            FILM_MODEL,
            create_df(spark, "id string", zip(film_ids)),
        )
        assert index_by_key(documents_df) == {
            film_id: expected[film_id] for film_id in film_ids
        }
        # Salting replicates each person twice and the single genre 32 times.
        assert (
            count_shuffled_rows_with_column(
                "name", collect_shuffle_metrics(documents_df)
            )
            == 2 * len(film_ids) * CAST_SIZE + 32
        )
