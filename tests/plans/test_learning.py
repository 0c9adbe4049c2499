"""Tests for the ML jobs: holdout accuracy, label leakage and topic assignment."""

import math
import random
from collections import Counter
from statistics import mean

import pytest

from reelindex.learning.topics import assign_topics
from reelindex.plans import learning
from tests.odd_catalogue import generate_edge_case_tables
from tests.plain_search import plain_index
from tests.support import (
    Catalogue,
    assert_same_rows,
    index_by_key,
    collect_as_dicts,
    create_df,
    group_by_key,
    write_tables,
)


@pytest.fixture(scope="module")
def sample(test_data):
    return Catalogue(test_data / "sf0.01")


def is_held_out(film_id):
    return film_id is not None and film_id.endswith(("0", "1", "2", "3"))


def generate_topic_texts(spark, num_themes, num_texts):
    """Generate synthetic texts that each use one theme's vocabulary, plus an empty text and a null text."""
    rng = random.Random(5)
    texts = [
        (key, [f"{key % num_themes}-{rng.randrange(8)}" for _ in range(20)])
        for key in range(num_texts)
    ]
    return create_df(
        spark, "id long, terms array<string>", texts + [(-1, []), (-2, None)]
    )


def test_genre_model_beats_majority_class_baseline_on_holdout(spark, sample, caplog):
    genres_by_id = index_by_key(sample.rows("genre"))
    film_genres = group_by_key(
        tuple(row.values())
        for row in sample.rows("genre_film_work")
        if row["genre_id"] in genres_by_id
    )
    with caplog.at_level("INFO", "reelindex"):
        predictions = index_by_key(learning.predict_genres(spark, sample.folder))
    train_genre_counts = Counter(
        genre
        for key in predictions
        if not is_held_out(key)
        for genre in set(film_genres[key])
    )
    holdout_ids = [key for key in predictions if is_held_out(key) and film_genres[key]]
    accuracy = mean(
        predictions[key]["genre_id"] in film_genres[key] for key in holdout_ids
    )
    baseline = mean(
        train_genre_counts.most_common(1)[0][0] in film_genres[key]
        for key in holdout_ids
    )
    assert accuracy >= baseline + 0.3
    assert f"'accuracy': {accuracy}, 'baseline_accuracy': {baseline}" in caplog.text


def test_rating_model_beats_mean_baseline_on_holdout(spark, sample):
    rated_rows = [
        row
        for row in collect_as_dicts(learning.predict_ratings(spark, sample.folder))
        if row["rating"] is not None
    ]
    training_mean = mean(
        row["rating"] for row in rated_rows if not is_held_out(row["id"])
    )
    holdout_rows = [row for row in rated_rows if is_held_out(row["id"])]
    error = math.hypot(
        *(row["predicted_rating"] - row["rating"] for row in holdout_rows)
    )
    assert error <= 0.8 * math.hypot(
        *(training_mean - row["rating"] for row in holdout_rows)
    )


@pytest.mark.parametrize(
    ("job", "column", "highest"),
    [
        (learning.predict_genres, "confidence", 1),
        (learning.predict_ratings, "predicted_rating", 10),
    ],
)
def test_edge_case_films_get_predictions_without_label_leakage(
    spark, tmp_path_factory, job, column, highest
):
    tables = generate_edge_case_tables()
    predictions_df = job(
        spark, write_tables(tmp_path_factory.mktemp("known"), tables).folder
    ).drop("rating")
    assert (
        index_by_key(predictions_df).keys() == index_by_key(tables["film_work"]).keys()
    )
    for row in collect_as_dicts(predictions_df):
        assert 0 <= row[column] <= highest and row["held_out"] == is_held_out(row["id"])

    tables["film_work"] = [
        {**film, "rating": 1.0} if is_held_out(film["id"]) else film
        for film in tables["film_work"]
    ]
    if job is learning.predict_genres:
        links = tables["genre_film_work"]
        tables["genre_film_work"] = [
            (film_id, "g5" if is_held_out(film_id) else genre_id)
            for film_id, genre_id in links
        ]
    relabeled_catalogue = write_tables(tmp_path_factory.mktemp("altered"), tables)
    assert_same_rows(
        job(spark, relabeled_catalogue.folder).drop("rating"), predictions_df
    )


def test_predictions_are_null_when_training_set_is_empty(spark, tmp_path):
    tables = generate_edge_case_tables()
    tables["film_work"] = [
        film for film in tables["film_work"] if is_held_out(film["id"])
    ]
    folder = write_tables(tmp_path, tables).folder
    assert set(
        learning.predict_genres(spark, folder)
        .select("genre_id", "confidence")
        .collect()
    ) == {(None, None)}
    assert set(
        learning.predict_ratings(spark, folder).select("predicted_rating").collect()
    ) == {(None,)}


def test_topics_separate_synthetic_themes(spark):
    assignments = index_by_key(
        assign_topics(generate_topic_texts(spark, 3, 300), topics=8)
    )
    assert (
        assignments.pop(-1)["topic"] is None
        and assignments.pop(-2)["topic_terms"] is None
    )
    themes_by_topic = group_by_key(
        (row["topic"], key % 3) for key, row in assignments.items()
    )
    assert sum(
        Counter(themes).most_common(1)[0][1] for themes in themes_by_topic.values()
    ) >= 0.95 * len(assignments)


def test_topics_do_not_depend_on_partitioning(spark):
    texts_df = generate_topic_texts(spark, 3, 300)
    assert_same_rows(
        *(
            assign_topics(texts_df.repartition(num_partitions), topics=8, iterations=3)
            for num_partitions in (1, 13)
        )
    )


def test_topic_is_assigned_if_and_only_if_description_has_terms(spark, catalogue):
    index = plain_index(catalogue)
    assignments = index_by_key(
        learning.learn_description_topics(spark, catalogue.folder)
    )
    has_term = {
        key: bool(index.analyzer.terms(row["description"]))
        for key, row in index.documents.items()
    }
    assert {
        key: row["topic"] is not None for key, row in assignments.items()
    } == has_term
    for row in (assignments[key] for key in assignments if has_term[key]):
        assert (
            row["topic_terms"]
            and set(row["topic_terms"]) <= index.df["description"].keys()
        )
