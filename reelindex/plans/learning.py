"""Machine learning jobs that impute missing catalogue values and enrich search."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, concat_ws, explode

from reelindex.catalogue import CREDIT_RELATION, FILM_MODEL, GENRE_RELATION
from reelindex.functions.analysis import LOWERCASE_ANALYZER
from reelindex.learning.labels import LabelModel
from reelindex.learning.ratings import predict_from_features, compute_holdout_rmse
from reelindex.learning.topics import assign_topics
from reelindex.operators.frames import repartition_if_small
from reelindex.operators.links import select_links, get_valid_links
from reelindex.plans.inputs import load_catalogue_analyzer, load_film_tables, table
from reelindex.storage.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

# IDs are random hex strings, so this deterministically holds out about 25% of the films as a test set.
HOLDOUT_CONDITION = "right(id, 1) IN ('0', '1', '2', '3')"


def predict_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each film's genre from its title and description, and report the holdout accuracy."""
    tables = load_film_tables(spark, data_dir)
    films = tables["film_work"]
    genre_labels = get_valid_links(tables, FILM_MODEL, GENRE_RELATION).toDF(
        "id", "label"
    )
    words = materialize(_words(films))
    model = LabelModel.fit(words, genre_labels.filter(f"NOT {HOLDOUT_CONDITION}"))
    predictions = materialize(
        model.predict(films.selectExpr("id", f"{HOLDOUT_CONDITION} AS held_out"), words)
    )
    _save_metrics(
        "genre-accuracy", model.accuracy(predictions.filter("held_out"), genre_labels)
    )
    return predictions.withColumnRenamed("label", "genre_id")


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each film's rating from its type, genres, people and words, and report the holdout RMSE."""
    tables = load_film_tables(spark, data_dir)
    films = tables["film_work"]
    features = {
        "type": films.select("id", "type"),
        "genres": select_links(tables, GENRE_RELATION).select("id", "member_id"),
        "people": select_links(tables, CREDIT_RELATION).select("id", "member_id"),
        "words": films.select("id", _distinct_words()),
    }
    samples = films.selectExpr(
        "id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "rating",
        f"if({HOLDOUT_CONDITION}, NULL, rating) AS target",
    )
    clipped_rating_expr = "CASE WHEN prediction < 0 THEN 0 WHEN prediction > 10 THEN 10 ELSE round(prediction, 6) END"
    raw_predictions = predict_from_features(samples, features)
    predictions = raw_predictions.selectExpr(
        "id", "held_out", "rating", f"{clipped_rating_expr} AS predicted_rating"
    )
    _save_metrics(
        "rating-error", compute_holdout_rmse(predictions, "rating", "predicted_rating")
    )
    return predictions


def learn_description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 20-topic model on the descriptions and assign each document its dominant topic, for use as a facet."""
    terms = load_catalogue_analyzer(spark, data_dir).terms(col("description"))
    return assign_topics(
        repartition_if_small(table(spark, data_dir, "movie_docs"), "id").select(
            "id", terms.alias("terms")
        )
    )


def _distinct_words() -> Column:
    """Return an array column of the distinct words in a film's title and description."""
    return array_distinct(
        LOWERCASE_ANALYZER.slots(concat_ws(" ", "title", "description"))
    )


def _words(films: DataFrame) -> DataFrame:
    """Explode each film into one row per distinct word."""
    return repartition_if_small(films, "id").select(
        "id", explode(_distinct_words()).alias("term")
    )


def _save_metrics(name: str, metrics: DataFrame) -> None:
    """Write a model's single row of evaluation metrics as JSON and log it."""
    spark = metrics.sparkSession
    output_dir = new_scratch_path(spark, name)
    metrics.write.json(output_dir)
    log.info(
        "%s, stored in %s: %s",
        name,
        output_dir,
        spark.read.json(output_dir, metrics.schema).first().asDict(),
    )
