"""Text classification: predict a label, such as a genre, from the terms in a text.

The model is naive Bayes, restricted to terms that co-occur with a label significantly more often than
expected by chance. It is stored in DataFrames, so the vocabulary size is not limited by memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    exp,
    explode,
    expr,
    lit,
    log,
    posexplode,
    when,
)

from reelindex.operators.skew import salted_join
from reelindex.storage.scratch import materialize


@dataclass(frozen=True)
class LabelModel:
    """Naive Bayes model with a prior (``share``) per label and a log-odds weight (``evidence``) per term and label."""

    priors: DataFrame
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        terms: DataFrame,
        labels: DataFrame,
        min_z_score: float = 3.0,
        smoothing: float = 5.0,
    ) -> LabelModel:
        """Fit the model on distinct ``terms`` (``id``, ``term``) and distinct ``labels`` (``id``, ``label``).

        ``smoothing`` is a pseudo-count that shrinks each term towards the priors, so rare terms carry less weight.
        """
        items = materialize(
            labels.groupBy("id").agg(collect_set("label").alias("labels"))
        )
        num_items = items.agg(count("*")).scalar()
        label_counts = (
            items.select(explode("labels").alias("label")).groupBy("label").count()
        )
        priors = materialize(
            label_counts.select("label", (col("count") / num_items).alias("share"))
        )

        pairs = terms.join(items, "id").select(
            "term", posexplode("labels").alias("place", "label")
        )
        # Count each item only under its first label, so summing across labels gives the term's document frequency.
        pairs = pairs.groupBy("term", "label").agg(
            expr("count(*) AS seen"), expr("count_if(place = 0) AS items")
        )
        pairs = pairs.withColumn(
            "df", F.sum("items").over(Window.partitionBy("term"))
        ).join(priors, "label")
        significant = pairs.filter(
            f"seen > 1 AND seen - df * share > {min_z_score} * sqrt(df * share * (1 - share))"
        )
        # Decimal sums are order-independent, which keeps predictions deterministic.
        weight_sql = f"CAST(ln((seen + {smoothing} * share) / (df + {smoothing}) / share) AS decimal(8, 6)) AS evidence"
        return cls(
            priors, materialize(significant.selectExpr("term", "label", weight_sql))
        )

    def commonest_label(self) -> DataFrame:
        """Return the majority-class baseline as one ``label`` row, or no rows if the training set was empty."""
        return self.priors.orderBy(desc("share"), "label").limit(1).select("label")

    def predict(self, items: DataFrame, terms: DataFrame) -> DataFrame:
        """Return ``items`` with the most likely ``label`` and its probability as ``confidence``."""
        # Among labels with no matching terms, only the majority class can have the highest score.
        fallback = items.select(
            "id",
            self.commonest_label().scalar().alias("label"),
            lit(0).alias("evidence"),
        )
        matched = salted_join(terms, self.weights, "term", spread_by="id").select(
            "id", "label", "evidence"
        )
        candidates = (
            matched.unionByName(fallback)
            .groupBy("id", "label")
            .agg(F.sum("evidence").alias("evidence"))
        )
        scored = candidates.join(self.priors, "label").withColumn(
            "score", log("share") + col("evidence")
        )

        # Softmax over all labels, subtracting the maximum score to avoid overflow.
        scored = scored.withColumn(
            "best", F.max("score").over(Window.partitionBy("id"))
        )
        top_labels = scored.groupBy("id", "best").agg(
            F.min(when(col("score") == col("best"), col("label"))).alias("label"),
            F.sum(expr("exp(score - best) - share * exp(-best)")).alias("above_priors"),
        )
        sum_exp = col("above_priors") + self.priors.agg(F.sum("share")).scalar() * exp(
            -col("best")
        )
        return items.join(
            top_labels.select(
                "id", "label", F.round(1 / sum_exp, 6).alias("confidence")
            ),
            "id",
            "left",
        )

    def accuracy(self, predictions: DataFrame, labels: DataFrame) -> DataFrame:
        """Return one row with model and baseline accuracy on labelled items. Any true label counts as correct."""
        ground_truth = labels.groupBy("id").agg(collect_set("label").alias("labels"))
        outcomes = predictions.join(ground_truth, "id").withColumn(
            "commonest", self.commonest_label().scalar()
        )
        return outcomes.selectExpr(
            "count(*) AS items",
            "avg(int(array_contains(labels, label))) AS accuracy",
            "avg(int(array_contains(labels, commonest))) AS baseline_accuracy",
        )
