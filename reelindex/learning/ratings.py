"""Predict a numeric target, such as a rating, from high-cardinality categorical features.

Each feature value, such as a person or a word, is replaced by the smoothed mean deviation of the
training items that have it (target encoding, Micci-Barreca 2001). This needs only joins and
aggregations, regardless of cardinality. A small linear regression then learns a weight for each
encoded feature.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, count, explode, expr, lit, when
from pyspark.sql.types import ArrayType

from reelindex.operators.frames import union_all
from reelindex.operators.skew import join_with_totals
from reelindex.storage.scratch import materialize


def predict_from_features(
    items: DataFrame, features: Mapping[str, DataFrame], smoothing: float = 10.0
) -> DataFrame:
    """Add a ``prediction`` column to ``items`` (``id``, ``target``), training on rows with a non-null ``target``.

    Each feature is a DataFrame of either ``(id, value)`` rows, which are deduplicated, or one row per ``id``
    with an array of distinct values. If all targets are null, so are the predictions.
    """
    global_mean = items.agg(avg("target")).first()[0]
    if global_mean is None:
        return items.withColumn("prediction", lit(None).cast("double"))

    arrays = union_all(
        _collect_feature_values(df).withColumn("trait", lit(name))
        for name, df in features.items()
    )
    deviations = items.select("id", (col("target") - global_mean).alias("deviation"))
    # Shuffle and store values as arrays to avoid repeating the item id for every value.
    values = (
        materialize(arrays.join(deviations, "id"))
        .withColumn("value", explode("values"))
        .drop("values")
    )
    totals = values.groupBy("trait", "value").agg(
        F.sum("deviation").alias("total"),
        count("deviation").alias("seen"),
        count("*").alias("holders"),
    )
    # Leave-one-out encoding prevents target leakage through values that are unique to one training item.
    encoding = expr(
        f"(total - coalesce(deviation, 0)) / (seen - int(deviation IS NOT NULL) + {smoothing})"
    )
    encodings = join_with_totals(
        values, materialize(totals), ["trait", "value"], count="holders"
    ).groupBy("id")
    encodings = encodings.agg(
        *(avg(when(col("trait") == name, encoding)).alias(name) for name in features)
    )

    encoded = materialize(
        items.join(encodings, "id", "left").fillna(0.0, list(features))
    )
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(encoded)
    regression = LinearRegression(labelCol="target", solver="normal", regParam=0.01)
    return (
        regression.fit(examples.dropna(subset="target"))
        .transform(examples)
        .select(*items.columns, "prediction")
    )


def compute_holdout_rmse(
    predictions: DataFrame, target_col: str, prediction_col: str
) -> DataFrame:
    """Return one row with the RMSE of the model and of a training-mean baseline on the ``held_out`` items."""
    training_mean = predictions.filter("NOT held_out").agg(avg(target_col)).scalar()
    holdout = (
        predictions.filter("held_out")
        .dropna(subset=target_col)
        .withColumn("baseline", training_mean)
    )
    return holdout.selectExpr(
        "count(*) AS items",
        f"sqrt(avg(pow({prediction_col} - {target_col}, 2))) AS rmse",
        f"sqrt(avg(pow(baseline - {target_col}, 2))) AS baseline_rmse",
    )


def _collect_feature_values(feature: DataFrame) -> DataFrame:
    if isinstance(feature.schema[1].dataType, ArrayType):
        return feature.toDF("id", "values")
    return (
        feature.toDF("id", "value")
        .dropna(subset="id")
        .groupBy("id")
        .agg(collect_set("value").alias("values"))
    )
