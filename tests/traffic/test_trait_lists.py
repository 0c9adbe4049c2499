"""Tests that feature-based prediction shuffles each item's feature values together in one row."""

from pyspark.sql.functions import explode

from reelindex.learning.ratings import predict_from_features
from tests.support import assert_same_rows


def test_does_not_shuffle_exploded_feature_rows(spark, shuffles):
    items_df = spark.range(300).selectExpr(
        "id", "if(id % 4 = 0, NULL, double(id % 7)) AS target"
    )
    word_arrays_df = spark.range(300).selectExpr(
        "id", "sequence(id % 7, id % 7 + 29) AS words"
    )
    exploded_predictions_df = predict_from_features(
        items_df, {"words": word_arrays_df.select("id", explode("words"))}
    )
    assert max(shuffle.rows for shuffle in shuffles) <= 300
    assert_same_rows(
        predict_from_features(items_df, {"words": word_arrays_df}),
        exploded_predictions_df,
    )
