"""Operators stay correct and keep partitions balanced when one hot key holds a third of all rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, spark_partition_id

from reelindex.operators.changes import build_batch_manifest
from reelindex.operators.ordering import with_position, with_preceding_max
from reelindex.operators.ranking import top_n_per_group_with_total, top_n_per_group
from reelindex.operators.skew import salted_join
from tests.small_catalogue import later
from tests.support import assert_same_rows, create_df, get_physical_plan, spark_settings


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Simulate large tables by disabling automatic broadcast joins and adaptive query execution."""
    with spark_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield


@pytest.fixture
def rows(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 7 = 0 THEN NULL ELSE id % 500 END AS key"
    )
    return spark.range(6000).selectExpr("id", key_expr, "pmod(hash(id), 1000) AS value")


def get_largest_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = spark.range(400).selectExpr("int(id % 300) AS key", "id AS found")
    assert_same_rows(
        salted_join(rows, lookup_df, "key", how, spread_by="id"),
        rows.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(("spread_by", "limit"), [("id", 0.2), ("key", 0.3)])
def test_salted_join_distributes_hot_key_even_with_duplicate_rows(
    spark, rows, spread_by, limit
):
    lookup_df = spark.range(500).toDF("key")
    assert get_largest_partition_fraction(rows.join(lookup_df, "key")) > 0.4
    assert (
        get_largest_partition_fraction(
            salted_join(rows, lookup_df, "key", spread_by=spread_by)
        )
        < limit
    )


def test_salted_join_is_correct_after_shuffle_output_loss(spark, rows):
    lookup_df = spark.range(500).toDF("key")
    joined_rdd = salted_join(rows, lookup_df, "key", spread_by="id").select("id").rdd
    sc = spark.sparkContext
    first_half = sc.runJob(joined_rdd, list, [0, 1, 2, 3])
    sc._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        sc._jsc.sc().env().executorId()
    )
    second_half = sc.runJob(joined_rdd, list, [4, 5, 6, 7])
    assert sorted(first_half + second_half) == sorted(
        rows.join(lookup_df, "key").select("id").collect()
    )


def test_salted_join_handles_empty_input(rows):
    assert salted_join(
        rows.filter("id < 0"), rows.select("key").distinct(), "key", spread_by="id"
    ).isEmpty()


@pytest.mark.parametrize("group", [[], ["key"]])
def test_with_position_matches_window_row_number(rows, group):
    order_by = [desc("value"), "id"]
    expected_df = rows.withColumn(
        "position", row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    )
    assert_same_rows(with_position(rows, order_by, group), expected_df)


def test_with_preceding_max_matches_window_max(rows):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result_df = with_preceding_max(rows, col("value"), ["id"], ["key"], "record")
    assert_same_rows(
        result_df, rows.withColumn("record", F.max("value").over(preceding_window))
    )
    assert get_largest_partition_fraction(result_df) < 0.2
    assert (
        get_physical_plan(result_df).count("Exchange shufflepartitionidpassthrough")
        == 1
    )


@pytest.mark.parametrize("size", [3, 1500])
def test_top_n_per_group_matches_window_ranking(rows, size):
    order_by = [desc("value"), "id"]
    key_window = Window.partitionBy("key")
    ranked_df = rows.withColumn(
        "rank", row_number().over(key_window.orderBy(*order_by))
    )
    ranked_df = ranked_df.withColumn("total_hits", count("*").over(key_window))
    expected_df = ranked_df.filter(col("rank") <= size)
    assert_same_rows(
        top_n_per_group_with_total(rows, ["key"], order_by, size), expected_df
    )
    assert_same_rows(
        top_n_per_group(rows, ["key"], order_by, size), expected_df.drop("total_hits")
    )


def test_top_n_applies_partial_limit_before_shuffle(rows):
    plan = get_physical_plan(top_n_per_group(rows, ["key"], ["id"], 10))
    assert "10, Partial" in plan[plan.index("Exchange") :]


def test_batch_manifest_flags_timestamp_split_across_batches(spark):
    changes = [
        ("films", key, later(days=day))
        for key, day in zip("abcdefg", [1, 2, 2, 3, 4, 4, 4])
    ]
    manifest_df = build_batch_manifest(
        create_df(spark, "feed string, id string, updated_at timestamp_ntz", changes),
        size=2,
    )
    assert manifest_df.orderBy("batch_no").drop("feed").collect() == [
        (0, 2, "a", "b", later(days=2), True),
        (1, 2, "c", "d", later(days=3), False),
        (2, 2, "e", "f", later(days=4), True),
        (3, 1, "g", "g", later(days=4), False),
    ]
