"""Tests for a breadth-first search whose frontiers are too large to broadcast."""

from reelindex.graph.distances import compute_member_distances
from tests.support import create_df


def test_does_not_shuffle_links_unreachable_from_frontier(spark, shuffles):
    reachable_df = create_df(
        spark, "id string, member_id string", [("film", "a"), ("film", "b")]
    )
    unreachable_df = spark.range(2000, numPartitions=2).selectExpr(
        "concat('f', id) AS id", "concat('p', id) AS member_id"
    )
    distances_df = compute_member_distances(
        reachable_df.union(unreachable_df),
        create_df(spark, "member_id string", [("a",)]),
    )
    assert sorted(distances_df.collect()) == [("a", "a", 0), ("b", "a", 1)]
    assert sum(shuffle.rows for shuffle in shuffles) < 100
