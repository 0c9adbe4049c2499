"""PageRank (Brin and Page 1998) on the undirected graph of roots and their members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from reelindex.operators.links import join_by_member, join_by_root
from reelindex.storage.scratch import materialize, scratch_space

# Number of iterations that run as a single query plan before the scores are checkpointed.
_CHECKPOINT_INTERVAL = 5


def pagerank(
    links: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_shard: int = 50_000,
) -> DataFrame:
    """Compute the ``score`` and ``degree`` of every node in the distinct ``links`` (``id``, ``member_id``).

    Nodes are keyed by ``is_root`` and ``id``. Scores are initialized to 1, so they sum to the node count.

    The edges are partitioned once and cached, so each iteration shuffles only scores. To limit skew, a
    node with more than ``edges_per_shard`` edges has them split across several shards, and its score is
    replicated to each shard.
    """
    with scratch_space(links.sparkSession) as checkpoint:
        links = checkpoint(links)
        endpoints = links.selectExpr(
            "inline(array(struct(true AS is_root, id), struct(false AS is_root, member_id AS id)))"
        )
        nodes = endpoints.groupBy("is_root", "id").agg(count("*").alias("degree"))
        nodes = checkpoint(nodes.withColumn("node", monotonically_increasing_id()))

        num_shards = ceil(col("degree") / edges_per_shard)
        edges = _build_directed_edges(links, nodes).withColumn(
            "shard", pmod(xxhash64("neighbour"), num_shards)
        )
        # If no node is sharded, aggregated scores are co-partitioned with the edges: one shuffle per iteration.
        partition_cols = (
            ["node"] if nodes.filter(num_shards > 1).isEmpty() else ["node", "shard"]
        )
        edges = edges.drop("degree").repartition(*partition_cols).persist()
        try:
            scores = nodes.select("node", "degree", lit(1.0).alias("score"))
            for iteration in range(1, iterations + 1):
                scores = _propagate_scores(
                    scores, edges, partition_cols, num_shards, damping
                )
                if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < iterations:
                    scores = checkpoint(scores)
            return materialize(nodes.join(scores.drop("degree"), "node").drop("node"))
        finally:
            edges.unpersist()


def _propagate_scores(
    scores: DataFrame,
    edges: DataFrame,
    partition_cols: list[str],
    num_shards: Column,
    damping: float,
) -> DataFrame:
    """Run one iteration, distributing each node's score evenly among its neighbours."""
    contributions = scores.withColumn("share", expr("score / degree"))
    if "shard" in partition_cols:
        contributions = contributions.withColumn(
            "shard", explode(sequence(lit(0), num_shards - 1))
        )
    incoming = edges.join(contributions.hint("shuffle_hash"), partition_cols).groupBy(
        "neighbour"
    )
    score = expr(f"1 - {damping}D + {damping}D * sum(share)")
    return incoming.agg(F.max("neighbour_degree"), score).toDF(
        "node", "degree", "score"
    )


def _build_directed_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Expand each link into two directed edges, with the numeric id and degree of both endpoints."""
    roots = nodes.filter("is_root").selectExpr("id", "struct(node, degree) AS root")
    members = nodes.filter("NOT is_root").selectExpr(
        "id AS member_id", "struct(node, degree) AS member"
    )
    return (
        join_by_member(join_by_root(links, roots), members, table=links)
        .selectExpr("stack(2, root, member, member, root) AS (here, there)")
        .selectExpr(
            "here.node",
            "here.degree",
            "there.node AS neighbour",
            "there.degree AS neighbour_degree",
        )
    )
