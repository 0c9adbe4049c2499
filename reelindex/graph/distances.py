"""Shortest-path distances between members via shared roots, using a join-based breadth-first search."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelindex.operators.frames import is_small, union_all
from reelindex.operators.keys import has_string_ids, unpack_id, with_packed_ids
from reelindex.operators.links import join_by_member, join_by_root
from reelindex.operators.sieve import prefilter_by_keys
from reelindex.storage.scratch import materialize, scratch_space


def compute_member_distances(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Return every member reachable from ``origins`` (``member_id``) through ``links`` (``id``, ``member_id``).

    ``distance`` is the minimum number of hops, where a hop connects two members of the same root.
    ``origin_id`` is the nearest origin, with ties broken by smallest id. Each hop joins members to
    their roots and then to those roots' members, which avoids generating all member pairs of a large
    root. A small frontier is broadcast, so the links aren't shuffled. For a large frontier the links
    are prefiltered before the shuffle, so each link is shuffled only a few times over the whole search.
    """
    origins = origins.selectExpr("member_id", "member_id AS origin_id", "0 AS distance")
    if not has_string_ids([links, origins]):
        return _breadth_first_search(links, origins)
    distances = _breadth_first_search(with_packed_ids(links), with_packed_ids(origins))
    return distances.withColumn("member_id", unpack_id(col("member_id")))


def _breadth_first_search(links: DataFrame, origins: DataFrame) -> DataFrame:
    def prune_links(frontier: DataFrame, join_key: str) -> DataFrame:
        return (
            links
            if is_small(frontier)
            else prefilter_by_keys(links, frontier.select(join_key))
        )

    levels = [materialize(origins)]
    min_origin = F.min("origin_id").alias("origin_id")
    with scratch_space(links.sparkSession) as checkpoint:
        links = checkpoint(links)
        for distance in count(1):
            if levels[-1].isEmpty():
                break
            frontier_links = join_by_member(
                prune_links(levels[-1], "member_id"), levels[-1], table=links
            )
            roots = checkpoint(frontier_links.groupBy("id").agg(min_origin))
            members = (
                join_by_root(prune_links(roots, "id"), roots, table=links)
                .groupBy("member_id")
                .agg(min_origin)
            )
            # The graph is undirected, so any visited neighbour is in one of the last two levels.
            unvisited = members.join(union_all(levels[-2:]), "member_id", "left_anti")
            levels.append(materialize(unvisited.withColumn("distance", lit(distance))))
    return union_all(levels)
