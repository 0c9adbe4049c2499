"""Exact top-k similarity join that ranks documents by their number of shared members.

A self-join on members is quadratic in the number of documents a popular member appears in. This job
returns the same result without generating those pairs, by handling rare and frequent members separately:

1. A rare member appears in few documents, so its self-join has a bounded cost per link.
2. Documents with the same set of frequent members (``cast``) are equivalent with respect to those members.
   Each distinct set is processed once, and only its lowest document ids can be in any top k.
3. Each set is sorted by ascending frequency. Sets are grouped by a prefix of shared members (``circle``), and
   each keeps the suffix (``rest``) after the last of those. Sets with equal suffixes are again equivalent.
4. A small group compares its suffixes directly, a bounded number per set. A large group emits only its lowest
   document ids, which are the best matches among those with no further overlap, and splits into one subgroup
   per additional member. A pair of sets thus descends through its shared members until a group resolves it.

The cost for a set of c frequent members is bounded by 2^c, regardless of the number of documents. If a suffix
is so long that splitting would cost more than comparing it with its whole group, it is compared in blocks.
This is quadratic only if the catalogue is dominated by large, distinct sets drawn from a small pool of members.

No candidate is dropped. The thresholds only shift work between strategies and never change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from reelindex.operators.frames import union_all
from reelindex.operators.links import join_by_member
from reelindex.operators.ranking import top_n_per_group
from reelindex.operators.skew import salted_join
from reelindex.storage.scratch import Materialize, materialize, scratch_space

# Comparing two suffixes costs about as much as this many of the subgroups that a split could produce.
_GROUPS_PER_COMPARISON = 8


def top_k_by_overlap(
    links: DataFrame,
    k: int = 5,
    min_shared: int = 2,
    rare_up_to: int = 50,
    max_group_size: int = 64,
) -> DataFrame:
    """Return each id's top ``k`` matches as ``related_id``, given distinct ``links`` (``id``, ``member_id``).

    ``rank`` orders matches by descending ``shared`` member count, then by id. Matches need at least ``min_shared``.
    """
    if min_shared < 1:
        raise ValueError("related documents share at least one member")
    member_counts = (
        links.groupBy("member_id").agg(count("*").alias("spread")).filter("spread > 1")
    )
    # Assign numeric surrogate keys, since numeric arrays are much cheaper to shuffle and compare.
    member_index = materialize(
        member_counts.withColumn("number", monotonically_increasing_id())
    )
    links = materialize(
        join_by_member(links, member_index).selectExpr(
            "id", "number AS member_id", "spread"
        )
    )

    rarest_first = sort_array(collect_list(struct("spread", "member_id")))["member_id"]
    member_sets = materialize(
        links.filter(col("spread") > rare_up_to)
        .groupBy("id")
        .agg(rarest_first.alias("cast"))
    )

    rare_pairs = _find_rare_member_pairs(
        links.filter(col("spread") <= rare_up_to), member_sets
    )
    # Fetch k + 1 matches, because a document is among the top matches of its own member set.
    eligible_sets = member_sets.filter(size("cast") >= min_shared)
    with scratch_space(links.sparkSession) as checkpoint:
        top_matches = materialize(
            _top_k_by_member_set(eligible_sets, k + 1, max_group_size, checkpoint)
        )
    frequent_pairs = salted_join(
        eligible_sets, top_matches, "cast", spread_by="id"
    ).drop("cast")

    candidates = rare_pairs.unionByName(frequent_pairs).filter(
        f"id != related_id AND shared >= {min_shared}"
    )
    pairs = candidates.groupBy("id", "related_id").agg(
        F.max("shared").cast("int").alias("shared")
    )
    return top_n_per_group(pairs, ["id"], [desc("shared"), "related_id"], k)


def _find_rare_member_pairs(rare_links: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the pairs that share a rare member, in both directions, with their total shared member count."""
    left = rare_links.select("member_id", "id")
    right = rare_links.selectExpr("member_id", "id AS related_id")
    pairs = (
        left.join(right, "member_id")
        .filter("id < related_id")
        .groupBy("id", "related_id")
        .count()
    )
    pairs = pairs.join(sets, "id", "left").join(
        sets.toDF("related_id", "related_cast"), "related_id", "left"
    )
    shared = col("count") + coalesce(
        array_size(array_intersect("cast", "related_cast")), lit(0)
    )
    both_directions = expr(
        "stack(2, id, related_id, related_id, id) AS (id, related_id)"
    )
    return pairs.withColumn("shared", shared).select(both_directions, "shared")


def _top_k_by_member_set(
    member_sets: DataFrame, k: int, max_group_size: int, checkpoint: Materialize
) -> DataFrame:
    """Return the ``k`` documents that overlap most with each distinct ``cast``, as ``related_id`` and ``shared``."""
    top_docs = checkpoint(
        top_n_per_group(member_sets, ["cast"], ["id"], k).selectExpr(
            "id", "rank = 1 AS asks", "cast"
        )
    )
    pending = top_docs.selectExpr(
        "id", "asks", "CAST(array() AS array<long>) AS circle", "cast AS rest"
    )
    matches = []
    while not matches or not pending.isEmpty():
        prefixes = pending.select(
            "*", posexplode("rest").alias("at", "member")
        ).selectExpr(
            "id",
            "asks",
            "array_append(circle, member) AS circle",
            "slice(rest, at + 2, size(rest)) AS rest",
        )
        candidates = checkpoint(_build_candidates(prefixes, k))
        group_sizes = checkpoint(
            candidates.groupBy("circle").agg(count("*").alias("rests"))
        )
        should_compare = expr(
            f"rests <= greatest({max_group_size}, pow(2, size(rest)) / {_GROUPS_PER_COMPARISON})"
        )
        prefixes = salted_join(
            prefixes, group_sizes, "circle", spread_by="id"
        ).withColumn("compares", should_compare)
        compare_all = should_compare | (size("rest") == 0)
        candidates = salted_join(
            candidates, group_sizes, "circle", spread_by="ids"
        ).withColumn("compares", compare_all)
        matches.append(
            checkpoint(
                _select_top_matches(
                    _score_candidates(
                        prefixes.filter("asks"), candidates, k, max_group_size
                    ),
                    k,
                )
            )
        )
        pending = checkpoint(
            prefixes.filter("NOT compares AND size(rest) > 0").select(*pending.columns)
        )
    return (
        _select_top_matches(union_all(matches), k)
        .join(top_docs, "id")
        .select("cast", "related_id", "shared")
    )


def _build_candidates(prefixes: DataFrame, k: int) -> DataFrame:
    """Collect the ``k`` lowest ``ids`` per ``circle`` and ``rest``. The empty suffix represents the whole group."""
    suffixes = prefixes.withColumn(
        "rest", explode(array_distinct(array("rest", F.slice("rest", 1, 0))))
    )
    top_docs = top_n_per_group(
        suffixes.select("circle", "rest", "id"), ["circle", "rest"], ["id"], k
    )
    return top_docs.groupBy("circle", "rest").agg(collect_list("id").alias("ids"))


def _score_candidates(
    queries: DataFrame, candidates: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Score each query against its group's candidates, one block per row, where either side has ``compares`` set."""
    block_id = pmod(xxhash64("rest"), ceil(col("rests") / block_size))
    blocks = candidates.groupBy("circle", "compares", block_id).agg(
        collect_list(struct("rest", "ids")).alias("offers")
    )
    join_flag = explode(array_distinct(array(lit(True), ~col("compares")))).alias(
        "compares"
    )
    joined = salted_join(
        queries,
        blocks.select("circle", "offers", join_flag),
        ["circle", "compares"],
        spread_by="id",
    )
    scores_sql = """flatten(transform(offers, offer -> transform(offer.ids, other -> struct(
        -size(array_intersect(rest, offer.rest)) AS fewer, other AS related_id
    ))))"""
    # A document can appear twice in a block: once with its own suffix and once with the empty suffix.
    best = joined.selectExpr(
        "id",
        "size(circle) AS depth",
        f"inline(slice(sort_array({scores_sql}), 1, {2 * k}))",
    )
    return best.selectExpr("id", "related_id", "depth - fewer AS shared")


def _select_top_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` per id by each pair's maximum count, as groups missing a rarer shared member undercount."""
    deduplicated = matches.groupBy("id", "related_id").agg(
        F.max("shared").alias("shared")
    )
    return top_n_per_group(
        deduplicated, ["id"], [desc("shared"), "related_id"], k
    ).drop("rank")
