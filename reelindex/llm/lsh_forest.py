"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan 2005), stored as a sorted table.

Each tree is a prefix trie over a few hash values per text. Sorting by tree and hash values makes the texts
under any trie node adjacent. Each node is a bucket, and texts that share a bucket are candidate pairs.

Each text starts at its leaf buckets. If none is oversized, their candidates achieve the target recall and
the text is resolved. An oversized bucket usually comes from a passage that many texts share, and comparing
its members would be quadratic, so the text falls back to shorter prefixes. A true match shares a shorter
prefix in enough trees that any few of them can be ignored, so the text may skip that many oversized
buckets. Only texts still below the target recall at the shortest prefix, which are members of large
near-duplicate groups, use their oversized leaf buckets. Buckets are never truncated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    posexplode,
    substring,
    xxhash64,
)

from reelindex.llm.workers import BatchColumns, map_batches
from reelindex.operators.frames import union_all
from reelindex.operators.skew import salted_join
from reelindex.storage.scratch import Materialize

_LABEL_BYTES = 2
_MAX_PREFIX_LENGTH = 12


@dataclass(frozen=True)
class LshForestSettings:
    """Configuration for an LSH forest.

    Attributes:
        threshold: Minimum Jaccard similarity for two texts to match.
        target_recall: Probability that a pair exactly at the threshold shares a bucket. Recall rises quickly above it.
        trees: Number of trees. More trees allow longer prefixes, and so fewer false-positive candidates.
        levels: Number of prefix lengths to try.
        crowd: Bucket size limit. A bucket with more texts than this is oversized.
    """

    threshold: float = 0.8
    target_recall: float = 0.9999
    trees: int = 36
    levels: int = 3
    crowd: int = 64

    @property
    def spare_trees(self) -> dict[int, int]:
        """The number of trees in which a text may skip its bucket, by prefix length, longest first."""
        max_skips_by_depth = {
            depth: self._sure_matches(depth) - 1
            for depth in range(_MAX_PREFIX_LENGTH, 0, -1)
        }
        feasible_levels = [
            (depth, max_skips)
            for depth, max_skips in max_skips_by_depth.items()
            if max_skips >= 0
        ]
        if not feasible_levels:
            raise ValueError(
                f"{self.trees} trees can't reach a recall of {self.target_recall} at {self.threshold}"
            )
        return dict(feasible_levels[: self.levels])

    @property
    def depth(self) -> int:
        """The number of hash values per tree, which is the longest prefix that can reach the target recall."""
        return max(self.spare_trees)

    def _sure_matches(self, depth: int) -> int:
        """Return a lower bound on the number of trees in which a true match shares a prefix of length ``depth``.

        The bound fails with probability at most one level's share of the allowed false-negative rate.
        """
        p_match = self.threshold**depth
        pmf = (
            math.comb(self.trees, n) * p_match**n * (1 - p_match) ** (self.trees - n)
            for n in range(self.trees)
        )
        return sum(
            cdf <= (1 - self.target_recall) / self.levels for cdf in accumulate(pmf)
        )


def find_candidate_buckets(
    signatures: DataFrame, forest: LshForestSettings, checkpoint: Materialize
) -> DataFrame:
    """Assign the texts in ``signatures`` (``text_id``, ``signature``) to candidate buckets.

    Returns rows of ``text_id``, ``node`` (the bucket id) and ``first`` (the minimum text id in that bucket).
    """
    entries = _find_prefix_matches(signatures, forest)
    bucket_dfs = []
    oversized_leaves = None
    for depth, max_skips in forest.spare_trees.items():
        entries = checkpoint(entries)
        members = _get_node_members(entries, depth, checkpoint)
        oversized = members.filter(col("size") > forest.crowd)
        oversized_leaves = oversized if oversized_leaves is None else oversized_leaves
        bucket_dfs.append(members.filter(col("size") <= forest.crowd))
        unresolved = checkpoint(
            oversized.groupBy("text_id")
            .count()
            .filter(col("count") > max_skips)
            .select("text_id")
        )
        if unresolved.isEmpty():
            break
        # Resolved texts already share a bucket with all their matches, so the rest only need to find each other.
        entries = entries.join(unresolved, "text_id", "left_semi")
    else:
        bucket_dfs.append(
            checkpoint(oversized_leaves.join(unresolved, "text_id", "left_semi"))
        )
    return union_all(bucket_dfs).select("text_id", "node", "first")


def _find_prefix_matches(signatures: DataFrame, forest: LshForestSettings) -> DataFrame:
    """Sort the trie entries and keep those that share at least the shortest usable prefix with a neighbour.

    An entry's ``path`` is its tree index, encoded like a hash value, followed by its hash values in that tree.
    ``matched`` is the length of its longest common prefix with a neighbour.
    """
    depth = forest.depth
    min_depth = min(forest.spare_trees)
    prefix_bytes = forest.depth * _LABEL_BYTES

    def match_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in batches:
            path_buffer = pa.concat_arrays(
                [batch["path"].cast(pa.binary(_LABEL_BYTES + prefix_bytes))]
            ).buffers()[1]
            paths = np.frombuffer(path_buffer, "<u2", len(batch) * (1 + depth)).reshape(
                len(batch), -1
            )
            prefix_lengths = (
                np.logical_and.accumulate((paths[1:] == paths[:-1]).T.copy()).sum(
                    axis=0
                )
                - 1
            )
            # Assume a full match across batch boundaries; counting bucket members later removes false positives.
            matched = np.maximum(
                np.append(depth, prefix_lengths), np.append(prefix_lengths, depth)
            )
            yield *batch.filter(matched >= min_depth).columns, matched[
                matched >= min_depth
            ]

    trees = posexplode(
        lit([tree.to_bytes(_LABEL_BYTES) for tree in range(forest.trees)])
    ).alias("tree", "root")
    path = concat(
        "root", substring("signature", col("tree") * prefix_bytes + 1, prefix_bytes)
    )
    entries = signatures.select("*", trees).select(path.alias("path"), "text_id")
    sorted_entries = entries.repartitionByRange("path", "text_id").sortWithinPartitions(
        "path"
    )
    return map_batches(
        sorted_entries, match_neighbours, "path binary, text_id long, matched int"
    )


def _get_node_members(
    entries: DataFrame, depth: int, checkpoint: Materialize
) -> DataFrame:
    """Return the members of each non-singleton node at ``depth``, with its ``size`` and minimum text id (``first``)."""
    node_id = xxhash64(substring("path", 1, (1 + depth) * _LABEL_BYTES))
    members = entries.filter(col("matched") >= depth).select(
        "text_id", node_id.alias("node")
    )
    node_stats = members.groupBy("node").agg(
        count("*").alias("size"), F.min("text_id").alias("first")
    )
    return checkpoint(
        salted_join(
            members,
            checkpoint(node_stats.filter("size > 1")),
            "node",
            spread_by="text_id",
        )
    )
