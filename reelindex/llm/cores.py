"""Prune pairwise comparisons within a large group of texts, in one linear pass.

A small sample of the group (the *panel*) is clustered into the connected components of its similarity graph.
Every text in the group is compared with the sample and may be assigned to the *core* of one cluster:

- When matches are counted, the text must be within half the distance threshold of the cluster's consensus: the
  shingles found in most of the cluster. Jaccard distance obeys the triangle inequality, so any two texts in
  the core match. A near-duplicate is about half as far from the consensus as from another near-duplicate.
- When only components are needed, a match with any text in the cluster suffices, as the core need only be connected.

The sample affects performance only, never the result. A text outside a core is compared with all its candidates.
"""

from __future__ import annotations

from enum import Enum, auto

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelindex.llm.minhash import ShingleSets
from reelindex.operators.ranking import top_n_per_group
from reelindex.operators.skew import salted_join
from reelindex.storage.scratch import Materialize

NO_CORE = -1

# The sample comes from one partition, which bounds its size in bytes, unless that has too few texts for a majority.
_FEWEST_PANEL_TEXTS, _MOST_PANEL_TEXTS = 3, 63


class JoinDetail(Enum):
    """Level of detail a similarity join must return. Less detail allows larger cores."""

    PAIRS = auto()
    COUNTS = auto()
    CLASSES = auto()


def assign_cores(
    texts: DataFrame,
    shingle_size: int,
    threshold: float,
    detail: JoinDetail,
    checkpoint: Materialize,
) -> DataFrame:
    """Replace the ``part`` column with ``core``: the ``text_id`` of a sampled text, or ``NO_CORE``.

    Args:
        texts: Rows with ``text_id``, ``text``, a group key (``circle``) and a size-bounded partition of it (``part``).
    """
    unassigned = texts.drop("part").withColumn("core", lit(NO_CORE).cast("long"))
    if detail is JoinDetail.PAIRS:
        return unassigned
    passthrough_cols = unassigned.columns[:-1]

    def assign_partition(table: pa.Table) -> pa.Table:
        # Only sample rows have a rank and nulls sort last, so the sample comes first.
        table = table.sort_by("rank")
        sample_size = len(table) - table["rank"].null_count
        shingles = ShingleSets(table["text"].combine_chunks(), shingle_size)
        clusters = _match_texts_to_cores(shingles, sample_size, threshold, detail)
        core_ids = np.where(
            clusters == NO_CORE, NO_CORE, table["text_id"].to_numpy()[clusters]
        )
        return (
            table.slice(sample_size)
            .select(passthrough_cols)
            .append_column("core", pa.array(core_ids))
        )

    sample_pool = texts.filter(col("part") < _MOST_PANEL_TEXTS)
    samples = top_n_per_group(
        sample_pool,
        ["circle"],
        ["part", F.hash("text_id"), "text_id"],
        _MOST_PANEL_TEXTS,
    )
    samples = checkpoint(
        samples.filter((col("part") == 0) | (col("rank") <= _FEWEST_PANEL_TEXTS)).drop(
            "part"
        )
    )
    replicated = salted_join(
        checkpoint(texts.select("circle", "part").distinct()),
        samples,
        "circle",
        spread_by="part",
    )
    partitions = texts.unionByName(replicated, allowMissingColumns=True).groupBy(
        "circle", "part"
    )
    return checkpoint(
        partitions.applyInArrow(assign_partition, unassigned.schema.toNullable())
    )


def min_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _match_texts_to_cores(
    shingles: ShingleSets, sample_size: int, threshold: float, detail: JoinDetail
) -> np.ndarray:
    """For each text after the sample, return the index of its assigned cluster's first text, or ``NO_CORE``."""
    sample = np.arange(sample_size)
    unassigned = np.arange(sample_size, len(shingles))
    adjacency = np.reshape(
        [shingles.jaccard(idx, sample) >= threshold for idx in sample],
        (sample_size, sample_size),
    )
    clusters = min_component_labels(sample_size, *np.nonzero(adjacency))

    assignments = np.full(len(shingles), NO_CORE)
    for idx in sample if detail is JoinDetail.CLASSES else np.unique(clusters):
        if detail is JoinDetail.CLASSES:
            is_match = shingles.jaccard(idx, unassigned) >= threshold
        else:
            is_match = (
                shingles.jaccard_to_consensus(sample[clusters == idx], unassigned)
                >= (1 + threshold) / 2
            )
        assignments[unassigned[is_match]] = clusters[idx]
        unassigned = unassigned[~is_match]
    return assignments[sample_size:]
