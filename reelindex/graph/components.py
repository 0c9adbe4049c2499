"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020).

Each iteration relabels every node with the minimum of itself and its neighbours under some ordering,
then relabels the edges to match. A random ordering shrinks any graph by a constant factor, so even a long
chain converges in a logarithmic number of iterations. The minimum is computed with partial aggregation,
so high-degree nodes don't cause skew.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, least

from reelindex.operators.links import join_by_member
from reelindex.operators.skew import salted_join
from reelindex.storage.scratch import Materialize, materialize, scratch_space

# The first iterations order by id: a large cluster soon gets a low id, then absorbs all its neighbours at once.
_ID_ORDERED_STEPS = 4


def find_root_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Find the connected components of ``roots`` (``id``) joined by ``links`` (``id``, ``member_id``).

    Return one row per root with its ``component`` (the smallest id in the component) and the
    component's ``roots`` and ``members`` counts.
    """
    with scratch_space(roots.sparkSession) as checkpoint:
        links = checkpoint(links)
        # Replace each member with one of its roots (the anchor), which preserves connectivity.
        anchors = checkpoint(
            links.groupBy("member_id").agg(F.min("id").alias("anchor"))
        )
        labels = label_connected_components(
            join_by_member(links, anchors).select("id", "anchor"), checkpoint
        )
        member_counts = anchors.groupBy(col("anchor").alias("id")).agg(
            F.count("*").alias("anchored")
        )
        labelled_roots = (
            roots.select("id")
            .join(labels, "id", "left")
            .join(member_counts, "id", "left")
        )
        labelled_roots = materialize(
            labelled_roots.withColumn("label", coalesce("label", "id")).fillna(
                {"anchored": 0}
            )
        )
    component_stats = labelled_roots.groupBy("label").agg(
        F.min("id").alias("component"),
        F.count("*").alias("roots"),
        F.sum("anchored").alias("members"),
    )
    roots_with_stats = salted_join(
        labelled_roots, component_stats, "label", spread_by="id"
    )
    return roots_with_stats.select("id", "component", "roots", "members")


def label_connected_components(edges: DataFrame, checkpoint: Materialize) -> DataFrame:
    """Return ``(id, label)`` rows with one label per component of two-column ``edges``. Isolated nodes are omitted."""
    label_mappings = []
    for iteration in count():
        edges = edges.toDF("one", "other").filter("one != other")
        edges = checkpoint(
            edges.selectExpr(
                "least(one, other) AS one", "greatest(one, other) AS other"
            ).distinct()
        )
        if edges.isEmpty():
            break
        min_endpoint = least(
            *(_node_sort_key(endpoint, iteration) for endpoint in edges.columns)
        )
        candidates = edges.select(
            explode(array("one", "other")).alias("id"), min_endpoint.alias("offer")
        )
        mapping = checkpoint(
            candidates.groupBy("id").agg(F.min("offer")["id"].alias("label"))
        )
        label_mappings.append(mapping)
        src_relabelled = salted_join(
            edges, mapping.toDF("one", "new_one"), "one", spread_by="other"
        )
        edges = salted_join(
            src_relabelled,
            mapping.toDF("other", "new_other"),
            "other",
            spread_by="one",
            skewed_like=edges,
        )
        edges = edges.select("new_one", "new_other")

    labels = edges.toDF("id", "label")
    for mapping in reversed(label_mappings):
        resolved = salted_join(
            mapping, labels.toDF("label", "final"), "label", "left", spread_by="id"
        )
        labels = resolved.select("id", coalesce("final", "label").alias("label"))
    return labels


def _node_sort_key(node_column: str, iteration: int) -> Column:
    priority = (
        "0L"
        if iteration < _ID_ORDERED_STEPS
        else f"xxhash64({iteration}, {node_column})"
    )
    return expr(f"struct({priority} AS place, {node_column} AS id)")
