"""Near-duplicate detection as a self-join on the Jaccard similarity of word shingles.

1. Exact duplicates are collapsed into one *text* with a row count before any pairing.
2. An LSH forest assigns the texts to candidate buckets (``lsh_forest``).
3. Candidates are gathered into groups (``circle``), usually one per set of near-duplicates. In a large group,
   one linear pass finds the *cores*: sets of texts that need no pairwise comparison (``cores``).
4. Groups are partitioned into blocks of bounded size. A *tile* is one block, or two blocks that share a bucket.
   Each tile verifies its candidates exactly in one call, so candidate pairs are never materialized as rows
   and a large group is spread over many tasks.
5. Matching texts are clustered by connected components, using one edge per text and tile.

A *link* is a pair at or above the similarity threshold. There are no false positives, and a pair exactly at
the threshold is missed with probability below ``1 - target_recall``.

Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle counts as one
shingle. Null, empty and blank texts therefore all match each other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelindex.graph.components import label_connected_components
from reelindex.llm.cores import NO_CORE, JoinDetail, min_component_labels, assign_cores
from reelindex.llm.corpus import (
    fingerprint,
    prepare_texts,
    row_key,
    unique_column_name,
    text_or_empty,
)
from reelindex.llm.lsh_forest import LshForestSettings, find_candidate_buckets
from reelindex.llm.minhash import ShingleSets, compute_signatures
from reelindex.llm.ragged import to_list_array, list_parent_indices
from reelindex.llm.workers import BatchColumns, map_texts
from reelindex.operators.skew import salted_join
from reelindex.storage.scratch import Materialize, materialize, scratch_space

# Fixed overhead added to each text's byte size, which also bounds the number of texts per block.
_BYTES_PER_TEXT = 2048
# Block ids are collected in groups (`shelf`) of this size, so that no array grows with the candidate group.
_BLOCKS_PER_GROUP = 1024
_TILE_RESULT_SCHEMA = "text_id long, root long, linked_rows long, partners array<long>, similarities array<double>"


@dataclass(frozen=True)
class JoinSettings:
    """Match criteria and partitioning settings for the similarity join.

    Attributes:
        shingle_words: Number of words per shingle.
        forest: LSH forest settings, including the similarity threshold and target recall.
        block_bytes: Approximate size of a block in bytes. Does not affect the result.
    """

    shingle_words: int = 5
    forest: LshForestSettings = LshForestSettings()
    block_bytes: int = 2 * 1024 * 1024


def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Cluster documents whose full-text Jaccard similarity is at or above the threshold.

    Duplicate rows are treated like any other exact duplicates. Rows with a null id are included, but
    ``class_id`` or ``copy_of`` is null only if every row in that group has a null id. Other columns are
    ignored, and empty input produces empty output.

    Returns:
        One row per input row, with ``doc_id``; ``class_id``, the minimum id in its connected component;
        ``n_links``, the number of other rows at or above the threshold, including exact duplicates;
        ``class_size``, the number of rows in the cluster; and ``copy_of``, the minimum id with the same text.
    """
    with scratch_space(docs.sparkSession) as checkpoint:
        signatures = checkpoint(_add_signatures(docs, settings))
        texts = checkpoint(_deduplicate_texts(signatures))
        texts = materialize(
            _assign_clusters(
                texts,
                _find_links(docs, texts, settings, JoinDetail.COUNTS, checkpoint),
                checkpoint,
            )
        )
        doc_fingerprints = materialize(signatures.select("doc_id", "fingerprint"))

    clusters = texts.groupBy("label").agg(
        F.min("least").alias("leader"), F.sum("copies").alias("class_size")
    )
    text_clusters = salted_join(
        texts, clusters, "label", spread_by="text_id"
    ).selectExpr(
        "fingerprint",
        "leader.doc_id AS class_id",
        "linked_rows + copies - 1 AS n_links",
        "class_size",
        "least.doc_id AS copy_of",
    )
    return salted_join(
        doc_fingerprints, text_clusters, "fingerprint", spread_by="doc_id"
    ).drop("fingerprint")


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each matching pair of distinct texts once, as ``doc_id``, ``other_id`` and ``similarity``.

    Each text is identified by the minimum id among its exact duplicates. The number of pairs is quadratic
    in the size of a near-duplicate group; ``jaccard_join`` only counts them.
    """
    with scratch_space(docs.sparkSession) as checkpoint:
        texts = checkpoint(_deduplicate_texts(_add_signatures(docs, settings)))
        id_lookup = texts.select("text_id", "least.doc_id")
        links = _find_links(docs, texts, settings, JoinDetail.PAIRS, checkpoint).join(
            id_lookup, "text_id"
        )
        pairs = links.selectExpr(
            "doc_id AS one",
            "inline(arrays_zip(partners, similarities)) AS (text_id, similarity)",
        )
        ordered_pairs = pairs.join(id_lookup, "text_id").selectExpr(
            "array_sort(array(one, doc_id)) AS ends", "similarity"
        )
        return materialize(
            ordered_pairs.selectExpr(
                "ends[0] AS doc_id", "ends[1] AS other_id", "similarity"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep exactly one row per ``jaccard_join`` cluster, unchanged: the one with the minimum id.

    Among rows with the same id and text, an arbitrary one is kept. Other ties on id are broken by hash.
    """
    with scratch_space(docs.sparkSession) as checkpoint:
        texts = checkpoint(_deduplicate_texts(_add_signatures(docs, settings)))
        clustered = _assign_clusters(
            texts,
            _find_links(docs, texts, settings, JoinDetail.CLASSES, checkpoint),
            checkpoint,
        )
        canonical_keys = materialize(
            clustered.groupBy("label")
            .agg(F.min("least")["key"].alias("key"))
            .select("key")
        )
    key_col = unique_column_name(docs, "key")
    return (
        docs.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .join(canonical_keys.toDF(key_col), key_col, "left_semi")
        .drop(key_col)
    )


def _add_signatures(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    num_hashes = settings.forest.trees * settings.forest.depth

    def minhash_batch(batch: pa.RecordBatch) -> BatchColumns:
        signatures = [
            signature.tobytes()
            for signature in compute_signatures(
                batch["text"], settings.shingle_words, num_hashes
            )
        ]
        return batch["doc_id"], batch["key"], batch["fingerprint"], signatures

    texts = prepare_texts(
        docs, row_key().alias("key"), fingerprint(text_or_empty()).alias("fingerprint")
    )
    schema = "doc_id long, key binary, fingerprint binary, signature binary"
    # Each hash function makes a pass over the shingles, so keep slices small enough for the CPU cache.
    return map_texts(texts, minhash_batch, schema, slice_bytes=512 * 1024)


def _deduplicate_texts(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its canonical row in ``least``.

    ``text_id`` is stable only once the result is materialized.
    """
    texts = signatures.groupBy("fingerprint").agg(
        F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")).alias(
            "least"
        ),
        count("*").alias("copies"),
        first("signature").alias("signature"),
    )
    return texts.withColumn("text_id", monotonically_increasing_id())


def _assign_clusters(
    texts: DataFrame, links: DataFrame, checkpoint: Materialize
) -> DataFrame:
    """Add each text's cluster ``label`` and ``linked_rows``, the number of matching rows with a different text."""
    links = checkpoint(links.select("text_id", "root", "linked_rows"))
    labels = label_connected_components(
        links.select("text_id", "root"), checkpoint
    ).toDF("text_id", "label")
    degrees = links.groupBy("text_id").agg(F.sum("linked_rows").alias("linked_rows"))
    texts = (
        texts.drop("signature")
        .join(labels, "text_id", "left")
        .join(degrees, "text_id", "left")
    )
    return texts.withColumn("label", coalesce("label", "text_id")).fillna(
        {"linked_rows": 0}
    )


def _find_links(
    docs: DataFrame,
    texts: DataFrame,
    settings: JoinSettings,
    detail: JoinDetail,
    checkpoint: Materialize,
) -> DataFrame:
    """Return the output of ``_verify_candidates``, plus one row with null ``partners`` per core member."""
    buckets = find_candidate_buckets(texts, settings.forest, checkpoint)
    text_lookup = docs.select(
        row_key().alias("key"), text_or_empty().alias("text")
    ).dropDuplicates(["key"])
    candidates = _assign_candidate_groups(buckets, checkpoint).join(
        texts.select("text_id", "least.key", "copies"), "text_id"
    )
    members = checkpoint(
        _assign_blocks(
            checkpoint(candidates.join(text_lookup, "key").drop("key")),
            settings,
            detail,
            checkpoint,
        )
    )

    comparisons = (
        _plan_block_comparisons(buckets, members, checkpoint)
        .join(members, "text_id")
        .withColumn("other", explode("visits"))
    )
    tiles = comparisons.selectExpr(
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "text_id",
        "block",
        "nodes",
        "copies",
        "text",
    )
    core_members = members.where(col("core") != NO_CORE).select(
        "text_id", "core", "copies"
    )
    core_stats = core_members.groupBy("core").agg(
        F.min("text_id").alias("root"), F.sum("copies").alias("rows")
    )
    members_with_stats = salted_join(
        core_members, core_stats, "core", spread_by="text_id"
    )
    core_links = members_with_stats.selectExpr(
        "text_id", "root", "rows - copies AS linked_rows"
    )
    return _verify_candidates(tiles, settings).unionByName(
        core_links, allowMissingColumns=True
    )


def _assign_candidate_groups(buckets: DataFrame, checkpoint: Materialize) -> DataFrame:
    """Assign each text a candidate group (``circle``) by following the minimum text id in its buckets for two hops."""
    min_neighbours = checkpoint(
        buckets.groupBy("text_id").agg(F.min("first").alias("first"))
    )
    groups = salted_join(
        min_neighbours,
        min_neighbours.toDF("first", "circle"),
        "first",
        "left",
        spread_by="text_id",
    )
    return groups.select("text_id", coalesce("circle", "first").alias("circle"))


def _assign_blocks(
    candidates: DataFrame,
    settings: JoinSettings,
    detail: JoinDetail,
    checkpoint: Materialize,
) -> DataFrame:
    """Assign each text a ``core``, a ``block`` and a block group (``shelf``)."""

    def assign_partitions(df: DataFrame, *group_cols: str) -> DataFrame:
        """Add ``part``, the text's hash partition within its group, or null if the group fits in one block."""
        num_parts = ceil(
            F.sum(octet_length("text") + _BYTES_PER_TEXT) / settings.block_bytes
        ).alias("parts")
        large_groups = checkpoint(
            df.groupBy(*group_cols).agg(num_parts).where("parts > 1")
        )
        with_num_parts = salted_join(
            df, large_groups, group_cols, "left", spread_by="text_id"
        )
        return with_num_parts.withColumn(
            "part", pmod(xxhash64("text_id"), "parts")
        ).drop("parts")

    partitioned = assign_partitions(candidates, "circle")
    small_group_texts = partitioned.where("part IS NULL").withColumn(
        "core", lit(NO_CORE).cast("long")
    )
    large_group_texts = assign_cores(
        partitioned.dropna(subset="part"),
        settings.shingle_words,
        settings.forest.threshold,
        detail,
        checkpoint,
    )
    # A core is compared with every block outside it, so repartition the few remaining texts into as few blocks as possible.
    members = small_group_texts.unionByName(
        assign_partitions(large_group_texts, "circle", "core")
    ).fillna({"part": 0})
    block_id = xxhash64("circle", "core", "part")
    block_group = floor(col("part") / _BLOCKS_PER_GROUP)
    return members.select(
        "text_id",
        "copies",
        "text",
        "core",
        block_id.alias("block"),
        block_group.alias("shelf"),
    )


def _plan_block_comparisons(
    buckets: DataFrame, members: DataFrame, checkpoint: Materialize
) -> DataFrame:
    """List the blocks outside a text's core to compare it with (``visits``) and the buckets they share (``nodes``).

    Returns one row per text and block group.
    """
    bucket_members = checkpoint(
        buckets.drop("first").join(
            members.select("text_id", "core", "block", "shelf"), "text_id"
        )
    )
    target_blocks = bucket_members.groupBy(
        "node", col("core").alias("hosting"), "shelf"
    ).agg(collect_set("block").alias("blocks"))
    source_cores = bucket_members.select("node", "core").distinct()
    eligible_blocks = source_cores.join(target_blocks, "node").where(
        f"core != hosting OR core = {NO_CORE}"
    )
    text_blocks = salted_join(
        bucket_members.select("text_id", "node", "core"),
        eligible_blocks,
        ["node", "core"],
        spread_by="text_id",
    )
    distinct_blocks = array_distinct(flatten(collect_list("blocks")))
    return text_blocks.groupBy("text_id", "shelf").agg(
        collect_set("node").alias("nodes"), distinct_blocks.alias("visits")
    )


def _verify_candidates(tiles: DataFrame, settings: JoinSettings) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity, returning one row per tile and matched text.

    ``partners`` and ``similarities`` list only the matches with a higher text id, while ``linked_rows`` counts
    all matching rows. ``root`` is the minimum text id in the text's connected component within the tile.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_TILE_RESULT_SCHEMA))

    def verify_tile(table: pa.Table) -> pa.Table:
        tile = pa.concat_batches(table.sort_by("text_id").to_batches())
        text_ids = tile["text_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        src, dst, similarities = _find_tile_links(tile, settings)
        linked_rows = np.bincount(src, copies[dst], len(text_ids)) + np.bincount(
            dst, copies[src], len(text_ids)
        )
        out_degrees = np.bincount(src, minlength=len(text_ids))
        roots = text_ids[min_component_labels(len(text_ids), src, dst)]
        match_columns = to_list_array(text_ids[dst], out_degrees), to_list_array(
            similarities, out_degrees
        )
        columns = [text_ids, roots, linked_rows.astype(np.int64), *match_columns]
        return pa.table(columns, schema=arrow_schema).filter(linked_rows > 0)

    return tiles.groupBy("low", "high").applyInArrow(verify_tile, _TILE_RESULT_SCHEMA)


def _find_tile_links(
    tile: pa.RecordBatch, settings: JoinSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lower row index, higher row index and similarity of each matching pair, in ascending index order."""
    is_candidate = np.zeros((len(tile), len(tile)), bool)
    bucket_ids = tile["nodes"].flatten().to_numpy()
    order = np.argsort(bucket_ids)
    row_indices = list_parent_indices(tile["nodes"])[order]
    bounds = np.flatnonzero(np.r_[True, np.diff(bucket_ids[order]) != 0, True])
    for bucket in np.flatnonzero(np.diff(bounds) > 1):
        members = row_indices[bounds[bucket] : bounds[bucket + 1]]
        is_candidate[members[:, None], members] = True
    if tile["low"][0] != tile["high"][0]:
        # Skip pairs within a block; they are compared in that block's own tile.
        blocks = tile["block"].to_numpy()
        is_candidate &= blocks[:, None] != blocks

    src, dst = np.nonzero(np.triu(is_candidate, 1))
    shingle_sets, (unique_src, offsets) = ShingleSets(
        tile["text"], settings.shingle_words
    ), np.unique(src, return_index=True)
    similarities = np.concatenate(
        [[], *map(shingle_sets.jaccard, unique_src, np.split(dst, offsets[1:]))]
    )
    is_match = similarities >= settings.forest.threshold
    return src[is_match], dst[is_match], similarities[is_match]
