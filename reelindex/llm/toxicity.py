"""Toxicity scoring for documents, using a subword-bag classifier trained on a table of labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64
from pyspark.sql.types import StructType

from reelindex.llm.corpus import prepare_texts, text_or_empty
from reelindex.llm.subword_bag import SubwordBagSettings, SubwordBag, train_subword_bag
from reelindex.llm.workers import BatchColumns, map_texts, share
from reelindex.operators.frames import create_literal_df
from reelindex.storage.scratch import scratch_space


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the training sample: the number of ``texts`` and their total size in ``text_bytes``."""

    texts: int = 5000
    text_bytes: int = 8 * 1024 * 1024


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: SubwordBagSettings = SubwordBagSettings(),
) -> SubwordBag:
    """Train the classifier on a bounded sample of the documents labeled in ``labels`` (``doc_id``, ``toxic``).

    Sampling is by text hash, so it is independent of row order and partitioning. Identical texts are
    deduplicated into one example, which is toxic if at least half of their labels are. Labels other than
    0 or 1, labels with no matching document and null ids are ignored. With no examples, every text scores 0.5.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    labeled = texts.select("doc_id", "draw", octet_length("text").alias("size")).join(
        valid_labels, "doc_id"
    )
    with scratch_space(docs.sparkSession) as materialize_fn:
        examples = materialize_fn(
            labeled.groupBy("draw", "size").agg(
                F.round(avg("toxic")).cast("int").alias("toxic")
            )
        )
        sampled = [
            (text_hash, toxic)
            for toxic in (0, 1)
            for text_hash in _select_sample_hashes(
                examples.filter(col("toxic") == toxic), limits
            )
        ]

    sampled_df = create_literal_df(
        docs.sparkSession, sampled, StructType.fromDDL("draw long, toxic int")
    )
    sample = (
        texts.join(broadcast(sampled_df), "draw")
        .drop("doc_id")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    return train_subword_bag(
        sample["text"].combine_chunks(), np.asarray(sample["toxic"], np.int64), settings
    )


def score_toxicity(docs: DataFrame, model: SubwordBag) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5) for every row, in one pass.

    The score depends only on the full text, so duplicate rows get the same score and null ids are allowed.
    Null and empty texts are scored as texts with no features. Empty input returns no rows.
    """
    broadcast_model = share(
        docs.sparkSession,
        SubwordBag(model.settings, model.embeddings, model.output, model.biases),
    )

    def score_batch(batch: pa.RecordBatch) -> BatchColumns:
        return batch["doc_id"], broadcast_model.value.probabilities(batch["text"])

    scores = map_texts(prepare_texts(docs), score_batch, "doc_id long, score double")
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _select_sample_hashes(examples: DataFrame, limits: SampleLimits) -> list[int]:
    """Return the lowest text hashes whose texts together fit within the sample limits."""
    hashes, remaining_bytes = [], limits.text_bytes
    for example in examples.orderBy("draw").take(limits.texts):
        if example["size"] <= remaining_bytes:
            hashes.append(example["draw"])
            remaining_bytes -= example["size"]
    return hashes
