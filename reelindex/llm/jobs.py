"""Predefined jobs over a directory containing the ``documents``, ``benchmark`` and ``labels`` Parquet tables.

Each job runs one operator on the full corpus with production settings and returns results for every
document. Large operator outputs are replaced by a checksum. Vocabulary files are
read from ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from reelindex.llm.corpus import in_fold, text_or_empty
from reelindex.llm.decontamination import Benchmark, find_contamination
from reelindex.llm.encoding import get_vocabulary_path
from reelindex.llm.language_model import train_language_model
from reelindex.llm.near_duplicates import jaccard_join
from reelindex.llm.packing import plan_packing
from reelindex.llm.quality import evaluate_quality
from reelindex.llm.secret_scan import PATTERN_KINDS, find_secrets
from reelindex.llm.sharding import ShardTree, assign_shards, assign_slots
from reelindex.llm.token_counts import count_tokens
from reelindex.llm.token_store import write_token_store
from reelindex.llm.toxicity import score_toxicity, train_toxicity
from reelindex.storage.scratch import materialize, new_scratch_path

STORE_VOCABULARY = "byte_bpe_50k.json"
COUNT_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"
NUM_SHARDS = 40
# The fold (one of five) held out from each model's training data.
LANGUAGE_MODEL_FOLD = 1
TOXICITY_FOLD = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as compressed token ids, read them back, and return each document's location and checksum."""
    documents = read_table(spark, data_dir, "documents")
    store = write_token_store(
        documents,
        new_scratch_path(spark, "tokens"),
        get_vocabulary_path(STORE_VOCABULARY),
    )
    return store.read().drop("ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the words in each document that belong to a 10-gram shared with a benchmark item."""
    benchmark = Benchmark(read_table(spark, data_dir, "benchmark"))
    return find_contamination(
        read_table(spark, data_dir, "documents"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        expr(
            "array_join(transform(spans, span -> concat(span.start, ':', span.end)), ',')"
        ).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 4096-token context window."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), get_vocabulary_path(COUNT_VOCABULARY)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a recurrent model on 80% of the documents, then score all of them with it and a unigram baseline."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(LANGUAGE_MODEL_FOLD)
    model = train_language_model(documents.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    scores = model.score(documents).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity >= 0.8 on 5-word shingles; return each one's class id and link count."""
    return jaccard_join(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards by id alone, and also report its shard after scaling to 41."""
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 16).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assignments = assign_slots(
        assign_shards(materialize(doc_metadata), ShardTree.even(NUM_SHARDS))
    )
    return assign_shards(
        assignments, ShardTree.even(NUM_SHARDS + 1), name="grown_shard"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels of 80% of the documents, then score every document."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(TOXICITY_FOLD)
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per document, and mark it as kept if both it and its host pass the quality rules."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).documents.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_rate",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a checksum for the pattern-based matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack documents into a near-minimal number of 2048-token sequences, and return each chunk's position."""
    return plan_packing(
        read_table(spark, data_dir, "documents"),
        get_vocabulary_path(PACKING_VOCABULARY),
    )
