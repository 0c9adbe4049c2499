"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents.parquet`` and ``benchmark.parquet``. Every stage except the last preserves the input
schema. Usage: ``spark-submit corpus_pipeline.py FOLDER OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelindex.llm.decontamination import Benchmark, drop_contaminated
from reelindex.llm.encoding import get_vocabulary_path
from reelindex.llm.jobs import PACKING_VOCABULARY, read_table
from reelindex.llm.near_duplicates import drop_near_duplicates
from reelindex.llm.packing import plan_packing
from reelindex.llm.quality import drop_low_quality
from reelindex.llm.secret_scan import redact_secrets
from reelindex.session import build_session
from reelindex.storage.scratch import materialize, scratch_space


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty ones) or come from a low-quality host."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one document with the lowest id per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, Benchmark(read_table(spark, sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence."""
    return plan_packing(docs, get_vocabulary_path(PACKING_VOCABULARY))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to Parquet between stages.

    The files are written to the shared checkpoint directory, so losing an executor does not recompute
    completed stages. An empty input table runs through all stages and produces an empty result.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_space(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="a new folder for the packing")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
