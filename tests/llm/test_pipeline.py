"""End-to-end tests that every pipeline stage is applied and the built-in jobs cover every document."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelindex.llm import jobs
from reelindex.llm.encoding import get_vocabulary_path
from tests.llm.corpora import documents, sort_rows, generate_text, collect_sorted_tuples
from tests.support import index_by_key, create_df

BENCHMARK_ITEM = generate_text(50, 15)


def write_input_folder(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(
        spark, "item_id long, text string", [(1, BENCHMARK_ITEM), (2, None)]
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_only_clean_and_redacted_documents_are_packed(spark, tmp_path):
    clean = [
        *((i, generate_text(i, 120)) for i in range(10)),
        (None, generate_text(10, 120)),
        (11, generate_text(11, 30_000)),
    ]
    # The password is a dummy value.
    unredacted, redacted = (
        (12, f"{generate_text(12, 60)} password = {value} then")
        for value in ("hunter2hunter2", "[REDACTED]")
    )
    low_quality = [
        (20, None),
        (21, ""),
        (22, "again and " * 50),
        (23, generate_text(23, 50).upper()),
    ]
    duplicates = [clean[0], (30, clean[1][1]), (31, f"{clean[2][1]} and more")]
    contaminated = (40, f"{generate_text(40, 50)} {BENCHMARK_ITEM}")
    rows = [
        (*row, "host.example")
        for row in [*clean, unredacted, *low_quality, *duplicates, contaminated]
    ]

    tokenizer = Tokenizer.from_file(get_vocabulary_path(jobs.PACKING_VOCABULARY))
    encoded = [
        (doc_id, np.array([*tokenizer.encode(text).ids, 0], "<u4"))
        for doc_id, text in [*clean, redacted]
    ]
    expected = [
        (doc_id, zlib.crc32(ids[start : start + 2048]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 2048)
    ]
    packed_df = corpus_pipeline.run(spark, write_input_folder(spark, tmp_path, rows))
    assert collect_sorted_tuples(packed_df, "doc_id", "ids_crc32") == sort_rows(
        expected
    )


def test_pipeline_succeeds_when_first_stage_drops_all_rows(spark, tmp_path):
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run(spark, write_input_folder(spark, tmp_path, [(1, None)]))
        )
        == []
    )


@pytest.mark.parametrize(
    "job, columns",
    [
        (jobs.token_store, "start long, n_tokens long, ids_crc32 long"),
        (
            jobs.benchmark_overlap,
            "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean",
        ),
        (jobs.token_counts, "n_bytes long, n_tokens long, over_limit boolean"),
        (jobs.near_duplicate_classes, "class_id long, n_links long"),
        (
            jobs.shard_placement,
            "size long, text_crc32 long, law string, shard int, slot long, grown_shard int",
        ),
        (
            jobs.packed_sequences,
            "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
        ),
        (
            jobs.quality_verdicts,
            "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long",
        ),
        (
            jobs.secret_spans,
            "n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_output_matches_schema_and_covers_every_document(
    spark, test_data, job, columns
):
    report_df = job(spark, str(test_data / "sf0.001"))
    expected_dtypes = create_df(spark, f"doc_id long, {columns}", []).dtypes
    assert report_df.dtypes[: len(expected_dtypes)] == expected_dtypes
    doc_ids = pq.read_table(test_data / "sf0.001" / "documents.parquet")[
        "doc_id"
    ].to_pylist()
    assert set(report_df.toArrow()["doc_id"].to_pylist()) == set(doc_ids)


def get_held_out_rows(report_df, fold):
    rows = index_by_key(report_df, "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == fold)
        for doc_id, row in rows.items()
    )
    return {doc_id: row for doc_id, row in rows.items() if row["held_out"]}


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, test_data):
    rows = get_held_out_rows(
        jobs.language_model_scores(spark, str(test_data / "sf0.01")), 1
    ).values()
    assert sum(row["score"] - row["base_score"] for row in rows) > 0.2 * sum(
        row["n_tokens"] for row in rows
    )


def test_toxicity_classifier_is_accurate_on_held_out_documents(spark, test_data):
    rows = get_held_out_rows(jobs.toxicity_scores(spark, str(test_data / "sf0.01")), 0)
    labels = pq.read_table(test_data / "sf0.01" / "labels.parquet").to_pylist()
    is_correct = [
        rows[label["doc_id"]]["predicted"] == label["toxic"]
        for label in labels
        if label["doc_id"] in rows
    ]
    assert np.mean(is_correct) >= 0.95
