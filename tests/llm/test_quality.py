"""Test quality metrics against a pure-Python reference, and that rejecting a host requires enough evidence."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from reelindex.llm.quality import drop_low_quality, fit_beta_prior, evaluate_quality
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    reference_split_words,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import index_by_key, create_df, spark_settings


def reference_quality_metrics(text):
    words = reference_split_words(text)
    lines = [line for line in (text or "").split("\n") if reference_split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b "] * 9 + ["a\n", "a\n", "#|\r\n", "\n"]
    random_texts = ["".join(rng.choices(fragments, k=size)) for size in range(120)]
    rows = make_edge_case_rows() + list(
        enumerate(
            [
                *random_texts,
                "a " * 8,
                "a " * 9,
                f"{generate_text(1, 9000)} {generate_text(1, 500)}",
            ],
            start=1000,
        )
    )
    quality_df = evaluate_quality(documents(spark, rows)).documents
    actual = collect_sorted_tuples(
        quality_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == sort_rows(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_violating_text(spark):
    text = generate_text(5, 60)
    cases = [
        (text, []),
        (generate_text(5, 20), []),
        (generate_text(5, 19), ["too_short"]),
        (None, ["too_short"]),
        (f"{text} {text}", ["repetitive"]),
        (text.replace(" ", " | "), ["symbols"]),
        ("".join(f"line {i}\nshare\nprint\n" for i in range(10)), ["duplicate_lines"]),
        (text.upper(), ["capitals"]),
    ]
    quality_df = evaluate_quality(
        documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    ).documents
    expected = [
        (doc_id, failed_rules, not failed_rules)
        for doc_id, (_, failed_rules) in enumerate(cases)
    ]
    assert (
        collect_sorted_tuples(quality_df, "doc_id", "failed_rules", "kept") == expected
    )


def test_drops_all_documents_of_low_quality_host_unless_sample_is_small(spark):
    source_counts = {f"site{i}.example": (18, 2) for i in range(30)}
    source_counts |= {"hot.example": (360, 40), "small.example": (1, 2), None: (1, 9)}
    source_counts |= {
        "https://www.Spam.example/a?b": (1, 14),
        "spam.example:8080": (1, 14),
    }
    samples = [
        (text, host)
        for host, (n_passed, n_failed) in source_counts.items()
        for text in [generate_text(1, 30)] * n_passed + ["short"] * n_failed
    ]
    rows = [(i % 700 or None, *sample) for i, sample in enumerate(samples)]
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        host_stats = index_by_key(
            evaluate_quality(documents(spark, rows)).hosts, "host"
        )
        actual = collect_sorted_tuples(drop_low_quality(documents(spark, rows)))
    assert [host for host, row in host_stats.items() if row["host_rejected"]] == [
        "spam.example"
    ]
    assert (
        host_stats["spam.example"]["n_docs"],
        host_stats["spam.example"]["too_short"],
    ) == (30, 28)
    assert 0.1 < host_stats["small.example"]["host_rate"] < 0.5
    expected_rows = [
        row
        for row in rows
        if row[1] != "short" and "spam" not in (row[2] or "").lower()
    ]
    assert actual == collect_sorted_tuples(documents(spark, expected_rows))


def test_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    host_sizes = rng.integers(1, 60, 4000)
    counts = zip(
        host_sizes.tolist(),
        rng.binomial(host_sizes, rng.beta(2, 8, len(host_sizes))).tolist(),
    )
    assert fit_beta_prior(
        create_df(spark, "n_docs long, n_failed long", counts)
    ) == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize(
    "counts",
    [[(5, 2)], [(1, 0), (1, 1)], [(3, 0), (4, 0)], [(3, 3), (4, 4)], [(3, 0), (4, 4)]],
)
def test_beta_prior_handles_degenerate_host_counts(spark, counts):
    alpha, beta = fit_beta_prior(create_df(spark, "n_docs long, n_failed long", counts))
    n_docs, n_failed = np.sum(counts, axis=0)
    assert alpha / (alpha + beta) == pytest.approx(n_failed / n_docs)


def test_drop_low_quality_handles_empty_input(spark):
    assert collect_sorted_tuples(drop_low_quality(documents(spark, []))) == []
