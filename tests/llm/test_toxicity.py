"""Tests for the toxicity classifier on held-out texts and unseen spellings. The insults are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelindex.llm import toxicity
from reelindex.llm.toxicity import SampleLimits, score_toxicity, train_toxicity
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import create_df

INSULTS = ["blockhead", "dimwitted", "numbskull", "pigheaded"]
MISSPELLED_INSULTS = ["blockheadd", "DIMWITED!", "numbskul1", "p1gheaded"]


def make_comment_text(seed, insults=()):
    rng = random.Random(seed)
    words = generate_text(seed, 40 + seed % 100).split()
    for _ in range(2 + len(words) // 40 if insults else 0):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


ROWS = [
    (seed, make_comment_text(seed, INSULTS if seed % 5 == 0 else ()))
    for seed in range(400)
]
LABELS = [(seed, int(seed % 5 == 0)) for seed in range(400)] + [
    (1, None),
    (2, 7),
    (None, 1),
    (999, 1),
    (0, 1),
]


def make_labels_df(spark, rows):
    return create_df(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity(
        documents(spark, [*ROWS, ROWS[0], (3, None), (None, "no id")]),
        make_labels_df(spark, LABELS),
    )


@pytest.mark.parametrize(
    "insults, least, most",
    [((), 0, 0.02), (INSULTS, 0.98, 1), (MISSPELLED_INSULTS, 0.8, 1)],
)
def test_classifies_held_out_texts(model, insults, least, most):
    scores = model.probabilities(
        pa.array([make_comment_text(seed, insults) for seed in range(1000, 1200)])
    )
    assert least <= (scores >= 0.5).mean() <= most


def test_detects_toxicity_at_end_of_long_text(model):
    clean_text = generate_text(1, 20_000)
    scores = model.probabilities(
        pa.array([clean_text, f"{clean_text} {' '.join(INSULTS * 200)}"])
    )
    assert scores[0] < 0.5 < scores[1]


def test_scores_each_row_independently(spark, model):
    rows = [*make_edge_case_rows(), ROWS[0]]
    expected = (
        (doc_id, model.probabilities(pa.array([text or ""]))[0])
        for doc_id, text in rows
    )
    actual = collect_sorted_tuples(score_toxicity(documents(spark, rows), model))
    assert sort_rows(
        (doc_id, f"{score:.9f}", predicted) for doc_id, score, predicted in actual
    ) == sort_rows(
        (doc_id, f"{score:.9f}", int(score >= 0.5)) for doc_id, score in expected
    )
    assert collect_sorted_tuples(score_toxicity(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    "bound", [SampleLimits(texts=20), SampleLimits(text_bytes=9000)]
)
def test_training_sample_respects_limits_and_is_order_independent(
    spark, monkeypatch, bound
):
    monkeypatch.setattr(
        toxicity,
        "train_subword_bag",
        lambda texts, labels, _: dict(zip(texts.to_pylist(), labels)),
    )
    labels_df = make_labels_df(spark, LABELS)
    sample, reordered_sample = (
        train_toxicity(documents(spark, rows), labels_df, bound)
        for rows in (ROWS, ROWS[::-1])
    )
    assert list(sample.items()) == list(reordered_sample.items())
    for label in (0, 1):
        sizes = [len(text.encode()) for text in sample if sample[text] == label]
        assert 10 < len(sizes) <= bound.texts and sum(sizes) <= bound.text_bytes


@pytest.mark.parametrize("labels, side", [([], 0), ([(1, 0)], -1), ([(0, 1)], 1)])
def test_training_handles_empty_or_single_class_labels(spark, labels, side):
    model = train_toxicity(documents(spark, ROWS[:3]), make_labels_df(spark, labels))
    assert (
        np.sign(model.probabilities(pa.array([ROWS[0][1], ROWS[1][1]])) - 0.5) == side
    ).all()
