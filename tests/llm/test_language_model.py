"""Test the GRU's probabilities and gradients, exact unigram counts, and the gain over the unigram baseline."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from reelindex.llm import gru
from reelindex.llm.gru import END, Gru
from reelindex.llm.language_model import (
    ModelSettings,
    assign_training_shards,
    train_language_model,
)
from tests.llm.corpora import (
    ascii_lower,
    documents,
    sort_rows,
    make_edge_case_rows,
    reference_split_words,
    collect_sorted_tuples,
)
from tests.support import index_by_key, spark_settings


@pytest.fixture
def network():
    untrained = Gru.untrained(np.arange(12.0, 0, -1) ** 3, hidden=5, classes=4)
    return untrained.with_weights(
        np.random.default_rng(1).normal(0, 0.7, len(untrained.weights))
    )


def reference_log_likelihood(network, document):
    def log_softmax(weights, biases):
        logits = weights @ state + biases[:, 0]
        return logits - np.logaddexp.reduce(logits)

    layers, state, total = (
        network.layers_of(network.weights),
        np.zeros(network.hidden),
        0.0,
    )
    for prev_symbol, symbol in zip([END, *document], document):
        input_proj = np.split(
            layers.input_gates @ layers.embeddings[prev_symbol]
            + layers.gate_biases[:, 0],
            3,
        )
        state_proj = np.split(layers.state_gates @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - state_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        low, high = network.class_bounds[network.class_of[symbol] :][:2]
        total += log_softmax(layers.classes, layers.class_biases)[
            network.class_of[symbol]
        ]
        total += log_softmax(layers.symbols[low:high], layers.symbol_biases[low:high])[
            symbol - low
        ]
    return total


def test_windowed_scoring_matches_per_document_reference(network, monkeypatch):
    monkeypatch.setattr(gru, "_TOKENS_PER_WINDOW", 16)
    docs = [
        [*random.Random(size).choices(range(1, 12), k=size), END]
        for size in (0, 70, 3, 3, 25, 1)
    ]
    scores = network.log_likelihoods(
        np.concatenate(docs), np.array([len(doc) for doc in docs])
    )
    assert scores == pytest.approx(
        [reference_log_likelihood(network, doc) for doc in docs]
    )


def test_next_symbol_probabilities_sum_to_one(network):
    state = np.full((5, 1), 0.3)
    losses = [
        network.backpropagate(np.array([[4]]), np.array([[symbol]]), state)[0]
        for symbol in range(12)
    ]
    assert np.exp(-np.array(losses)).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    window = (*rng.integers(0, 12, (2, 7, 4)), rng.normal(0, 0.5, (5, 4)))

    def compute_loss(delta):
        return network.with_weights(network.weights + delta).backpropagate(*window)[0]

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(network.weights))
    ]
    assert (window[0] == END).any()
    assert network.backpropagate(*window)[1] == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def reference_tokenize(text):
    return [*reference_split_words(ascii_lower(text)), ""]


@pytest.mark.parametrize("training, common_words", [(30, 1 << 19), (30, 20), (0, 20)])
def test_base_scores_match_unigram_counts_regardless_of_broadcast_size(
    spark, training, common_words
):
    rows = [(doc_id, text and text[:50_000]) for doc_id, text in make_edge_case_rows()]
    counts = Counter(
        token for _, text in rows[:training] for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        settings = ModelSettings(
            words=50, endings=5, common_words=common_words, min_updates=10
        )
        model = train_language_model(documents(spark, rows[:training]), settings)
        actual = collect_sorted_tuples(model.score(documents(spark, rows)))
    expected = sort_rows(
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 0.5) / smoothed_total) for count in freqs),
        )
        for doc_id, freqs in (
            (doc_id, [counts[token] for token in reference_tokenize(text)])
            for doc_id, text in rows
        )
    )
    assert model.tokens == counts.total() and len(model.common) <= common_words
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-6
    )
    assert all(math.isfinite(row[4]) and row[4] < 0 for row in actual)


def test_model_learns_word_order_and_topic_regardless_of_partitioning(
    spark, monkeypatch
):
    def generate_topic_text(seed):
        rng, topic = random.Random(seed), "xy"[seed % 2]
        return " ".join(
            f"{topic}{number} is {number} ." for number in rng.choices(range(8), k=25)
        )

    train_df = documents(
        spark, [(seed, generate_topic_text(seed)) for seed in range(400)]
    )
    test_words = generate_topic_text(1000).split()
    test_df = documents(
        spark,
        [
            (1, " ".join(test_words)),
            (2, " ".join(random.Random(0).sample(test_words, len(test_words)))),
        ],
    )
    settings = ModelSettings(shard_tokens=10_000, rounds=2)
    monkeypatch.setattr("reelindex.llm.language_model._COPIES_PER_SUM", 2)
    models = (
        train_language_model(df, settings) for df in (train_df, train_df.repartition(5))
    )
    scores, repartitioned_scores = (
        index_by_key(model.score(test_df), "doc_id") for model in models
    )
    assert scores[1]["base_score"] == pytest.approx(scores[2]["base_score"])
    assert scores[2]["score"] < scores[1]["base_score"] < 2 * scores[1]["score"]
    assert scores[1]["score"] == pytest.approx(
        repartitioned_scores[1]["score"], rel=1e-3
    )


@pytest.mark.parametrize("hot_id", ["1L", "NULL"])
def test_heavily_duplicated_row_does_not_skew_training_shards(spark, hot_id):
    skewed_df = spark.range(30_000).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id", "'one text' AS text"
    )
    shard_sizes = Counter(
        collect_sorted_tuples(assign_training_shards(skewed_df, 20), "shard")
    )
    assert (
        shard_sizes.total() == 30_000 and max(shard_sizes.values()) < 1.2 * 30_000 / 20
    )
