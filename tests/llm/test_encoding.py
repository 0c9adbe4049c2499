"""Test word-cached encoding and whole-token counting against the reference tokenizer libraries."""

import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelindex.llm.encoding import TextEncoder, get_vocabulary_path
from reelindex.llm.ragged import WordCache
from reelindex.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)

JSON_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

FRAGMENTS = [*" \n\t\r.,'!1aZé▁\x00\x85\xa0\u0301\u2003\u3000語😀"]
FRAGMENTS += ["  ", "'s", "the", " the", "<|endoftext|>", "<s>", ";\r"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
        "".join
    ),
    min_size=1,
)

get_encoder = cache(lambda name: TextEncoder(get_vocabulary_path(name)))
get_token_counter = cache(lambda name: TokenCounter(get_vocabulary_path(name)))


@cache
def library_of(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_vocabulary_path(name)).encode
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", JSON_FILES)
@settings(deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_token_ids_match_reference_tokenizer(name, texts):
    assert get_encoder(name).encode(pa.array(texts), 0).to_pylist() == [
        [*library_of(name)(text), 0] for text in texts
    ]


@pytest.mark.parametrize("name", [*JSON_FILES, SENTENCEPIECE_FILE])
@settings(deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_token_counts_match_reference_tokenizer(name, texts):
    assert get_token_counter(name).count(pa.array(texts))[0].tolist() == [
        len(library_of(name)(text)) for text in texts
    ]


@pytest.mark.parametrize("name", [*JSON_FILES, SENTENCEPIECE_FILE])
def test_common_words_are_counted_without_bpe_merges(name):
    (n_tokens,), (n_whole,) = get_token_counter(name).count(
        pa.array(["a house by the sea with zxqvbnk"])
    )
    assert 5 <= n_whole < n_tokens


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(get_vocabulary_path(JSON_FILES[0])).read_text())
    config["normalizer"] = {"type": "Prepend", "prepend": "#"}
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    encoder = TextEncoder(str(tmp_path / "prefixed.json"))
    texts = EDGE_CASE_TEXTS[1:]
    expected = [[*encoder.tokenizer.encode(text).ids, 7] for text in texts]
    assert encoder.encode(pa.array(texts), 7).to_pylist() == expected


def test_word_cache_is_bounded_and_retains_frequent_words():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int64())

    word_cache = WordCache(compute_lengths, capacity=20)
    for batch in range(30):
        words = ["common", *(f"{batch}-{'x' * i}" for i in range(5)), "common"]
        assert word_cache(pa.array(words, pa.binary())).to_pylist() == [
            len(word) for word in words
        ]
        assert len(word_cache) <= 26
    assert cache_misses.count("common") == 1


def test_count_tokens_covers_every_row(spark):
    rows = make_edge_case_rows()
    counts_df = count_tokens(
        documents(spark, rows), get_vocabulary_path(SENTENCEPIECE_FILE), limit=100
    )
    sizes = [
        (
            doc_id,
            len((text or "").encode()),
            len(library_of(SENTENCEPIECE_FILE)(text or "")),
        )
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(counts_df.drop("n_whole")) == sort_rows(
        (*row, row[2] > 100) for row in sizes
    )


def test_count_tokens_handles_empty_input(spark):
    assert (
        collect_sorted_tuples(
            count_tokens(documents(spark, []), get_vocabulary_path(SENTENCEPIECE_FILE))
        )
        == []
    )
