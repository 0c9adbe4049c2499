"""Test automaton-based contamination detection against brute-force n-gram matching, and check span offsets."""

import re

import pytest

from reelindex.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    ascii_lower,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import index_by_key, create_df

QUESTION = "Which rivér flows through the old town of Velra in spring, and why?"
BENCHMARK_ITEMS = [
    (2, QUESTION, "The Lune."),
    (10, QUESTION.replace("Which", "What"), None),
    (3, generate_text(3, 51)[60:200], ""),
    (3, "one", "?!"),
    (None, "an item without an id", None),
    (4, "go " * 12, None),
]
ROWS = make_edge_case_rows() + [
    (
        900,
        "😀 Ünïcode first: WHICH rivér--flows\nthrough the old town of Velra in? No.",
    ),
    (901, f"{QUESTION} the lune, then more, and The_Lune"),
    (902, "Which rivér flows through the old town of Velra"),
    (903, "bathe Lunebach, RIVÉR, someone"),
    (904, "It is an item without an id."),
    (905, "go " * 40),
]


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(text):
    words = words_of(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, *texts in BENCHMARK_ITEMS:
        for item_words in filter(None, map(words_of, texts)):
            n = min(10, len(item_words))
            ngrams = {
                tuple(item_words[start : start + n])
                for start in range(len(item_words) - n + 1)
            }
            for start in range(len(words)):
                if tuple(words[start : start + n]) in ngrams:
                    matched_positions.update(range(start, start + n))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(matched_id) for matched_id in matched_ids - {None}),
    )


def make_benchmark(spark, items, **settings):
    items_df = create_df(spark, "item_id long, question string, answer string", items)
    return Benchmark(items_df, ("question", "answer"), **settings)


@pytest.mark.parametrize("automaton_bytes", [10_000, 200])
def test_contamination_matches_brute_force_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    docs_df = documents(spark, ROWS)
    benchmark = make_benchmark(
        spark, BENCHMARK_ITEMS * 2, automaton_bytes=automaton_bytes
    )
    expected = [(doc_id, *reference_contamination(text)) for doc_id, text in ROWS]
    assert collect_sorted_tuples(
        find_contamination(docs_df, benchmark).drop("spans")
    ) == sort_rows(expected)

    clean_rows = [row for row, result in zip(ROWS, expected) if not result[2]]
    assert 0 < len(clean_rows) < len(ROWS)
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark)
    ) == collect_sorted_tuples(documents(spark, clean_rows))


def test_span_offsets_refer_to_original_text(spark):
    texts = dict(ROWS[-6:])
    results = index_by_key(
        find_contamination(
            documents(spark, texts.items()), make_benchmark(spark, BENCHMARK_ITEMS)
        ),
        "doc_id",
    )
    excerpts = {
        doc_id: [
            texts[doc_id][span["start"] : span["end"]]
            for span in results[doc_id]["spans"]
        ]
        for doc_id in results
    }
    assert excerpts[900] == ["WHICH rivér--flows\nthrough the old town of Velra in"]
    assert excerpts[901] == [f"{QUESTION} the lune", "The_Lune"]
    assert excerpts[902] == excerpts[903] == []


def test_empty_benchmark_or_corpus_has_no_matches(spark):
    assert drop_contaminated(
        documents(spark, ROWS), make_benchmark(spark, [])
    ).count() == len(ROWS)
    assert (
        collect_sorted_tuples(
            find_contamination(
                documents(spark, []), make_benchmark(spark, BENCHMARK_ITEMS)
            )
        )
        == []
    )
