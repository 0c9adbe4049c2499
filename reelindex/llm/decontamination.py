"""Detect benchmark questions and answers in a corpus using an Aho-Corasick automaton.

Both sides use the same normalization: A to Z are lowercased, and a word is a run of ASCII letters, digits
and non-ASCII characters. Every word n-gram of a benchmark item is a pattern. The automaton scans each
normalized text once, and matches are mapped back to offsets in the original text.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    length,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reelindex.llm.corpus import (
    prepare_texts,
    row_key,
    unique_column_name,
    text_or_empty,
)
from reelindex.llm.workers import share
from reelindex.operators.frames import union_all
from reelindex.storage.scratch import materialize

_WORD_PATTERN = re.compile(f"[0-9A-Za-z\x80-{chr(sys.maxunicode)}]+")
_BYTE_NORMALIZATION_TABLE = bytes(
    code if _WORD_PATTERN.match(chr(code)) else 0x20 for code in range(256)
).lower()
_MATCH_RESULT_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>,"
    " spans array<struct<start: long, end: long, first_word: long, end_word: long>>"
)


@dataclass(frozen=True)
class Benchmark:
    """The benchmark items to search for.

    Attributes:
        items: Rows with an ``item_id``. Rows with the same id count as one item. An item with a null id
            is matched but omitted from ``item_ids``.
        columns: The item's text columns, such as question and answer. A text with fewer than ``window``
            words is a single n-gram, and a text with no words is ignored.
        window: The n-gram size, i.e. the number of consecutive words that must match.
        automaton_bytes: Maximum text size broadcast per automaton. The automaton needs about 500 times
            as much memory in each Python worker. A larger benchmark is split into partitions, each
            requiring its own pass over the corpus. This doesn't affect the result.
    """

    items: DataFrame
    columns: Sequence[str] = ("text",)
    window: int = 10
    automaton_bytes: int = 1024 * 1024


def find_contamination(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Report each document's n-gram overlap with the benchmark.

    Returns:
        One row per input row, including duplicates and null ids: ``doc_id``, ``n_words``, ``n_hit`` (words
        covered by a matching n-gram), ``item_ids`` (sorted as strings), and ``spans``. A span is a run of
        matched words, given as end-exclusive code point and word offsets into the original text. Null text
        has no words. Other columns are ignored. An empty benchmark matches nothing.
    """
    df, result = _scan(prepare_texts(docs), benchmark)
    return df.select("doc_id", result.alias("finding")).select("doc_id", "finding.*")


def drop_contaminated(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Drop rows that contain any benchmark n-gram. Other rows, including null and empty texts, are kept unchanged."""
    df, result = _scan(docs, benchmark)
    return df.where(result["n_hit"] == 0).drop(*df.columns[len(docs.columns) :])


class NgramMatcher:
    """Matches texts against the n-grams of benchmark items. The automaton is built lazily on first use."""

    def __init__(
        self, items: Sequence[tuple[str | None, bytes]], ngram_size: int
    ) -> None:
        self._items, self._window = items, ngram_size

    def scan(self, text: bytes, prior_results: Sequence[dict] = ()) -> dict:
        """Return the match result for one UTF-8 text, merged with its ``prior_results`` from other automata."""
        words = _normalize_words(text)
        automaton, ngrams = self._automaton
        matches = list(automaton.iter(_build_match_pattern(words))) if ngrams else []
        spans = [span for result in prior_results for span in result["spans"]]
        item_ids = {
            item_id for result in prior_results for item_id in result["item_ids"]
        }
        if matches:
            # A match ends on the space after its last word, and normalization preserves word indices.
            space_offsets = np.cumsum([len(word) + 1 for word in words])
            end_words = (
                np.searchsorted(space_offsets, [position for position, _ in matches])
                + 1
            )
            offsets = [
                word.span()
                for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
            ]
            for end, (_, pattern_id) in zip(end_words.tolist(), matches):
                start = end - ngrams[pattern_id][0]
                spans.append(
                    dict(
                        start=offsets[start][0],
                        end=offsets[end - 1][1],
                        first_word=start,
                        end_word=end,
                    )
                )
            item_ids.update(
                *(
                    ngrams[pattern_id][1]
                    for pattern_id in {pattern_id for _, pattern_id in matches}
                )
            )
        spans = _merged(spans)
        n_hit = sum(span["end_word"] - span["first_word"] for span in spans)
        return {
            "n_words": len(words),
            "n_hit": n_hit,
            "item_ids": sorted(item_ids - {None}),
            "spans": spans,
        }

    @cached_property
    def _automaton(self) -> tuple[ahocorasick.Automaton, list[tuple[int, set]]]:
        """The automaton and a list of (word count, item ids), indexed by pattern id."""
        ids_by_pattern = defaultdict(set)
        for item_id, text in self._items:
            if words := _normalize_words(text):
                for start in range(max(1, len(words) - self._window + 1)):
                    ids_by_pattern[
                        _build_match_pattern(words[start : start + self._window])
                    ].add(item_id)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(ids_by_pattern):
            automaton.add_word(pattern, pattern_id)
        automaton.make_automaton()
        return automaton, [
            (pattern.count(" ") - 1, item_ids)
            for pattern, item_ids in ids_by_pattern.items()
        ]


def _normalize_words(text: bytes) -> list[bytes]:
    return text.translate(_BYTE_NORMALIZATION_TABLE).split()


def _build_match_pattern(words: list[bytes]) -> str:
    """Join words, padding with spaces so matches fall on word boundaries. Each character is one byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _merged(spans: list[dict]) -> list[dict]:
    merged: list[dict] = []
    for span in sorted(spans, key=lambda span: span["first_word"]):
        if not merged or span["first_word"] > merged[-1]["end_word"]:
            merged.append(span)
        elif span["end_word"] > merged[-1]["end_word"]:
            merged[-1].update(end=span["end"], end_word=span["end_word"])
    return merged


def _scan(docs: DataFrame, benchmark: Benchmark) -> tuple[DataFrame, Column]:
    """Return the documents, possibly with temporary columns appended, and the match result column."""
    *other_parts, last_part = _partition_benchmark(benchmark)
    prior_results = array().cast(f"array<struct<{_MATCH_RESULT_SCHEMA}>>")
    if other_parts:
        key_col = unique_column_name(docs, "key")
        hits_col = unique_column_name(docs, "found")
        scans = (
            docs.select(
                row_key().alias(key_col),
                _match_benchmark_partition(part, benchmark, prior_results).alias(
                    hits_col
                ),
            )
            for part in other_parts
        )
        hits = union_all(
            materialize(df.where(col(hits_col)["n_hit"] > 0)) for df in scans
        )
        docs = docs.join(
            hits.groupBy(key_col).agg(collect_set(hits_col).alias(hits_col)),
            row_key() == col(key_col),
            "left",
        )
        prior_results = coalesce(hits_col, prior_results)
    return docs, _match_benchmark_partition(last_part, benchmark, prior_results)


def _partition_benchmark(benchmark: Benchmark) -> list[DataFrame]:
    """Split the benchmark texts into partitions that exceed ``automaton_bytes`` by at most one hash bucket."""
    text = explode(
        array(*(col(name).cast("string").cast("binary") for name in benchmark.columns))
    )
    texts = (
        benchmark.items.select(col("item_id").cast("string"), text.alias("text"))
        .dropna(subset="text")
        .distinct()
    )
    bucket = pmod(xxhash64("item_id", "text"), lit(1 << 16))
    bucket_sizes = texts.groupBy(bucket.alias("bucket")).agg(
        F.sum(length("text") + 16).alias("size")
    )
    byte_offset = F.sum("size").over(Window.orderBy("bucket")) - col("size")
    assignments = bucket_sizes.withColumn(
        "part", floor(byte_offset / benchmark.automaton_bytes)
    )
    bucket_ranges = (
        assignments.groupBy("part").agg(F.min("bucket"), F.max("bucket")).collect()
    )
    return [
        texts.where(bucket.between(first, last)) for _, first, last in bucket_ranges
    ] or [texts]


def _match_benchmark_partition(
    partition: DataFrame, benchmark: Benchmark, prior_results: Column
) -> Column:
    items = [(item_id, bytes(text)) for item_id, text in partition.collect()]
    matcher = share(partition.sparkSession, NgramMatcher(items, benchmark.window))
    schema = StructType.fromDDL(_MATCH_RESULT_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def scan(texts: pa.Array, results: pa.Array) -> pa.Array:
        return pa.array(
            [
                matcher.value.scan(text.as_py(), prior.as_py())
                for text, prior in zip(texts, results)
            ],
            arrow_type,
        )

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into filters on its result and evaluate it twice.
    return scan.asNondeterministic()(text_or_empty().cast("binary"), prior_results)
