"""Test that sequence packing preserves all tokens, respects capacity and converges to a local optimum."""

import random
import zlib
from itertools import accumulate, combinations, pairwise, permutations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelindex.llm.bin_search import best_fit_decreasing, improve_by_swaps
from reelindex.llm.encoding import get_vocabulary_path
from reelindex.llm.packing import pack_documents, pack_chunks, plan_packing
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)
from tests.support import collect_as_dicts, create_df, group_by_key

VOCABULARY = "word_bpe_49k.json"
CAPACITY = 256
# Boundary cases: including the EOS token, document 500 fills one chunk exactly and 501 overflows by one token.
ROWS = [*make_edge_case_rows(), (500, "a " * (CAPACITY - 1)), (501, "a " * CAPACITY)]


def reference_chunks():
    tokenizer = Tokenizer.from_file(get_vocabulary_path(VOCABULARY))
    for doc_id, text in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), CAPACITY):
            yield doc_id, start, ids[start : start + CAPACITY]


def iter_sequence_lengths(plan_df, capacity):
    sequences = group_by_key(
        (row["sequence_id"], (row["offset"], row["length"]))
        for row in collect_as_dicts(plan_df)
    )
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
        yield sum(lengths)


@settings(deadline=None, database=None, derandomize=True)
@given(lengths=st.lists(st.integers(1, 40), max_size=25))
def test_local_search_converges_to_valid_local_optimum(lengths):
    def total_length(items):
        return sum(lengths[item] for item in items)

    for initial_bins in (
        best_fit_decreasing(lengths, 40),
        [[item] for item in range(len(lengths))],
    ):
        bins = improve_by_swaps(initial_bins, lengths, 40)
        assert sorted(item for items in bins for item in items) == list(
            range(len(lengths))
        )
        assert all(0 < total_length(items) <= 40 for items in bins) and len(
            bins
        ) <= len(initial_bins)
        for target, source in permutations(
            [items for items in bins if total_length(items) < 40], 2
        ):
            for n_out, n_in in ((0, 1), (1, 1), (1, 2), (2, 1)):
                gains = {
                    total_length(b) - total_length(a)
                    for a in combinations(target, n_out)
                    for b in combinations(source, n_in)
                }
                assert not any(
                    gain > 0
                    and total_length(source) < total_length(target) + gain <= 40
                    for gain in gains
                )


def test_swaps_reduce_bin_count_below_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    assert len(best_fit_decreasing(lengths, 10)) == 3
    assert len(improve_by_swaps(best_fit_decreasing(lengths, 10), lengths, 10)) == 2
    lengths = random.Random(1).choices(range(400, 1000), k=1500)
    initial_bins = best_fit_decreasing(lengths, 2048)
    assert len(improve_by_swaps(initial_bins, lengths, 2048)) < 0.98 * len(initial_bins)


def test_plan_packs_every_chunk_with_near_minimal_sequence_count(spark):
    plan_df = plan_packing(
        documents(spark, ROWS), get_vocabulary_path(VOCABULARY), CAPACITY
    )
    assert collect_sorted_tuples(
        plan_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(
        (doc_id, start // CAPACITY, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in reference_chunks()
    )
    sequence_lengths = list(iter_sequence_lengths(plan_df, CAPACITY))
    assert len(sequence_lengths) <= sum(sequence_lengths) / CAPACITY + 4


def test_packed_sequences_unpack_to_original_chunks(spark):
    sequences = collect_as_dicts(
        pack_documents(
            documents(spark, ROWS), get_vocabulary_path(VOCABULARY), CAPACITY
        )
    )
    chunks = (
        (doc_id, row["ids"][start:end])
        for row in sequences
        for doc_id, (start, end) in zip(
            row["doc_ids"], pairwise([*row["offsets"], None])
        )
    )
    assert sort_rows(chunks) == sort_rows(
        (doc_id, ids) for doc_id, _, ids in reference_chunks()
    )


def test_duplicate_chunks_spread_across_tasks_without_sequence_id_collisions(spark):
    chunks_df = create_df(
        spark, "doc_id long, length long, offset string", [(1, 5, "replaced")] * 400
    )
    sequence_lengths = list(
        iter_sequence_lengths(
            pack_chunks(chunks_df, capacity=10, pieces_per_task=50), 10
        )
    )
    assert sum(sequence_lengths) == 2000 and len(sequence_lengths) <= 204


def test_pack_documents_handles_empty_input(spark):
    assert (
        collect_sorted_tuples(
            pack_documents(documents(spark, []), get_vocabulary_path(VOCABULARY))
        )
        == []
    )
