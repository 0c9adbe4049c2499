"""Test that rows are distributed in proportion to shard weights and that rebalancing moves only necessary rows."""

from dataclasses import replace

import numpy as np
import pytest

from reelindex.llm.sharding import (
    ShardLeaf,
    ShardTree,
    assign_shards,
    assign_slots,
    write_shards,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)
from tests.support import group_by_key

KEYS = np.arange(60_000, dtype=np.uint64)
PLACES = [
    ShardLeaf(f"region {n // 6}", f"rack {n // 3}", f"disk {n}", n, weight=1 + n % 4)
    for n in range(18)
]


def assert_proportional_to_weights(shards, weights):
    expected = len(shards) * np.array(weights) / sum(weights)
    assert (np.abs(np.bincount(shards) - expected) <= 4.5 * np.sqrt(expected)).all()


@pytest.mark.parametrize("shards", [1, 3, 4, 15, 16, 17, 40, 41, 48])
def test_adding_shard_rebalances_by_moving_rows_only_to_new_shard(shards):
    before = ShardTree.even(shards).locate(KEYS)
    after = ShardTree.even(shards + 1).locate(KEYS)
    assert set(after[before != after]) == {shards}
    assert_proportional_to_weights(before, [1] * shards)
    assert_proportional_to_weights(after, [1] * (shards + 1))


def test_assignment_is_proportional_to_weights_and_order_independent():
    shards = ShardTree(PLACES).locate(KEYS)
    assert_proportional_to_weights(shards, [leaf.weight for leaf in PLACES])
    assert (ShardTree(reversed(PLACES)).locate(KEYS[::-1]) == shards[::-1]).all()


def test_increasing_weight_moves_rows_only_into_reweighted_subtrees():
    reweighted_leaves = [replace(PLACES[0], weight=9), *PLACES[1:]]
    before = ShardTree(PLACES).locate(KEYS)
    after = ShardTree(reweighted_leaves).locate(KEYS)
    region_changed = before // 6 != after // 6
    rack_changed = before // 3 != after // 3
    assert set(after[region_changed] // 6) == {0}
    assert set(after[rack_changed & ~region_changed] // 3) == {0}
    assert set(after[(before != after) & ~rack_changed]) == {0}
    assert_proportional_to_weights(after, [leaf.weight for leaf in reweighted_leaves])


@pytest.mark.parametrize(
    "places",
    [
        [],
        PLACES[:1] * 2,
        [replace(PLACES[0], weight=0)],
        [replace(PLACES[0], shard=None)],
    ],
)
def test_shard_tree_rejects_empty_duplicate_or_invalid_leaves(places):
    with pytest.raises(ValueError):
        ShardTree(places)


def test_slots_are_contiguous_and_shard_depends_only_on_doc_id(spark, tmp_path):
    rows = make_edge_case_rows() + [(7, "a hot key")] * 30
    tree = ShardTree.even(5)
    docs_df = documents(spark, rows)
    assigned = assign_slots(assign_shards(docs_df, tree))
    assert sorted(assigned.columns) == sorted(docs_df.columns)
    assigned = collect_sorted_tuples(assigned, "doc_id", "text", "shard", "slot")
    assert sort_rows(row[:2] for row in assigned) == sort_rows(rows)
    assert all(
        sorted(slots) == list(range(len(slots)))
        for slots in group_by_key(row[2:] for row in assigned).values()
    )
    assert len({(doc_id, shard) for doc_id, _, shard, _ in assigned}) == len(
        {doc_id for doc_id, _ in rows}
    )

    write_shards(docs_df.repartition(3), str(tmp_path / "shards"), tree)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(written_df, "doc_id", "text", "shard") == sort_rows(
        row[:3] for row in assigned
    )


def test_shard_assignment_handles_empty_input(spark):
    assert (
        collect_sorted_tuples(
            assign_slots(assign_shards(documents(spark, []), ShardTree.even(5)))
        )
        == []
    )
