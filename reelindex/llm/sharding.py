"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

Each row is routed from the root to a leaf. At each level, every child draws an exponential waiting time
from a hash of the row's key and the child's name, divided by the child's weight, and the child with the
smallest draw is selected (as in CRUSH; Weil, Brandt, Miller and Maltzahn 2006). A child's draw is independent
of its siblings, so when weights change, rows move only into or out of a subtree whose weight changed.

Adding a shard would still move rows between the existing shards of a region that gains weight. To avoid
this, the tree also gives weight to *vacant* leaves. When a row reaches one, its region's waiting time is
increased by a new draw, and the row is retried from the region that now has the smallest. Filling a vacant
leaf changes no weights or draws: the new shard takes its share from all others, and no other rows move.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64

from reelindex.llm.ragged import splitmix64
from reelindex.llm.workers import ship_package
from reelindex.operators.ordering import with_position
from reelindex.storage.scratch import materialize


@dataclass(frozen=True)
class ShardLeaf:
    """A leaf of the shard tree. It is vacant if ``shard`` is None."""

    region: str
    rack: str
    name: str
    shard: int | None
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, str]:
        """The node names from the root down to this leaf."""
        return self.region, self.rack, self.name


class ShardTree:
    """A tree of weighted leaves. Each shard receives rows in proportion to its weight."""

    def __init__(self, leaves: Iterable[ShardLeaf]) -> None:
        self.places = sorted(leaves, key=lambda leaf: leaf.path)
        if len({leaf.path for leaf in self.places}) < len(self.places):
            raise ValueError("two places have the same path")
        if not all(leaf.weight > 0 for leaf in self.places) or all(
            leaf.shard is None for leaf in self.places
        ):
            raise ValueError("a tree needs positive weights and at least one shard")
        self._root = _Node((), self.places)

    @classmethod
    def even(
        cls, num_shards: int, racks_per_region: int = 4, shards_per_rack: int = 4
    ) -> ShardTree:
        """Build a tree of equally weighted shards numbered from 0. Adding a shard moves rows only to that shard."""
        shards_per_region = racks_per_region * shards_per_rack
        return cls(
            ShardLeaf(
                f"region-{n // shards_per_region}",
                f"rack-{n // shards_per_rack}",
                f"place-{n}",
                n if n < num_shards else None,
            )
            for n in range(
                math.ceil(num_shards / shards_per_region) * shards_per_region
            )
        )

    def locate(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard for each unsigned 64-bit key."""
        regions = self._root.children
        wait_times = np.stack([region.draw(keys) for region in regions])
        attempts = np.zeros(wait_times.shape, np.uint64)
        shards = np.full(len(keys), _VACANT, np.int32)
        while len(unassigned := np.flatnonzero(shards == _VACANT)):
            selected_region = wait_times[:, unassigned].argmin(axis=0)
            for i, region in enumerate(regions):
                rows = unassigned[selected_region == i]
                shards[rows] = region.descend(
                    keys[rows] ^ splitmix64(attempts[i, rows])
                )
                attempts[i, rows] += 1
                wait_times[i, rows] += region.draw(
                    keys[rows] ^ splitmix64(attempts[i, rows])
                )
        return shards


_VACANT = -1


class _Node:
    def __init__(self, path: tuple[str, ...], leaves: list[ShardLeaf]) -> None:
        self.seed = np.uint64(xxhash.xxh3_64_intdigest("\0".join(path).encode()))
        self.weight = math.fsum(leaf.weight for leaf in leaves)
        self.shard = _VACANT if leaves[0].shard is None else leaves[0].shard
        child_groups = (
            ()
            if path == leaves[0].path
            else groupby(leaves, lambda leaf: leaf.path[: len(path) + 1])
        )
        self.children = [
            _Node(child_path, list(group)) for child_path, group in child_groups
        ]

    def draw(self, keys: np.ndarray) -> np.ndarray:
        uniform = ((splitmix64(splitmix64(keys) ^ self.seed) >> 12) + 0.5) / 2.0**52
        return -np.log(uniform) / self.weight

    def descend(self, keys: np.ndarray) -> np.ndarray:
        shards = np.full(len(keys), self.shard, np.int32)
        if self.children and len(keys):
            selected_child = np.argmin(
                [child.draw(keys) for child in self.children], axis=0
            )
            for i, child in enumerate(self.children):
                shards[selected_child == i] = child.descend(keys[selected_child == i])
        return shards


def assign_shards(
    df: DataFrame, tree: ShardTree, key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add or replace the column ``name`` with each row's shard, without a shuffle.

    The shard depends only on the tree and the key cast to a string. Rows with equal keys share a shard, as
    do all rows with a null key, so ``key="text"`` co-locates duplicate texts. Empty input returns no rows.
    """
    ship_package(df.sparkSession)

    @arrow_udf("int")
    def locate(hashes: pa.Array) -> pa.Array:
        return pa.array(tree.locate(hashes.to_numpy().view(np.uint64)))

    return df.withColumn(name, locate(_key_hash(key)))


def assign_slots(sharded_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Number the rows of each ``shard`` consecutively from 0, ordered by the hash of the key.

    No task has to hold an entire shard. Rows with equal keys get adjacent slots, and an existing
    ``slot`` column is replaced.
    """
    df = sharded_df.drop("slot")
    keyed_df = materialize(
        df.select("shard", _key_hash(key).alias("draw"), struct("*").alias("row"))
    )
    return with_position(keyed_df, ["draw"], ["shard"]).select(
        "row.*", (col("position") - 1).alias("slot")
    )


def write_shards(
    df: DataFrame, output_dir: str, tree: ShardTree, key: str = "doc_id"
) -> None:
    """Write Parquet to a new directory, partitioned as ``shard=N``. Large shards are split across tasks."""
    sort_keys = [col("shard"), _key_hash(key)]
    sorted_df = (
        assign_shards(df, tree, key)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _key_hash(key: str) -> Column:
    return xxhash64(col(key).cast("string"))
