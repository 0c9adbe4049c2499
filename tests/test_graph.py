"""Tests for the graph operators on worst-case inputs: long chains, hub nodes and large overlapping casts."""

import random

import pytest

from reelindex.graph.components import find_root_components
from reelindex.graph.distances import compute_member_distances
from reelindex.graph.overlap import top_k_by_overlap
from reelindex.graph.pagerank import pagerank
from reelindex.storage import scratch
from tests.support import assert_same_rows, create_df

LINKS_SCHEMA = "id long, member_id long"


def build_chain_links(length):
    return [
        (root_id, root_id + offset) for root_id in range(length) for offset in (0, 1)
    ]


def test_long_chain_forms_single_component(spark):
    links_df = create_df(
        spark, LINKS_SCHEMA, build_chain_links(300) + [(300, 900), (301, 900)]
    )
    components_df = (
        find_root_components(spark.range(303), links_df).drop("id").distinct()
    )
    assert sorted(components_df.collect()) == [(0, 300, 301), (300, 2, 1), (302, 1, 0)]


def test_distances_along_chain_use_nearest_origin(spark):
    origins_df = create_df(spark, "member_id long", [(0,), (8,), (99,)])
    distances_df = compute_member_distances(
        create_df(spark, LINKS_SCHEMA, build_chain_links(8)), origins_df
    )
    actual = {
        row.member_id: (row.distance, row.origin_id) for row in distances_df.collect()
    }
    assert actual == {
        99: (0, 99),
        **{
            member: (member, 0) if member <= 4 else (8 - member, 8)
            for member in range(9)
        },
    }


def test_sharding_hub_node_does_not_change_pagerank(spark):
    links_df = create_df(
        spark,
        LINKS_SCHEMA,
        build_chain_links(20) + [(root_id, 99) for root_id in range(20)],
    )
    sharded_df = pagerank(links_df, iterations=3, edges_per_shard=2)
    assert_same_rows(sharded_df, pagerank(links_df, iterations=3))
    assert sum(row.score for row in sharded_df.collect()) == pytest.approx(42)


@pytest.fixture
def sizes(monkeypatch):
    """Record the row count of every materialized intermediate result."""
    row_counts = []
    write_and_read = scratch._write_and_read

    def write_and_record_count(*args):
        materialized_df = write_and_read(*args)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(scratch, "_write_and_read", write_and_record_count)
    return row_counts


def compute_expected_overlaps(casts, min_shared=2):
    for film_id, cast in enumerate(casts):
        candidates = sorted(
            (-len(cast & other_cast), other_id)
            for other_id, other_cast in enumerate(casts)
            if other_id != film_id
        )
        top_matches = [
            (other_id, -neg_shared)
            for neg_shared, other_id in candidates[:5]
            if -neg_shared >= min_shared
        ]
        for rank, (related_id, shared) in enumerate(top_matches, start=1):
            yield dict(id=film_id, related_id=related_id, shared=shared, rank=rank)


def create_links_df(spark, casts):
    return create_df(
        spark,
        LINKS_SCHEMA,
        [(film_id, member) for film_id, cast in enumerate(casts) for member in cast],
    )


def test_overlap_avoids_quadratic_blowup_for_random_casts_from_small_pool(spark, sizes):
    peak_row_counts = []
    for num_films in (1000, 2000):
        casts = [
            set(random.Random(film_id).sample(range(60), 10))
            for film_id in range(num_films)
        ]
        assert_same_rows(
            top_k_by_overlap(create_links_df(spark, casts)),
            compute_expected_overlaps(casts),
        )
        peak_row_counts.append(max(sizes))
    assert peak_row_counts[1] <= 2.5 * peak_row_counts[0]


def test_overlap_avoids_quadratic_blowup_for_casts_with_large_common_subset(
    spark, sizes
):
    cast_expr = "concat(sequence(1L, 12L), array(100 + id % 50, 200 + id DIV 50))"
    links_df = spark.range(2500).selectExpr("id", f"explode({cast_expr}) AS member_id")
    related_df = top_k_by_overlap(links_df, rare_up_to=2)
    assert related_df.groupBy("shared").count().collect() == [(13, 2500 * 5)]
    assert max(sizes) < 2500 * 2500 / 20


@pytest.mark.parametrize(
    ("rare_up_to", "crowd", "min_shared"), [(1, 2, 2), (4, 3, 2), (6, 8, 3), (3, 2, 1)]
)
def test_overlaps_are_exact_regardless_of_candidate_strategy(
    spark, rare_up_to, crowd, min_shared
):
    rng = random.Random(rare_up_to)
    zipf_weights = [1 / rank for rank in range(1, 151)]
    casts = [
        set(rng.choices(range(150), zipf_weights, k=rng.randrange(9)))
        for _ in range(120)
    ]
    casts += [set(range(200, 212)) | {rng.randrange(150)} for _ in range(30)]
    casts += [set(rng.sample(range(300, 312), 9)) for _ in range(30)] + [
        set(range(150))
    ]
    rng.shuffle(casts)

    related_df = top_k_by_overlap(
        create_links_df(spark, casts), 5, min_shared, rare_up_to, crowd
    )
    assert_same_rows(related_df, compute_expected_overlaps(casts, min_shared))
