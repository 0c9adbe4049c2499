"""Check that approximate aggregations stay within their error bounds relative to the exact results."""

from bisect import bisect_left, bisect_right

from reelindex.plans import changes, index
from reelindex.plans.changes_sql import EXACT_REBUILD_VOLUME, SORTED_DELAYS
from tests.plain_search import plain_index, get_field_values
from tests.support import index_by_key, collect_as_dicts, group_by_key


def assert_close(estimate, exact):
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_rebuild_volume(spark, catalogue):
    estimates = index_by_key(
        changes.approx_rebuild_volume(spark, catalogue.folder), "day"
    )
    exact = index_by_key(catalogue.query(EXACT_REBUILD_VOLUME), "day")
    assert estimates.keys() == exact.keys()
    for day, row in estimates.items():
        assert row["records"] == exact[day]["records"]
        assert_close(row["approx_films"], exact[day]["films"])


def test_delay_quantiles(spark, catalogue):
    estimates = index_by_key(
        changes.approx_delay_quantiles(spark, catalogue.folder), "feed"
    )
    exact = index_by_key(catalogue.query(SORTED_DELAYS), "feed")
    assert estimates.keys() == exact.keys()
    for feed, row in estimates.items():
        delays = exact[feed]["delays"]
        assert (row["records"], row["max_micros"]) == (len(delays), delays[-1])
        rank_tolerance = 0.002 * len(delays) + 1
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_micros"]
            assert estimate in delays
            min_rank = bisect_left(delays, estimate) + 1
            max_rank = bisect_right(delays, estimate)
            assert (
                min_rank - rank_tolerance
                <= percentile / 100 * len(delays)
                <= max_rank + rank_tolerance
            )


def test_frequent_terms(spark, catalogue):
    rows_by_field = group_by_key(
        (row["field"], row)
        for row in collect_as_dicts(
            index.approx_frequent_terms(spark, catalogue.folder)
        )
    )
    for field in ("title", "description", "actors_names"):
        exact, estimates = plain_index(catalogue).occurrences(field), index_by_key(
            rows_by_field.pop(field, []), "term"
        )
        total = exact.total()
        assert {
            term for term, count in exact.items() if count >= 0.002 * total
        } <= estimates.keys()
        for term, row in estimates.items():
            assert row["field_terms"] == total
            assert (
                exact[term] >= 0.001 * total >= abs(row["approx_count"] - exact[term])
            )
    assert not rows_by_field


def test_genre_cardinalities(spark, catalogue):
    reference = plain_index(catalogue)
    docs_by_genre = group_by_key(
        (name, row)
        for row in reference.documents.values()
        for name in set(row["genres_names"]) - {None}
    )
    estimates = index_by_key(
        index.approx_genre_cardinalities(spark, catalogue.folder), "genre_name"
    )
    assert estimates.keys() == docs_by_genre.keys()
    for name, documents in docs_by_genre.items():
        actors = {
            actor for row in documents for actor in get_field_values(row, "actors.id")
        } - {None}
        terms = {
            term
            for row in documents
            for term in reference.units["description"].get((row["id"], -1), ())
        }
        assert estimates[name]["documents"] == len(documents)
        assert_close(estimates[name]["approx_actors"], len(actors))
        assert_close(estimates[name]["approx_terms"], len(terms))
