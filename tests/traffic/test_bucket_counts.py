"""Tests for index bucket counts. Each bucket stores its document ids again, so the count must stay minimal."""

from reelindex.functions.analysis import LOWERCASE_ANALYZER
from reelindex.operators.frames import get_input_bytes
from reelindex.search.index import IndexStore
from reelindex.search.postings import build_postings
from tests.support import assert_same_rows


def test_input_bytes_counts_table_read_twice_only_once(source):
    films_df, films_reread_df, persons_df = (
        source.read(table, ["id"]) for table in ("film_work", "film_work", "person")
    )
    assert get_input_bytes(
        films_df.union(films_reread_df).union(persons_df)
    ) == get_input_bytes(films_df) + get_input_bytes(persons_df)


def test_index_bucket_count_is_derived_from_input_size(
    spark, source, tmp_path, monkeypatch
):
    films_df = source.read("film_work")
    monkeypatch.setattr(
        "reelindex.storage.keyed_table.BUCKET_BYTES", get_input_bytes(films_df) // 3
    )
    index = IndexStore(spark, str(tmp_path), ["title"], LOWERCASE_ANALYZER)
    index.build(films_df)
    assert index.postings.writes.live()[0].buckets == 4
    assert_same_rows(
        index.open().postings, build_postings(films_df, ["title"], LOWERCASE_ANALYZER)
    )
