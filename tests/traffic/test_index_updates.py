"""Tests that an index detects new and changed texts without shuffling the texts."""

from reelindex.functions.analysis import LOWERCASE_ANALYZER
from reelindex.schemas import TEXT, record
from reelindex.search.index import IndexStore
from reelindex.storage.keyed_table import KeyedTable
from tests.support import assert_same_rows
from tests.traffic.measuring import TEXT_BYTES, create_long_texts_df


def test_does_not_shuffle_unchanged_texts_after_upsert(spark, tmp_path, shuffles):
    collection = KeyedTable(
        spark, str(tmp_path / "documents"), record(id=TEXT, text=TEXT)
    )
    index = IndexStore(spark, str(tmp_path / "index"), ["text"], LOWERCASE_ANALYZER)
    collection.replace(create_long_texts_df(spark, 0, 500))
    index.follow(collection)
    collection.upsert(
        create_long_texts_df(spark, 1, 501).union(
            create_long_texts_df(spark, 0, 1, edition=1)
        )
    )
    shuffles.clear()
    index.follow(collection)
    assert sum(shuffle.size for shuffle in shuffles) < 500 * TEXT_BYTES / 2
    assert_same_rows(
        index.frequencies.read().select("term"),
        collection.read().selectExpr("text AS term"),
    )
