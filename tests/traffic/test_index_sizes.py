"""Tests that the storage size of an index segment is independent of the collection size."""

from reelindex.functions.analysis import LOWERCASE_ANALYZER
from reelindex.operators.frames import get_input_bytes
from reelindex.search.index import IndexStore
from reelindex.search.postings import build_postings
from tests.support import assert_same_rows, create_df


def test_id_storage_overhead_does_not_grow_with_index_size(
    spark, tmp_path, monkeypatch
):
    title_expr = "array_join(transform(sequence(1, 60), n -> concat('w', pmod(hash(id, n), 500))), ' ')"
    documents_df = spark.range(1000).selectExpr(
        "sha2(string(id), 256) AS id", f"{title_expr} AS title"
    )
    stored_postings = {}
    for size_in_buckets in (3, 15):
        monkeypatch.setattr(
            "reelindex.storage.keyed_table.BUCKET_BYTES",
            2 * get_input_bytes(documents_df) // size_in_buckets,
        )
        index = IndexStore(
            spark, str(tmp_path / str(size_in_buckets)), ["title"], LOWERCASE_ANALYZER
        )
        index.build(documents_df)
        stored_postings[size_in_buckets] = index.postings.read()

    assert len(stored_postings[15].inputFiles()) == len(stored_postings[3].inputFiles())
    assert get_input_bytes(stored_postings[15]) < 1.05 * get_input_bytes(
        stored_postings[3]
    )
    term_postings_df = (
        index.open().narrowed_to(create_df(spark, "term string", [("w7",)])).postings
    )
    assert_same_rows(
        term_postings_df,
        build_postings(documents_df, ["title"], LOWERCASE_ANALYZER).filter(
            "term = 'w7'"
        ),
    )
