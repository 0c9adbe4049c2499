"""Tests that incremental facet updates subtract the counts of replaced documents."""

from reelindex.schemas import NAMES, TEXT, record
from reelindex.search.facets import create_facet_totals
from reelindex.storage.keyed_table import KeyedTable
from tests.traffic.measuring import count_shuffled_rows_with_column


def test_shuffles_only_replaced_documents(spark, tmp_path, shuffles):
    documents = KeyedTable(
        spark, str(tmp_path / "documents"), record(id=TEXT, tags=NAMES)
    )
    facet = create_facet_totals(spark, str(tmp_path / "facet"), "tags")
    documents.replace(spark.range(2000).selectExpr("id", "array('first') AS tags"))
    documents.upsert(spark.range(1000).selectExpr("id", "array('second') AS tags"))
    facet.follow(documents)
    documents.upsert(spark.range(900, 1100).selectExpr("id", "array('third') AS tags"))
    shuffles.clear()
    facet.follow(documents)
    assert dict(facet.read().collect()) == {"first": 900, "second": 900, "third": 200}
    assert count_shuffled_rows_with_column("tags", shuffles) < 220
