"""Tests for lookups with too many ids to broadcast, as when a facet looks up replaced documents."""

from reelindex.schemas import NAMES, TEXT, record
from reelindex.storage.keyed_table import KeyedTable
from tests.support import create_df
from tests.traffic.measuring import key, collect_shuffle_metrics


def test_lookup_returns_each_row_once_and_shuffles_fewer_bytes_than_uuid_strings(
    spark, tmp_path
):
    ids = [key("f0").upper(), "", *(key(f"f{n}") for n in range(3000))]
    table = KeyedTable(spark, str(tmp_path), record(id=TEXT, tags=NAMES))
    table.replace(
        create_df(spark, table.schema, [(film_id, ["Drama"]) for film_id in ids])
    )
    lookup_ids = ids[:2000]
    result_df = table.lookup(
        create_df(
            spark, "id string", zip([*lookup_ids, *lookup_ids[:10], "unknown", None])
        )
    )
    assert sorted(result_df.collect()) == [
        (film_id, ["Drama"]) for film_id in sorted(lookup_ids)
    ]
    id_shuffles = [
        shuffle
        for shuffle in collect_shuffle_metrics(result_df)
        if "id" in shuffle.columns
    ]
    assert id_shuffles and all(
        shuffle.size < 30 * shuffle.rows for shuffle in id_shuffles
    )
