"""Tests for shuffles that consist mostly of keys: affected document ids and stored document versions."""

from reelindex.catalogue import FILM_MODEL, GENRE_FEED
from reelindex.operators.changes import flag_changed_root_ids
from reelindex.schemas import TEXT, record
from reelindex.storage.keyed_table import VERSION_COLUMN, KeyedTable
from tests.support import create_df
from tests.traffic.measuring import (
    FILM_COUNT,
    key,
    count_shuffled_rows_with_column,
    collect_shuffle_metrics,
)


def test_affected_ids_shuffle_fewer_bytes_than_uuid_strings(spark, source, expected):
    changes_df = create_df(spark, "feed string, id string", [(GENRE_FEED, "g")])
    affected_df = flag_changed_root_ids(
        source.read_all(FILM_MODEL.tables), FILM_MODEL, changes_df
    )
    assert sorted(affected_df.collect()) == [
        (film_id, False, True, False) for film_id in sorted(expected)
    ]
    id_shuffle = collect_shuffle_metrics(affected_df)[0]
    assert id_shuffle.rows == FILM_COUNT and id_shuffle.size < 30 * FILM_COUNT


def test_shuffles_keys_of_replaced_rows_once(spark, tmp_path):
    ids = [*(key(f"f{n}") for n in range(500)), key("f0").upper(), "", "Ёж"]
    table = KeyedTable(spark, str(tmp_path), record(id=TEXT, title=TEXT))
    for title in ("first", "second", "third"):
        table.upsert(
            create_df(spark, table.schema, [(film_id, title) for film_id in ids])
        )
    assert sorted(table.read().collect()) == [
        (film_id, "third") for film_id in sorted(ids)
    ]
    assert (
        count_shuffled_rows_with_column(
            VERSION_COLUMN, collect_shuffle_metrics(table.read())
        )
        < 20
    )
