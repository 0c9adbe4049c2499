"""Tests that many edits to one table do not inflate the size estimates of the other tables."""

from reelindex.catalogue import FILM_MODEL
from reelindex.operators.edits import (
    apply_edits,
    get_latest_edits,
    get_latest_edits_by_table,
)
from reelindex.operators.frames import union_all
from reelindex.operators.links import join_by_member, select_links, select_members
from tests.support import assert_same_rows, spark_settings
from tests.traffic.measuring import (
    FILM_COUNT,
    create_long_texts_df,
    collect_shuffle_metrics,
)


def test_join_with_small_edited_table_does_not_shuffle_links(spark, source):
    edits_df = create_long_texts_df(spark, 0, 1000).selectExpr(
        "bigint(id) AS edit_id",
        "1 AS poll_no",
        "if(id < 2, 'genre', 'person') AS table_name",
        "if(id < 2, concat('Drama ', id), text) AS name",
        "if(id < 2, 'g', id) AS id",
        "TIMESTAMP_NTZ '2024-07-01 00:00:00' AS updated_at",
    )
    latest_edits_by_table = get_latest_edits_by_table(edits_df, FILM_MODEL)
    assert_same_rows(
        union_all(latest_edits_by_table.values()), get_latest_edits(edits_df)
    )

    tables = {**source.read_all(FILM_MODEL.tables)}
    relation = next(
        relation
        for relation in FILM_MODEL.relations
        if relation.member.table == "genre"
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50000"}):
        tables["genre"] = apply_edits(
            tables["genre"], "genre", FILM_MODEL, latest_edits_by_table["genre"]
        )
        joined_df = join_by_member(
            select_links(tables, relation), select_members(tables, relation)
        )
        assert collect_shuffle_metrics(joined_df) == []
        assert [row.name for row in joined_df.collect()] == ["Drama 1"] * FILM_COUNT
