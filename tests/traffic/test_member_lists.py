"""Tests for aggregating the members of all roles during denormalization."""

from reelindex.catalogue import FILM_MODEL
from reelindex.operators.denormalize import denormalize
from tests.small_catalogue import EditableSource
from tests.support import index_by_key, get_physical_plan


def test_aggregates_all_roles_in_one_collect_set_and_splits_them_by_role(spark):
    source = EditableSource(spark)
    source.edit("person", "p2", full_name=None)
    documents_df = denormalize(source.read_all(FILM_MODEL.tables), FILM_MODEL)
    assert get_physical_plan(documents_df).count("partial_collect_set") == len(
        FILM_MODEL.relations
    )

    documents_by_id = index_by_key(documents_df)
    nora = {"id": "p1", "name": "Nora Field"}
    unnamed_person = {"id": "p2", "name": None}
    assert [
        documents_by_id["f1"][field] for field in ("directors", "actors", "writers")
    ] == [[nora], [nora], [unnamed_person]]
    assert [
        documents_by_id["f4"][field]
        for field in ("directors", "actors_names", "writers")
    ] == [[], [None, "Ivan Stone"], []]
