"""Build member profile documents: one per person and one per genre.

A member can be linked to a large share of all films. Its statistics therefore use partial aggregation,
and its film list is limited to the top N before being collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    desc_nulls_last,
    flatten,
    lit,
    sort_array,
    struct,
)

from reelindex.catalogue import CREDIT_RELATION, FILM_MODEL, GENRE_RELATION
from reelindex.model import Tables
from reelindex.operators.links import (
    has_listed_role,
    join_by_root,
    select_links,
    select_members,
    select_roots,
)
from reelindex.operators.ranking import collect_in_rank_order, top_n_per_group


def build_person_profiles(tables: Tables, top_n: int = 10) -> DataFrame:
    """Return every person with their ``film_count``, listed ``roles`` and highest-rated ``top_films``."""
    links = select_links(tables, CREDIT_RELATION).filter(
        has_listed_role(CREDIT_RELATION)
    )
    credits = links.groupBy("member_id", "id").agg(
        sort_array(collect_set("role")).alias("roles")
    )
    films = join_by_root(credits, _select_films(tables), table=links)
    stats = films.groupBy("member_id").agg(
        count("*").alias("film_count"),
        sort_array(array_distinct(flatten(collect_set("roles")))).alias("roles"),
    )
    profiles = stats.join(
        _collect_top_films(films, struct("id", "title", "roles"), top_n), "member_id"
    )
    return (
        select_members(tables, CREDIT_RELATION)
        .join(profiles, "member_id", "left")
        .select(
            col("member_id").alias("id"),
            col("name").alias("full_name"),
            coalesce("film_count", lit(0)).alias("film_count"),
            coalesce("roles", array()).alias("roles"),
            coalesce("top_films", array()).alias("top_films"),
        )
    )


def build_genre_profiles(tables: Tables, top_n: int = 10) -> DataFrame:
    """Return every genre with its ``film_count``, ``mean_rating`` and highest-rated ``top_films``."""
    links = select_links(tables, GENRE_RELATION)
    films = join_by_root(
        links.select("member_id", "id").distinct(), _select_films(tables), table=links
    )
    stats = films.groupBy("member_id").agg(
        count("*").alias("film_count"), avg("imdb_rating").alias("mean_rating")
    )
    film_struct = struct("id", "title", col("imdb_rating").alias("rating"))
    profiles = stats.join(_collect_top_films(films, film_struct, top_n), "member_id")
    return (
        select_members(tables, GENRE_RELATION)
        .join(profiles, "member_id", "left")
        .select(
            col("member_id").alias("id"),
            "name",
            coalesce("film_count", lit(0)).alias("film_count"),
            "mean_rating",
            coalesce("top_films", array()).alias("top_films"),
        )
    )


def _select_films(tables: Tables) -> DataFrame:
    return select_roots(tables, FILM_MODEL).select("id", "title", "imdb_rating")


def _collect_top_films(films: DataFrame, film_struct: Column, top_n: int) -> DataFrame:
    top_films = top_n_per_group(
        films, ["member_id"], [desc_nulls_last("imdb_rating"), "id"], top_n
    )
    return top_films.groupBy("member_id").agg(
        collect_in_rank_order(film_struct).alias("top_films")
    )
