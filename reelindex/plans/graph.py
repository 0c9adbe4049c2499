"""Graph analytics jobs on the bipartite graph of film and person credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, concat, explode

from reelindex.catalogue import CREDIT_RELATION, FILM_MODEL
from reelindex.graph.components import find_root_components
from reelindex.graph.distances import compute_member_distances
from reelindex.graph.overlap import top_k_by_overlap
from reelindex.graph.pagerank import pagerank
from reelindex.operators.links import select_members, select_roots, get_valid_links
from reelindex.plans.inputs import load_film_tables, table

# Name of the single placeholder person record shared by all uncredited contributors.
PLACEHOLDER_PERSON = "Uncredited Contributor"


def credit_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of films linked by shared people. A person update never affects two components."""
    tables = load_film_tables(spark, data_dir)
    components = find_root_components(
        select_roots(tables, FILM_MODEL),
        get_valid_links(tables, FILM_MODEL, CREDIT_RELATION),
    )
    return components.withColumnsRenamed({"roots": "films", "members": "persons"})


def credit_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for every credited film and person, for use as a ranking prior."""
    scores = pagerank(
        get_valid_links(load_film_tables(spark, data_dir), FILM_MODEL, CREDIT_RELATION)
    )
    return scores.selectExpr(
        "if(is_root, 'film', 'person') AS kind", "id", "degree", "score"
    )


def collaboration_distance(
    spark: SparkSession, data_dir: str, name: str = "Velra Camp"
) -> DataFrame:
    """Compute each person's shortest collaboration distance to anyone named ``name``, excluding the placeholder person."""
    tables = dict(load_film_tables(spark, data_dir))
    tables["person"] = tables["person"].filter(
        ~col("full_name").eqNullSafe(PLACEHOLDER_PERSON)
    )
    origins = select_members(tables, CREDIT_RELATION).filter(col("name") == name)
    distances = compute_member_distances(
        get_valid_links(tables, FILM_MODEL, CREDIT_RELATION), origins
    )
    return distances.selectExpr("member_id AS id", "distance", "origin_id")


def related_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 related films per stored document, ranked by number of shared people (minimum 2)."""
    person_ids = array_distinct(
        concat(*(f"{list_name}.id" for list_name in CREDIT_RELATION.lists))
    )
    links = (
        table(spark, data_dir, "movie_docs")
        .select("id", explode(person_ids).alias("member_id"))
        .dropna()
    )
    return top_k_by_overlap(links).selectExpr(
        "id", "rank", "related_id", "shared AS shared_people"
    )
