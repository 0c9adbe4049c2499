"""Pagination and facet jobs for browsing the collection without a search query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from reelindex.catalogue import CREDIT_RELATION
from reelindex.operators.frames import union_all
from reelindex.operators.ordering import with_position
from reelindex.operators.ranking import top_n_per_group_with_total
from reelindex.plans.inputs import table
from reelindex.search.facets import explode_facet_buckets, member_facets, terms_facet
from reelindex.search.keywords import top_n_by_keyword, match_all
from reelindex.search.scoring import PAGE_SIZE


def match_all_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of a match-all query with the exact total hit count."""
    page = match_all(table(spark, data_dir, "movie_docs"), PAGE_SIZE)
    return page.select("rank", "id", "title", "imdb_rating", "score", "total_hits")


def genre_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 genre names by document count."""
    facet = terms_facet(table(spark, data_dir, "movie_docs"), "genres_names")
    return facet.selectExpr("rank", "bucket AS genre_name", "documents")


def people_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 directors, actors and writers by document count, with the mean rating of their films."""
    facets = member_facets(
        table(spark, data_dir, "movie_docs"), list(CREDIT_RELATION.lists), "imdb_rating"
    )
    return facets.selectExpr(
        "list_name",
        "rank",
        "bucket AS person_id",
        "name",
        "documents",
        "mean AS mean_rating",
    )


def sort_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position and page number when sorted by unanalyzed title."""
    ranked_docs = with_position(
        table(spark, data_dir, "movie_docs").select("id", "title"), ["title", "id"]
    )
    return ranked_docs.selectExpr(
        "position", f"(position - 1) DIV {PAGE_SIZE} + 1 AS page", "id", "title"
    )


def sort_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of documents sorted by unanalyzed genre name, both ascending and descending."""
    documents = table(spark, data_dir, "movie_docs")
    pages = (
        top_n_by_keyword(documents, "genres_names", PAGE_SIZE, descending).withColumn(
            "direction", lit(direction)
        )
        for direction, descending in (("asc", False), ("desc", True))
    )
    return union_all(pages).select("direction", "rank", "id", "title", "sort_value")


def top_rated_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-rated documents for each combination of genre and film type."""
    rated_docs = table(spark, data_dir, "movie_docs").filter(
        col("imdb_rating").isNotNull()
    )
    order_by = [desc("imdb_rating"), "title", "id"]
    pages = top_n_per_group_with_total(
        explode_facet_buckets(rated_docs, "genres_names"),
        ["bucket", "filmwork_type"],
        order_by,
        PAGE_SIZE,
    )
    return pages.selectExpr(
        "bucket AS genre_name",
        "filmwork_type",
        "rank",
        "id",
        "title",
        "imdb_rating",
        "total_hits",
    )
