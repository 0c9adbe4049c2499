"""Jobs that build, refresh and profile the collection's search index."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    explode,
)

from reelindex.catalogue import FILM_SEARCH_MAPPING
from reelindex.concurrency import run_concurrently
from reelindex.functions.relevance import inverse_document_frequency
from reelindex.operators import sketches
from reelindex.operators.frames import repartition_if_small
from reelindex.operators.skew import join_with_totals
from reelindex.plans.inputs import (
    load_catalogue_analyzer,
    create_empty_index,
    create_seeded_sync_service,
    table,
)
from reelindex.search.facets import count_by_bucket, explode_facet_buckets
from reelindex.search.postings import build_postings, explode_tokens
from reelindex.storage.scratch import materialize

_POSTING_COLUMNS = ("field", "term", "id", "elem", "tf", "dl")


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze all eleven text fields, store their postings and statistics, and return the stored postings."""
    store = create_empty_index(spark, data_dir)
    store.build(table(spark, data_dir, "movie_docs"))
    return store.open().postings.select(*_POSTING_COLUMNS)


def refresh_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index, incrementally index one sync cycle's writes, and return postings with document frequency."""
    service = create_seeded_sync_service(spark, data_dir)
    store = create_empty_index(spark, data_dir)
    build_initial_index = partial(
        store.build, service.documents.read(), progress=service.documents.version
    )
    run_concurrently(spark, [build_initial_index, service.run_cycle])
    store.follow(service.documents)
    index = store.open(keep=materialize)
    postings = join_with_totals(
        index.postings, materialize(index.frequencies), ["field", "term"], count="df"
    )
    return postings.select(*_POSTING_COLUMNS, "df")


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document frequency, total term frequency and IDF of each term in the top-level fields."""
    term_stats = materialize(
        _summarize_terms(spark, data_dir, FILM_SEARCH_MAPPING.top_level)
    )
    unit_counts = term_stats.groupBy("field").agg(F.sum("units_opened").alias("units"))
    idf = inverse_document_frequency(col("df"), col("units"))
    # Safe to broadcast: unit_counts has one row per field.
    return term_stats.join(broadcast(unit_counts), "field").select(
        "field", "term", "df", "total_tf", idf.alias("idf")
    )


def field_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return index size statistics per text field, including the mean field length used for ranking."""
    terms_by_field = _summarize_terms(
        spark, data_dir, FILM_SEARCH_MAPPING.text_fields
    ).groupBy("field")
    return terms_by_field.agg(
        F.sum("units_opened").alias("units"),
        F.sum("total_tf").alias("total_terms"),
        count("*").alias("distinct_terms"),
        F.max("max_length").cast("long").alias("max_length"),
    ).withColumn("mean_length", col("total_terms") / col("units"))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms with at least about 0.2% of a large field's tokens, to spot stop word candidates and hot posting lists."""
    fields = ["title", "description", "actors_names"]
    terms = explode_tokens(
        table(spark, data_dir, "movie_docs"),
        fields,
        load_catalogue_analyzer(spark, data_dir),
    )
    return sketches.find_frequent_values(
        terms, "field", "term", share=0.002
    ).withColumnRenamed("total", "field_terms")


def approx_genre_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct actors and description terms per genre."""
    documents = table(spark, data_dir, "movie_docs")
    analyzer = load_catalogue_analyzer(spark, data_dir)
    metric_inputs = {
        "approx_actors": (documents, col("actors.id")),
        "approx_terms": (
            repartition_if_small(documents, "id"),
            array_distinct(analyzer.terms(col("description"))),
        ),
    }
    genre_stats = count_by_bucket(documents, "genres_names")
    for metric_name, (source_df, array_col) in metric_inputs.items():
        genre_values = explode_facet_buckets(
            source_df.select("genres_names", explode(array_col).alias("value")),
            "genres_names",
        )
        genre_stats = genre_stats.join(
            sketches.estimate_distinct_counts(
                genre_values, "bucket", "value", metric_name
            ),
            "bucket",
            "left",
        )
    return genre_stats.fillna(0, list(metric_inputs)).withColumnRenamed(
        "bucket", "genre_name"
    )


def _summarize_terms(
    spark: SparkSession, data_dir: str, fields: tuple[str, ...]
) -> DataFrame:
    """Aggregate postings by field and term into partial aggregates that roll up to field-level statistics."""
    postings = build_postings(
        table(spark, data_dir, "movie_docs"),
        fields,
        load_catalogue_analyzer(spark, data_dir),
    )
    return postings.groupBy("field", "term").agg(
        count("*").alias("df"),
        F.sum("tf").alias("total_tf"),
        count_if("opens_unit").alias("units_opened"),
        F.max("dl").alias("max_length"),
    )
