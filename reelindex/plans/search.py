"""Jobs that run the saved searches against the collection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from reelindex.catalogue import FILM_SEARCH_MAPPING
from reelindex.concurrency import run_concurrently
from reelindex.functions.analysis import LOWERCASE_ANALYZER
from reelindex.functions.relevance import relevance_order
from reelindex.operators.ordering import with_position
from reelindex.operators.ranking import top_n_per_group_with_total
from reelindex.plans.inputs import (
    load_catalogue_analyzer,
    create_empty_index,
    create_empty_sync_service,
    create_seeded_sync_service,
    table,
)
from reelindex.search import requests, scoring
from reelindex.search.acceptance import run_acceptance_checks
from reelindex.search.facets import hit_facets
from reelindex.search.fuzzy import expand_terms, suggest_corrections
from reelindex.search.index import SearchIndex
from reelindex.search.keywords import find_prefix_matches, find_exact_matches
from reelindex.search.phrases import find_phrase_matches
from reelindex.search.postings import explode_tokens
from reelindex.search.searcher import Searcher
from reelindex.storage.scratch import materialize


def match_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by relevance and the total hit count for each single-field full-text search."""
    return scoring.get_first_page(
        _hits(spark, data_dir, "match", FILM_SEARCH_MAPPING.top_level)
    )


def bool_must_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of each search whose clauses must all match, summing the clause scores."""
    return scoring.get_first_page(
        _hits(spark, data_dir, "bool", FILM_SEARCH_MAPPING.top_level)
    )


def nested_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of each search whose clauses must all match the same nested person or genre."""
    return scoring.get_first_page(
        _hits(spark, data_dir, "nested", FILM_SEARCH_MAPPING.nested)
    )


def multi_match_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of each search over five fields, scoring each document by its best field."""
    return scoring.get_first_page(
        _hits(spark, data_dir, "multi_match", FILM_SEARCH_MAPPING.search_box)
    )


def fuzzy_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of each fuzzy search over five fields."""
    return scoring.get_first_page(
        _hits(spark, data_dir, "fuzzy", FILM_SEARCH_MAPPING.search_box)
    )


def all_fields_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of each query-string search over all top-level text fields and the id."""
    return scoring.get_first_page(
        _hits(spark, data_dir, "query_string", FILM_SEARCH_MAPPING.top_level)
    )


def fuzzy_expansions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed terms that each fuzzy query term expands to, per field and with weights."""
    analyzer = load_catalogue_analyzer(spark, data_dir)
    clauses = requests.build_clauses(
        _load_saved_requests(spark, data_dir, "fuzzy"), FILM_SEARCH_MAPPING
    )
    query_terms = materialize(
        scoring.extract_query_terms(clauses, analyzer).selectExpr(
            "request_id", "field", "term AS query_term"
        )
    )
    tokens = explode_tokens(
        table(spark, data_dir, "movie_docs"), FILM_SEARCH_MAPPING.search_box, analyzer
    )
    expansions = query_terms.join(
        expand_terms(tokens.select("field", "term").distinct(), query_terms),
        ["field", "query_term"],
    )
    return expansions.select(
        "request_id", "field", "query_term", "term", "edits", "weight"
    )


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely indexed term for each unmatched query term of a single-field search."""
    index = _index(spark, data_dir, FILM_SEARCH_MAPPING.top_level)
    terms = scoring.extract_query_terms(
        requests.build_clauses(
            _load_saved_requests(spark, data_dir, "match"), FILM_SEARCH_MAPPING
        ),
        index.analyzer,
    )
    suggestions = suggest_corrections(
        materialize(index.frequencies), terms.withColumnRenamed("term", "query_term")
    )
    return suggestions.selectExpr(
        "request_id",
        "field",
        "query_term",
        "term AS suggestion",
        "edits",
        "df AS documents",
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents that contain each search phrase, with the number of occurrences."""
    phrases = requests.select_phrase_requests(
        table(spark, data_dir, "search_requests"), FILM_SEARCH_MAPPING
    )
    return find_phrase_matches(
        _index(spark, data_dir, FILM_SEARCH_MAPPING.top_level), phrases
    )


def term_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents that exactly match the requested id, title, genre name or member id."""
    documents = table(spark, data_dir, "movie_docs")
    lookups = requests.select_requests_by_kind(
        table(spark, data_dir, "search_requests"), "term"
    )
    hits = find_exact_matches(documents, lookups, FILM_SEARCH_MAPPING.keywords)
    return hits.select("request_id", "id", "title", "directors_names", "writers_names")


def title_prefix_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated documents whose title starts with each requested prefix."""
    prefix_requests = requests.select_requests_by_kind(
        table(spark, data_dir, "search_requests"), "prefix"
    )
    hits = find_prefix_matches(
        table(spark, data_dir, "movie_docs"),
        prefix_requests,
        FILM_SEARCH_MAPPING.completion,
    )
    page = top_n_per_group_with_total(
        hits,
        ["request_id"],
        [desc_nulls_last(FILM_SEARCH_MAPPING.prominence), "id"],
        scoring.PAGE_SIZE,
    )
    return page.select("request_id", "rank", "id", "title", "total_hits")


def run_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stored index and return results for every saved request, including those with no hits."""
    documents = table(spark, data_dir, "movie_docs")
    index_store = create_empty_index(spark, data_dir)
    index_store.build(documents)
    return requests.execute_requests(
        index_store.open(),
        documents,
        table(spark, data_dir, "search_requests"),
        FILM_SEARCH_MAPPING,
    )


def search_with_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre buckets with document count and mean rating over all hits of each multi-field search."""
    hits = _hits(spark, data_dir, "multi_match", FILM_SEARCH_MAPPING.search_box)
    facets = hit_facets(
        hits, table(spark, data_dir, "movie_docs"), "genres_names", "imdb_rating"
    )
    return facets.selectExpr(
        "request_id", "rank", "bucket AS genre_name", "documents", "mean AS mean_rating"
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the score of each top hit of ``match_search`` into per-term contributions and statistics."""
    clauses = requests.build_clauses(
        _load_saved_requests(spark, data_dir, "match"), FILM_SEARCH_MAPPING
    )
    term_scores = scoring.explain_first_page(
        scoring.compute_term_scores(
            _index(spark, data_dir, FILM_SEARCH_MAPPING.top_level), clauses
        )
    )
    return term_scores.selectExpr(
        "request_id",
        "id",
        "term",
        "query_tf",
        "tf",
        "dl",
        "df",
        "units AS field_documents",
        "mean_dl",
        "contribution",
    )


def ranking_shift_after_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first page of each single-field search before and after one sync cycle."""
    service = create_seeded_sync_service(spark, data_dir)
    analyzer = load_catalogue_analyzer(spark, data_dir)
    clauses = requests.build_clauses(
        _load_saved_requests(spark, data_dir, "match"), FILM_SEARCH_MAPPING
    )

    def rank_documents(documents: DataFrame, suffix: str) -> DataFrame:
        index = SearchIndex.of(documents, FILM_SEARCH_MAPPING.top_level, analyzer)
        page = scoring.get_first_page(
            scoring.score_hits(scoring.compute_term_scores(index, clauses))
        )
        return page.selectExpr(
            "request_id", "id", f"rank AS rank_{suffix}", f"score AS score_{suffix}"
        )

    page_before, _ = run_concurrently(
        spark,
        [
            partial(rank_documents, service.documents.read(), "before"),
            service.run_cycle,
        ],
    )
    return page_before.join(
        rank_documents(service.documents.read(), "after"), ["request_id", "id"], "full"
    )


def long_text_search(
    spark: SparkSession, data_dir: str, text: str = "erin thor"
) -> DataFrame:
    """Rank all documents of a separate long-text corpus that contain any term of ``text``.

    No stop word removal or stemming is applied.
    """
    corpus = table(spark, data_dir, "documents").withColumnRenamed("doc_id", "id")
    hits = Searcher(SearchIndex.of(corpus, ["text"], LOWERCASE_ANALYZER)).match(
        "text", text
    )
    return with_position(hits, relevance_order(), name="rank").selectExpr(
        "id AS doc_id", "rank", "score"
    )


def acceptance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source tables, build the index and run the seven acceptance checks on the stored data."""
    service = create_empty_sync_service(spark, data_dir)
    index_store = create_empty_index(spark, data_dir)
    service.run_cycle()
    index_store.follow(service.documents)
    return run_acceptance_checks(
        index_store.open(), service.documents.read(), word="camp", actor="Velra Camp"
    )


def _load_saved_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return table(spark, data_dir, "search_requests").filter(col("kind") == kind)


def _index(spark: SparkSession, data_dir: str, fields: Sequence[str]) -> SearchIndex:
    return SearchIndex.of(
        table(spark, data_dir, "movie_docs"),
        fields,
        load_catalogue_analyzer(spark, data_dir),
    )


def _hits(
    spark: SparkSession, data_dir: str, kind: str, fields: Sequence[str]
) -> DataFrame:
    documents = table(spark, data_dir, "movie_docs")
    return requests.score_requests(
        _index(spark, data_dir, fields),
        documents,
        _load_saved_requests(spark, data_dir, kind),
        FILM_SEARCH_MAPPING,
    )
