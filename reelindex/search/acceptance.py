"""Seven smoke checks for a newly loaded film collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, size

from reelindex.catalogue import FILM_SEARCH_MAPPING
from reelindex.operators.frames import create_literal_df
from reelindex.schemas import SEARCH_REQUEST_SCHEMA, TEXT, extend_schema
from reelindex.search.facets import terms_facet
from reelindex.search.index import SearchIndex
from reelindex.search.requests import score_requests
from reelindex.search.scoring import get_first_page


def run_acceptance_checks(
    index: SearchIndex, documents: DataFrame, word: str, actor: str
) -> DataFrame:
    """Return one row per ``check_name`` with its ``total`` and, for the three searches, the ``top_id``.

    ``all`` counts the documents. ``placeholder`` searches all fields for leftover "N/A" values,
    ``fuzzy`` runs a fuzzy search for ``word``, and ``actor`` matches any term of ``actor`` against
    the nested actors. ``one_writer`` and ``no_director`` count documents by the size of those
    arrays, and ``genres`` counts the buckets of the genre facet.
    """
    search_requests = create_literal_df(
        documents.sparkSession,
        [
            (1, "query_string", None, "N//A", None, "placeholder"),
            (2, "fuzzy", None, word, None, "fuzzy"),
            (
                3,
                "nested",
                "actors",
                None,
                [{"field_name": "actors.name", "query_text": actor}],
                "actor",
            ),
        ],
        extend_schema(SEARCH_REQUEST_SCHEMA, check_name=TEXT),
    )
    top_hits = get_first_page(
        score_requests(index, documents, search_requests, FILM_SEARCH_MAPPING), size=1
    )
    search_checks = search_requests.join(top_hits, "request_id", "left").selectExpr(
        "check_name", "coalesce(total_hits, 0) AS total", "id AS top_id"
    )

    counts = documents.agg(
        count("*").alias("all"),
        count_if(size("writers_names") == 1).alias("one_writer"),
        count_if(size("directors_names") == 0).alias("no_director"),
    )
    genre_check = terms_facet(documents, "genres_names").selectExpr(
        "'genres' AS check_name", "count(*) AS total"
    )
    count_checks = counts.unpivot(
        [], counts.columns, "check_name", "total"
    ).unionByName(genre_check)
    return search_checks.unionByName(count_checks, allowMissingColumns=True)
