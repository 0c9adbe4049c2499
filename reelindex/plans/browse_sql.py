"""DuckDB reference queries for the pagination and facet jobs."""

from reelindex.plans.documents_sql import STORED_MEMBERS

MATCH_ALL_PAGE = """
    SELECT row_number() OVER (ORDER BY id)::INT AS rank, id, title, imdb_rating, 1::DOUBLE AS score,
        count(*) OVER () AS total_hits
    FROM movie_docs QUALIFY rank <= 10"""

GENRE_FACET = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, genre_name)::INT AS rank, genre_name, count(*) AS documents
    FROM (SELECT unnest(list_distinct(genres_names)) AS genre_name FROM movie_docs)
    GROUP BY genre_name QUALIFY rank <= 100"""

PEOPLE_FACET = f"""
    SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY count(*) DESC, person_id)::INT AS rank,
        person_id, min(name) AS name, count(*) AS documents, avg(imdb_rating) AS mean_rating
    FROM (
        SELECT list_name, member.id AS person_id, id, imdb_rating, min(member.name) AS name
        FROM ({STORED_MEMBERS}) WHERE list_name != 'genres' AND member.id IS NOT NULL GROUP BY ALL
    ) GROUP BY list_name, person_id QUALIFY rank <= 100"""

SORT_BY_TITLE = """
    SELECT place AS position, (place - 1) // 10 + 1 AS page, id, title
    FROM (SELECT *, row_number() OVER (ORDER BY title, id) AS place FROM movie_docs)"""

SORT_BY_GENRE = " UNION ALL ".join(
    f"""SELECT '{direction}' AS direction,
        row_number() OVER (ORDER BY sort_value {direction} NULLS LAST, id)::INT AS rank,
        id, title, sort_value
    FROM (SELECT *, {agg_func}(genres_names) AS sort_value FROM movie_docs) QUALIFY rank <= 10"""
    for direction, agg_func in (("asc", "list_min"), ("desc", "list_max"))
)

TOP_RATED_BY_GENRE = """
    SELECT genre_name, filmwork_type, row_number() OVER (shelf ORDER BY imdb_rating DESC, title, id)::INT AS rank,
        id, title, imdb_rating, count(*) OVER shelf AS total_hits
    FROM (SELECT *, unnest(list_distinct(genres_names)) AS genre_name FROM movie_docs WHERE imdb_rating IS NOT NULL)
    WINDOW shelf AS (PARTITION BY genre_name, filmwork_type)
    QUALIFY rank <= 10"""
