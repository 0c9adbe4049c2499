"""DuckDB reference queries for the derived datasets."""

from reelindex.catalogue import FILM_MODEL
from reelindex.schemas import TABLE_SCHEMAS

SOURCE_EXTRACT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count FROM {table}"""
    for table in FILM_MODEL.tables
    for column in TABLE_SCHEMAS[table].names
)

FLAT_CREDITS = """
    SELECT film.id AS film_id, title, person.id AS person_id, full_name, role,
        coalesce(person.id IS NOT NULL AND role IN ('director', 'actor', 'writer'), false) AS listed
    FROM film_work film
    LEFT JOIN person_film_work credit ON credit.film_work_id = film.id
    LEFT JOIN person ON person.id = credit.person_id"""

FLAT_GENRES = """
    SELECT film.id AS film_id, title, genre.id AS genre_id, genre.name AS genre_name
    FROM film_work film
    LEFT JOIN genre_film_work tag ON tag.film_work_id = film.id
    LEFT JOIN genre ON genre.id = tag.genre_id"""

PERSON_DOCUMENTS = """
    WITH films AS (
        SELECT person_id, id, title, rating, list_sort(list(DISTINCT role)) AS roles
        FROM person_film_work JOIN film_work ON id = film_work_id
        WHERE role IN ('actor', 'director', 'writer') GROUP BY ALL
    )
    SELECT person.id, full_name, count(films.id) AS film_count,
        coalesce(list_sort(list_distinct(flatten(list(films.roles)))), []) AS roles,
        coalesce(list({'id': films.id, 'title': title, 'roles': films.roles} ORDER BY rating DESC NULLS LAST, films.id)
            FILTER (films.id IS NOT NULL), [])[:10] AS top_films
    FROM person LEFT JOIN films ON person_id = person.id
    GROUP BY person.id, full_name"""

GENRE_DOCUMENTS = """
    WITH films AS (SELECT DISTINCT genre_id, id, title, rating FROM genre_film_work JOIN film_work ON id = film_work_id)
    SELECT genre.id, name, count(films.id) AS film_count, avg(rating) AS mean_rating,
        coalesce(list({'id': films.id, 'title': title, 'rating': rating} ORDER BY rating DESC NULLS LAST, films.id)
            FILTER (films.id IS NOT NULL), [])[:10] AS top_films
    FROM genre LEFT JOIN films ON genre_id = genre.id
    GROUP BY genre.id, name"""


def _parts_sql(return_flag: str) -> str:
    return f"""coalesce(list_sort(list(DISTINCT {{'id': p_partkey, 'name': p_name}})
        FILTER (p_partkey IS NOT NULL AND l_returnflag = '{return_flag}')), []) AS parts_{return_flag.lower()}"""


DENORMALIZE_ORDERS = f"""
    SELECT id, status, suppliers, [member.name FOR member IN suppliers] AS suppliers_names, parts_a, parts_n, parts_r
    FROM (
        SELECT o_orderkey AS id, o_orderstatus AS status, {_parts_sql("A")}, {_parts_sql("N")}, {_parts_sql("R")},
            coalesce(list_sort(list(DISTINCT {{'id': s_suppkey, 'name': s_name}}) FILTER (s_suppkey IS NOT NULL)), [])
                AS suppliers
        FROM orders
        LEFT JOIN lineitem ON l_orderkey = o_orderkey
        LEFT JOIN part ON p_partkey = l_partkey
        LEFT JOIN supplier ON s_suppkey = l_suppkey
        GROUP BY o_orderkey, o_orderstatus
    )"""

# Explode the stored collection's nested lists into one row per member, with its position in the list.
STORED_MEMBERS = " UNION ALL ".join(
    f"""SELECT id, imdb_rating, '{list_name}' AS list_name, unnest({list_name}) AS member, generate_subscripts({list_name}, 1) AS place
        FROM movie_docs"""
    for list_name in FILM_MODEL.lists
)


def _patched_list_sql(list_name: str, value: str = "member") -> str:
    return (
        f"coalesce(list({value} ORDER BY place) FILTER (list_name = '{list_name}'), [])"
    )


PATCH_EMBEDDED_NAMES = f"""
    WITH compared AS (
        SELECT stored.*, if(list_name = 'genres', genre.name, person.full_name) AS current_name,
            current_name IS NOT NULL AND current_name IS DISTINCT FROM member.name AS outdated
        FROM ({STORED_MEMBERS}) stored LEFT JOIN genre ON genre.id = member.id LEFT JOIN person ON person.id = member.id
    ),
    corrected AS (
        SELECT * REPLACE (if(outdated, {{'id': member.id, 'name': current_name}}, member) AS member) FROM compared
    )
    SELECT id, count(*) FILTER (outdated)::INT AS patched,
        {_patched_list_sql("genres", "member.name")} AS genres_names,
        {_patched_list_sql("genres")} AS genres,
        {_patched_list_sql("directors", "member.name")} AS directors_names,
        {_patched_list_sql("actors", "member.name")} AS actors_names,
        {_patched_list_sql("writers", "member.name")} AS writers_names,
        {_patched_list_sql("directors")} AS directors,
        {_patched_list_sql("actors")} AS actors,
        {_patched_list_sql("writers")} AS writers
    FROM corrected GROUP BY id HAVING patched > 0"""
