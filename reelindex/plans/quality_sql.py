"""DuckDB SQL for the expected results of the data quality audits."""

from reelindex.catalogue import FILM_MODEL
from reelindex.plans.sync_sql import FULL_LOAD, all_documents_sql

_NAMELESS_LISTS = ", ".join(
    f"if(len({name}) > list_count({name}_names), '{name}.name', NULL)"
    for name in FILM_MODEL.lists
)


def rejected(documents: str) -> str:
    """Return SQL for the invalid ``documents``, with rejection reasons and the ids of members with a null name."""
    return f"""
    SELECT id,
        [reason FOR reason IN
            [if(title IS NULL, 'title', NULL), if(filmwork_type IS NULL, 'filmwork_type', NULL), {_NAMELESS_LISTS}]
            IF reason IS NOT NULL] AS reasons,
        list_sort(list_distinct([one.id FOR one IN genres || directors || actors || writers IF one.name IS NULL]))
            AS nameless_ids
    FROM ({documents}) WHERE NOT valid"""


REJECTED_DOCUMENTS = rejected(all_documents_sql())

REPAIR_WORKLIST = """
    SELECT table_name, id, count(DISTINCT film_work_id) AS blocked_films FROM (
        SELECT 'person' AS table_name, id, film_work_id FROM person JOIN person_film_work ON person_id = id
        WHERE full_name IS NULL AND role IN ('director', 'actor', 'writer')
        UNION ALL SELECT 'genre', id, film_work_id FROM genre JOIN genre_film_work ON genre_id = id WHERE name IS NULL
    ) WHERE film_work_id IN (SELECT id FROM film_work) GROUP BY table_name, id"""

_DIFFERING_FIELDS = ", ".join(
    (
        f"if(stored.{name} IS DISTINCT FROM fresh.{name}, '{name}', NULL)"
        if name in FILM_MODEL.fields
        else f"if(list_sort(stored.{name}) IS DISTINCT FROM list_sort(fresh.{name}), '{name}', NULL)"
    )
    for name in sorted(FILM_MODEL.schema.names[1:])
)

COLLECTION_DRIFT_AUDIT = f"""
    SELECT * FROM (
        SELECT id, CASE
            WHEN stored.id IS NULL THEN 'missing'
            WHEN fresh.id IS NOT NULL THEN 'stale'
            WHEN stored.id IN (SELECT id FROM film_work) THEN 'unloadable'
            ELSE 'orphan' END AS status,
            if(stored.id = fresh.id, [name FOR name IN [{_DIFFERING_FIELDS}] IF name IS NOT NULL], []) AS fields
        FROM movie_docs stored FULL JOIN ({FULL_LOAD}) fresh USING (id)
    ) WHERE status != 'stale' OR fields != []"""

LINK_INTEGRITY_AUDIT = """
    WITH links AS (
        SELECT 'person_film_work' AS link_table, film_work_id, person_id AS member_id, role,
            person_id IN (SELECT id FROM person) AS has_member, role IN ('director', 'actor', 'writer') AS listed
        FROM person_film_work
        UNION ALL
        SELECT 'genre_film_work', film_work_id, genre_id, NULL, genre_id IN (SELECT id FROM genre), true
        FROM genre_film_work
    )
    SELECT link_table, issue, count(*) AS links, count(DISTINCT film_work_id) AS films FROM (
        SELECT *, CASE
            WHEN film_work_id IS NULL OR member_id IS NULL THEN 'null_id'
            WHEN film_work_id NOT IN (SELECT id FROM film_work) THEN 'absent_film'
            WHEN NOT has_member THEN 'absent_member'
            WHEN listed IS NOT TRUE THEN 'other_role'
            WHEN row_number() OVER (PARTITION BY link_table, film_work_id, member_id, role) > 1 THEN 'repeated'
            ELSE 'ok' END AS issue
        FROM links
    ) GROUP BY link_table, issue"""

DOCUMENT_COMPLETENESS = """
    SELECT filmwork_type, count(*) AS documents,
        count(*) FILTER (imdb_rating IS NULL) AS no_rating,
        count(*) FILTER (replace(coalesce(description, ''), ' ', '') = '') AS no_description,
        count(*) FILTER (len(genres) = 0) AS no_genres,
        count(*) FILTER (len(directors) = 0) AS no_directors,
        count(*) FILTER (len(actors) = 0) AS no_actors,
        count(*) FILTER (len(writers) = 0) AS no_writers,
        count(*) FILTER ([1 FOR text IN [title, description] || genres_names || directors_names || actors_names
            || writers_names IF contains(text, 'N/A')] != []) AS with_placeholder
    FROM movie_docs GROUP BY filmwork_type"""

LARGEST_DOCUMENTS = """
    SELECT row_number() OVER (ORDER BY len(everyone) DESC, id)::INT AS rank, id, title, len(everyone) AS members,
        (strlen(concat(title, description)) + coalesce(list_sum([strlen(one.name) FOR one IN everyone]), 0))::BIGINT
            AS text_bytes
    FROM (SELECT *, genres || directors || actors || writers AS everyone FROM movie_docs)
    QUALIFY rank <= 100"""
