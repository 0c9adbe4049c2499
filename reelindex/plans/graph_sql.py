"""DuckDB reference queries for the graph jobs that don't require unbounded iteration."""

from reelindex.plans.documents_sql import STORED_MEMBERS

RELATED_FILMS = f"""
    WITH people AS (SELECT DISTINCT id, member.id AS person_id FROM ({STORED_MEMBERS}) WHERE list_name != 'genres')
    SELECT one.id, row_number() OVER (PARTITION BY one.id ORDER BY count(*) DESC, other.id)::INT AS rank,
        other.id AS related_id, count(*)::INT AS shared_people
    FROM people one JOIN people other ON one.person_id = other.person_id AND one.id != other.id
    GROUP BY one.id, other.id HAVING count(*) >= 2 QUALIFY rank <= 5"""

CREDIT_PAGERANK = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT film_work_id, person_id FROM person_film_work
        WHERE film_work_id IN (SELECT id FROM film_work) AND person_id IN (SELECT id FROM person)
    ),
    edges AS (
        SELECT 'film' AS kind, film_work_id AS id, 'person' AS to_kind, person_id AS to_id FROM links
        UNION ALL SELECT 'person', person_id, 'film', film_work_id FROM links
    ),
    scores AS (
        SELECT 0 AS iteration, kind, id, count(*) AS degree, 1::DOUBLE AS score FROM edges GROUP BY kind, id
        UNION ALL
        SELECT iteration + 1, to_kind, to_id, count(*), 0.15 + 0.85 * sum(score / degree)
        FROM scores JOIN edges USING (kind, id) WHERE iteration < 20 GROUP BY iteration, to_kind, to_id
    )
    SELECT kind, id, degree, score FROM scores WHERE iteration = 20"""
