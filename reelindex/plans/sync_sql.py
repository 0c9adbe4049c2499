"""DuckDB SQL for the expected results of the sync jobs."""

DOCUMENT_COLUMNS = """id, imdb_rating, title, description, filmwork_type, genres_names, genres,
    directors_names, actors_names, writers_names, directors, actors, writers"""


def all_documents_sql(
    film_work: str = "film_work", person: str = "person", genre: str = "genre"
) -> str:
    """Return SQL that builds every film's document, with a ``valid`` flag, from one flat join of the five tables."""

    def role_members_sql(role: str) -> str:
        return f"""coalesce(list_sort(list(DISTINCT {{'id': p.id, 'name': p.full_name}})
            FILTER (p.id IS NOT NULL AND credit.role = '{role}')), []) AS {role}s"""

    return f"""
    SELECT *,
        [member.name FOR member IN genres] AS genres_names,
        [member.name FOR member IN directors] AS directors_names,
        [member.name FOR member IN actors] AS actors_names,
        [member.name FOR member IN writers] AS writers_names,
        title IS NOT NULL AND filmwork_type IS NOT NULL
            AND [1 FOR member IN genres || directors || actors || writers IF member.name IS NULL] = [] AS valid
    FROM (
        SELECT f.id, f.rating AS imdb_rating, f.title, f.description, f.type AS filmwork_type,
            coalesce(list_sort(list(DISTINCT {{'id': g.id, 'name': g.name}}) FILTER (g.id IS NOT NULL)), []) AS genres,
            {role_members_sql("director")}, {role_members_sql("actor")}, {role_members_sql("writer")}
        FROM {film_work} f
        LEFT JOIN (person_film_work credit JOIN {person} p ON p.id = credit.person_id) ON credit.film_work_id = f.id
        LEFT JOIN (genre_film_work tag JOIN {genre} g ON g.id = tag.genre_id) ON tag.film_work_id = f.id
        GROUP BY f.id, f.rating, f.title, f.description, f.type
    )"""


def timestamped_rows_sql(
    film_work: str = "film_work", person: str = "person", genre: str = "genre"
) -> str:
    """Return SQL for the ``(feed, id, updated_at)`` of all tracked rows with a non-null timestamp."""
    return f"""
    SELECT * FROM (
        SELECT 'film_work_data' AS feed, id, updated_at FROM {film_work}
        UNION ALL SELECT 'person_data', id, updated_at FROM {person}
        UNION ALL SELECT 'genre_data', id, updated_at FROM {genre}
    ) WHERE updated_at IS NOT NULL"""


# Maps each feed row to the films it affects.
PATHS = """
    SELECT 'film_work_data' AS feed, id, id AS film_id FROM film_work
    UNION SELECT 'person_data', person_id, film_work_id FROM person_film_work
    UNION SELECT 'genre_data', genre_id, film_work_id FROM genre_film_work"""


def rebuilt_documents_sql(changes: str, documents: str = all_documents_sql()) -> str:
    """Return SQL for the valid documents affected by the rows of ``changes``."""
    return f"""
    SELECT {DOCUMENT_COLUMNS} FROM ({documents}) WHERE valid AND id IN (
        SELECT id FROM ({changes}) WHERE feed = 'film_work_data'
        UNION SELECT film_id FROM ({changes}) JOIN ({PATHS}) USING (feed, id)
    )"""


def upserted_documents_sql(written: str) -> str:
    """Return SQL for the contents of ``movie_docs`` after upserting the ``written`` documents."""
    return f"""
    WITH written AS ({written})
    SELECT * FROM written UNION ALL SELECT {DOCUMENT_COLUMNS} FROM movie_docs ANTI JOIN written USING (id)"""


PENDING_CHANGES = f"""
    SELECT change.* FROM ({timestamped_rows_sql()}) change LEFT JOIN sync_cursors saved USING (feed)
    WHERE saved.updated_at IS NULL OR change.updated_at > saved.updated_at"""


def _written_by_feed_sql(feed: str) -> str:
    changes = f"SELECT * FROM ({PENDING_CHANGES}) WHERE feed = '{feed}'"
    return f"""
    SELECT *, if(id IN (SELECT id FROM movie_docs), 'updated', 'created') AS outcome,
        (SELECT max(updated_at) FROM ({changes})) AS cursor_at
    FROM ({rebuilt_documents_sql(changes)})"""


FULL_LOAD = rebuilt_documents_sql(timestamped_rows_sql())

INCREMENTAL_SYNC = upserted_documents_sql(rebuilt_documents_sql(PENDING_CHANGES))

SYNC_FILM_FEED = _written_by_feed_sql("film_work_data")

SYNC_PERSON_FEED = _written_by_feed_sql("person_data")

SYNC_GENRE_FEED = _written_by_feed_sql("genre_data")

CATCH_UP_SYNC = f"""
    WITH RECURSIVE pending AS ({PENDING_CHANGES}),
    cycles(feed, cycle, oldest) AS (
        SELECT feed, 1, min(updated_at) FROM pending GROUP BY feed
        UNION ALL
        SELECT feed, cycle + 1, min(updated_at) FROM cycles JOIN pending USING (feed)
        WHERE updated_at >= oldest + INTERVAL 7 DAY GROUP BY feed, cycle
    )
    SELECT feed, cycle, count(DISTINCT pending.id) AS changes, count(DISTINCT film.id) AS films,
        count(DISTINCT film.id) FILTER (valid) AS written, max(updated_at) AS cursor_at
    FROM cycles JOIN pending USING (feed)
    LEFT JOIN ({PATHS}) USING (feed, id)
    LEFT JOIN ({all_documents_sql()}) film ON film.id = film_id
    WHERE updated_at >= oldest AND updated_at < oldest + INTERVAL 7 DAY
    GROUP BY feed, cycle"""
