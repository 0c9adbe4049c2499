"""DuckDB reference queries for the change reports."""

from reelindex.plans.sync_sql import (
    PATHS,
    PENDING_CHANGES,
    all_documents_sql,
    timestamped_rows_sql,
)


def edited_tables_sql(condition: str = "true") -> tuple[str, str, str]:
    """Return subqueries for ``film_work``, ``person`` and ``genre`` with the edits matching ``condition`` applied."""

    def apply_edits_sql(table: str, columns: str) -> str:
        matching_edits = f"source_edits WHERE table_name = '{table}' AND {condition}"
        return f"""(
            SELECT * FROM {table} WHERE id NOT IN (SELECT id FROM {matching_edits})
            UNION ALL BY NAME
            SELECT id, {columns}, updated_at FROM {matching_edits}
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY poll_no DESC, edit_id DESC) = 1
        )"""

    return (
        apply_edits_sql("film_work", "title, description, rating, type"),
        apply_edits_sql("person", "name AS full_name"),
        apply_edits_sql("genre", "name"),
    )


CHANGE_SCAN = f"""
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY updated_at, id) AS position FROM ({PENDING_CHANGES})"""

SYNC_BACKLOG = f"""
    SELECT feed, count(*) AS changes, min(updated_at) AS oldest, max(updated_at) AS newest
    FROM ({PENDING_CHANGES}) GROUP BY feed"""

CHANGE_BATCHES = f"""
    SELECT feed, batch_no, count(*) AS changes, arg_min(id, place) AS first_id, arg_max(id, place) AS last_id,
        max(updated_at) AS high_water_mark,
        coalesce(lead(min(updated_at)) OVER (PARTITION BY feed ORDER BY batch_no) = max(updated_at), false)
            AS splits_tie
    FROM (
        SELECT *, row_number() OVER (PARTITION BY feed ORDER BY updated_at, id) AS place, (place - 1) // 500 AS batch_no
        FROM ({timestamped_rows_sql()})
    ) GROUP BY feed, batch_no"""

ADVANCE_CURSORS = """
    SELECT feed, saved.updated_at AS old_cursor, greatest(saved.updated_at, max(change.updated_at)) AS new_cursor,
        count(change.id) FILTER (saved.updated_at IS NULL OR change.updated_at > saved.updated_at) AS new_changes
    FROM sync_cursors saved FULL JOIN (SELECT DISTINCT feed, id, updated_at FROM change_feed) change USING (feed)
    GROUP BY feed, saved.updated_at"""

AFFECTED_FILMS = f"""
    SELECT film.id, film.updated_at, bool_or(feed = 'film_work_data') AS film_changed,
        count(*) FILTER (feed = 'person_data') AS changed_persons,
        count(*) FILTER (feed = 'genre_data') AS changed_genres
    FROM ({PENDING_CHANGES}) JOIN ({PATHS}) USING (feed, id) JOIN film_work film ON film.id = film_id
    GROUP BY film.id, film.updated_at"""

CHANGE_FANOUT = f"""
    WITH members AS (SELECT 'person_data' AS feed, id FROM person UNION ALL SELECT 'genre_data', id FROM genre),
    links AS (SELECT film_work_id AS film_id FROM person_film_work UNION ALL SELECT film_work_id FROM genre_film_work),
    sizes AS (SELECT film_id, count(*) AS size FROM links WHERE film_id IN (SELECT id FROM film_work) GROUP BY film_id)
    SELECT feed, id, count(size) AS films, coalesce(sum(size), 0)::BIGINT AS link_rows
    FROM members LEFT JOIN ({PATHS}) USING (feed, id) LEFT JOIN sizes USING (film_id)
    GROUP BY feed, id"""

LATE_RECORD_AUDIT = """
    SELECT *, epoch_us(cursor_at) - epoch_us(updated_at) AS behind_micros FROM (
        SELECT *, max(updated_at) OVER (
            PARTITION BY feed ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
        ) AS cursor_at
        FROM (SELECT feed, id, updated_at, min(received_at) AS arrived_at FROM change_feed GROUP BY ALL)
    ) WHERE updated_at <= cursor_at"""

OVERLAP_COVERAGE = f"""
    SELECT feed, count(*) AS late_changes, overlap_seconds,
        count(*) FILTER (updated_at > cursor_at - to_seconds(overlap_seconds)) AS recovered
    FROM (SELECT *, unnest([60, 3600, 86400, 604800]::BIGINT[]) AS overlap_seconds FROM ({LATE_RECORD_AUDIT}))
    GROUP BY feed, overlap_seconds"""

CLASSIFY_WRITES = f"""
    SELECT id, CASE
        WHEN NOT later.valid THEN 'rejected'
        WHEN earlier.valid IS NOT TRUE THEN 'created'
        WHEN earlier IS NOT DISTINCT FROM later THEN 'noop'
        ELSE 'updated' END AS outcome
    FROM ({all_documents_sql(*edited_tables_sql())}) later LEFT JOIN ({all_documents_sql()}) earlier USING (id)
    WHERE id IN (
        SELECT id FROM source_edits WHERE table_name = 'film_work'
        UNION SELECT film_id FROM source_edits JOIN ({PATHS}) USING (id) WHERE feed = table_name || '_data'
    )"""

# Exact baselines for validating the approximate jobs.
EXACT_REBUILD_VOLUME = f"""
    SELECT received_at::DATE AS day, count(DISTINCT record_no) AS records, count(DISTINCT film.id) AS films
    FROM (SELECT *, row_number() OVER () AS record_no FROM change_feed)
    LEFT JOIN ({PATHS}) USING (feed, id) LEFT JOIN film_work film ON film.id = film_id
    WHERE feed IN ('film_work_data', 'person_data', 'genre_data')
    GROUP BY day"""

SORTED_DELAYS = """
    SELECT feed, list_sort(list(epoch_us(received_at) - epoch_us(updated_at))) AS delays
    FROM change_feed GROUP BY feed"""
