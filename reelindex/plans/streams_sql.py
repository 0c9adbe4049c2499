"""DuckDB SQL for the expected output of the streaming jobs once their logs are fully consumed."""

from reelindex.plans.sync_sql import rebuilt_documents_sql, upserted_documents_sql

STREAM_SYNC = upserted_documents_sql(rebuilt_documents_sql("SELECT * FROM change_feed"))

STREAM_GENRE_FACET = f"""
    SELECT genre_name, count(*) FILTER (is_first) AS documents_before, count(*) FILTER (NOT is_first) AS documents_after
    FROM (
        SELECT true AS is_first, unnest(list_distinct(genres_names)) AS genre_name FROM movie_docs
        UNION ALL SELECT false, unnest(list_distinct(genres_names)) FROM ({STREAM_SYNC})
    ) GROUP BY genre_name"""

STREAM_LATEST_CHANGES = """
    SELECT feed, id, max(updated_at) AS updated_at,
        first(received_at ORDER BY updated_at DESC, received_at) AS first_received_at,
        count(DISTINCT updated_at) AS versions, count(*) AS deliveries
    FROM change_feed GROUP BY feed, id"""

STREAM_FEED_ACTIVITY = """
    SELECT feed, date_trunc('hour', received_at) AS hour_start, count(*) AS records,
        count(*) FILTER (delay > 60000000) AS late_records, max(delay) AS max_delay_micros,
        max(updated_at) AS high_water_mark
    FROM (SELECT *, epoch_us(received_at) - epoch_us(updated_at) AS delay FROM change_feed)
    GROUP BY feed, hour_start"""
