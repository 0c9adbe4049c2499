"""DuckDB SQL for the expected results of the searches that don't depend on stemming."""

from reelindex.plans.analysis_sql import words

TERM_LOOKUP = """
    SELECT request_id, id, title, directors_names, writers_names
    FROM search_requests JOIN movie_docs ON kind = 'term' AND query_text IS NOT NULL AND list_contains(
        CASE field_name
            WHEN 'id' THEN [id]
            WHEN 'title' THEN [title]
            WHEN 'genres_names' THEN genres_names
            WHEN 'genres.id' THEN [member.id FOR member IN genres]
            WHEN 'directors.id' THEN [member.id FOR member IN directors]
            WHEN 'actors.id' THEN [member.id FOR member IN actors]
            WHEN 'writers.id' THEN [member.id FOR member IN writers]
        END, query_text)"""

TITLE_PREFIX_SUGGEST = """
    SELECT request_id,
        row_number() OVER (PARTITION BY request_id ORDER BY imdb_rating DESC NULLS LAST, id)::INT AS rank,
        id, title, count(*) OVER (PARTITION BY request_id) AS total_hits
    FROM search_requests JOIN movie_docs ON starts_with(lower(title), lower(query_text))
    WHERE kind = 'prefix' AND query_text != ''
    QUALIFY rank <= 10"""

LONG_TEXT_SEARCH = f"""
    WITH tokens AS (SELECT doc_id, unnest({words("text")}) AS token FROM documents),
    lengths AS (
        SELECT doc_id, count(*) AS dl, count(*) OVER () AS n, avg(count(*)) OVER () AS avgdl FROM tokens GROUP BY doc_id
    ),
    postings AS (
        SELECT doc_id, count(*) AS tf, count(*) OVER (PARTITION BY token) AS df
        FROM tokens WHERE token IN ('erin', 'thor') GROUP BY doc_id, token
    )
    SELECT doc_id, row_number() OVER (ORDER BY round(score, 6) DESC, doc_id) AS rank, score FROM (
        SELECT doc_id,
            sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
        FROM postings JOIN lengths USING (doc_id) GROUP BY doc_id
    )"""
