"""DuckDB reference queries for the analyzer stages that precede stemming."""

from reelindex.catalogue import FILM_MODEL


def words(text: str) -> str:
    """Return SQL that splits ``text`` into lowercase tokens, using a regex that needs no lookaround."""
    pattern = r"(?:\p{L}(?:[''’.:]\p{L})*|\p{N}(?:[.,;'']\p{N})*|[\p{M}_])+"
    return f"[lower(token) FOR token IN regexp_extract_all(coalesce({text}, ''), '{pattern}')]"


_TEXTS = " UNION ALL ".join(
    [
        f"SELECT id, '{field}' AS field, -1 AS elem, {field} AS text FROM movie_docs"
        for field in ("title", "description", "filmwork_type")
    ]
    + [
        f"""SELECT id, '{name}_names', generate_subscripts({name}_names, 1) - 1, unnest({name}_names) FROM movie_docs
        UNION ALL SELECT id, '{name}.name', generate_subscripts({name}, 1) - 1, unnest({name}).name FROM movie_docs"""
        for name in FILM_MODEL.lists
    ]
)

TOKENIZE_TEXT = f"""
    SELECT id, field, elem::INT AS elem, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS token
    FROM (SELECT *, {words("text")} AS words FROM ({_TEXTS}))"""

REMOVE_STOP_WORDS = f"""
    WITH lists AS (
        SELECT coalesce(list(word) FILTER (lang = 'en'), []) AS en, coalesce(list(word) FILTER (lang = 'ru'), []) AS ru
        FROM stop_words
    )
    SELECT id, [word FOR word IN words IF NOT list_contains(en || ru, word)] AS tokens,
        len([word FOR word IN words IF list_contains(en, word)])::INT AS dropped_en,
        len([word FOR word IN words IF list_contains(ru, word)])::INT AS dropped_ru
    FROM (SELECT id, {words("description")} AS words FROM movie_docs), lists"""
