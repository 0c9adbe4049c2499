"""Text analysis for search: a tokenizer followed by a configurable chain of token filters."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    expr,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

from reelindex.functions.literals import sql_in_condition
from reelindex.functions.stemming import stem_english, stem_russian, strip_possessive

# Matches runs of letters, marks, numbers and underscores. As in Unicode word segmentation (UAX #29), a token
# can span a single punctuation mark between two letters ("K.V.R") or two digits ("3.14").
TOKEN_PATTERN = (
    r"(?:\p{L}++(?:['’.:](?=\p{L}))?|\p{N}++(?:[.,;'](?=\p{N}))?|[\p{M}_]++)++"
)

ENGLISH_RUSSIAN_STAGES = (
    "lowercase",
    "english_stop",
    "english_stem",
    "possessive",
    "russian_stop",
    "russian_stem",
)

# The English stop words that search engines use by default. Spark's own list is over five times as long.
ENGLISH_STOP_WORDS = """a an and are as at be but by for if in into is it no not of on or such that the their then there
    these they this to was will with""".split()

_TRANSFORM_STAGES: dict[str, Callable[[Column], Column]] = {
    "lowercase": lower,
    "english_stem": stem_english,
    "possessive": strip_possessive,
    "russian_stem": stem_russian,
}
_STOP_STAGE_LANGUAGES = {"english_stop": "en", "russian_stop": "ru"}


def tokenize(text: Column) -> Column:
    """Split text into an ordered array of raw tokens. Return null for null input."""
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


@dataclass(frozen=True)
class Analyzer:
    """Text analyzer that applies ``stages`` to each token, with ``stop_words`` keyed by language code.

    The supported stages are ``lowercase``, ``english_stop``, ``english_stem``, ``possessive``,
    ``russian_stop`` and ``russian_stem``. Any subset can be used, in any order.
    """

    stages: Sequence[str] = ENGLISH_RUSSIAN_STAGES
    stop_words: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = [
            stage
            for stage in self.stages
            if stage not in _TRANSFORM_STAGES and stage not in _STOP_STAGE_LANGUAGES
        ]
        if unknown:
            raise ValueError(f"unknown analyzer stages: {unknown}")

    @classmethod
    def standard(cls) -> Analyzer:
        """Create an analyzer with all stages, the default English stop words and Spark's Russian stop words."""
        return cls(
            stop_words={
                "en": ENGLISH_STOP_WORDS,
                "ru": StopWordsRemover.loadDefaultStopWords("russian"),
            }
        )

    @classmethod
    def from_table(
        cls, stop_words_df: DataFrame, stages: Sequence[str] = ENGLISH_RUSSIAN_STAGES
    ) -> Analyzer:
        """Create an analyzer from a ``(word, lang)`` stop word table. The words become literals in query plans."""
        supported_df = stop_words_df.filter(
            col("lang").isin(*_STOP_STAGE_LANGUAGES.values())
        )
        rows = supported_df.select("word", "lang").collect()
        by_language = {
            lang: sorted(row.word for row in rows if row.lang == lang)
            for lang in _STOP_STAGE_LANGUAGES.values()
        }
        return cls(stages, by_language)

    def stop_words_of(self, stage: str) -> Sequence[str]:
        """Return the stop words that a stage removes, or an empty sequence if it is not a stop word filter."""
        return self.stop_words.get(_STOP_STAGE_LANGUAGES.get(stage), ())

    def is_stop_word(self, word_expr: str, lang: str) -> str:
        """Build a SQL predicate that tests whether the column or variable ``word_expr`` is a stop word in ``lang``."""
        return sql_in_condition(word_expr, self.stop_words.get(lang, ()))

    def slots(self, text: Column) -> Column:
        """Return one term per token, with nulls in place of stop words to preserve positions."""
        return self._run_stages(tokenize(text))

    def terms(self, text: Column) -> Column:
        """Return the analyzed terms in order, with stop words removed."""
        return F.filter(self.slots(text), lambda term: term.isNotNull())

    def term(self, token: Column) -> Column:
        """Analyze a single token and return its term, or null if it is filtered out."""
        return self._run_stages(array(token))[0]

    def _run_stages(self, tokens: Column) -> Column:
        # Use one ``transform`` per stage to bind the token to a lambda variable. Nesting the stages directly
        # would duplicate each stage's expression wherever the next stage references its input.
        for stage in self.stages:
            if stage in _STOP_STAGE_LANGUAGES:
                nullify_stop_word = expr(
                    f"word -> if({self.is_stop_word('word', _STOP_STAGE_LANGUAGES[stage])}, NULL, word)"
                )
                tokens = call_function("transform", tokens, nullify_stop_word)
            else:
                tokens = transform(tokens, _TRANSFORM_STAGES[stage])
        return tokens


LOWERCASE_ANALYZER = Analyzer(stages=("lowercase",))
