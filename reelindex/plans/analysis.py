"""Jobs that show the output of each text analyzer stage on the document collection."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from reelindex.catalogue import FILM_SEARCH_MAPPING
from reelindex.functions.analysis import LOWERCASE_ANALYZER
from reelindex.functions.stemming import stem_english, stem_russian, strip_possessive
from reelindex.operators.frames import repartition_if_small
from reelindex.plans.inputs import load_catalogue_analyzer, table
from reelindex.search.postings import explode_tokens

POSSESSIVES_FIRST = (
    "lowercase",
    "possessive",
    "english_stop",
    "english_stem",
    "russian_stop",
    "russian_stem",
)


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all eleven text fields into lowercase tokens with their positions."""
    tokens = explode_tokens(
        table(spark, data_dir, "movie_docs"),
        FILM_SEARCH_MAPPING.text_fields,
        LOWERCASE_ANALYZER,
    )
    return tokens.withColumnRenamed("term", "token")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English and Russian stop words from each description, and count the tokens removed per language."""
    analyzer = load_catalogue_analyzer(spark, data_dir)
    return (
        repartition_if_small(table(spark, data_dir, "movie_docs"), "id")
        .withColumn("words", LOWERCASE_ANALYZER.slots(coalesce("description", lit(""))))
        .withColumn(
            "not_english",
            expr(f"filter(words, word -> NOT {analyzer.is_stop_word('word', 'en')})"),
        )
        .withColumn(
            "tokens",
            expr(
                f"filter(not_english, word -> NOT {analyzer.is_stop_word('word', 'ru')})"
            ),
        )
        .selectExpr(
            "id",
            "tokens",
            "size(words) - size(not_english) AS dropped_en",
            "size(not_english) - size(tokens) AS dropped_ru",
        )
    )


def stem_english_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the English stem dictionary: each title and description token with its stem and final term."""
    is_stop_word = expr(
        load_catalogue_analyzer(spark, data_dir).is_stop_word("token", "en")
    )
    vocabulary = _vocabulary(spark, data_dir).filter(~is_stop_word)
    stems = vocabulary.withColumn("stem", stem_english(col("token")))
    return stems.select(
        "token", "stem", strip_possessive(col("stem")).alias("term"), "occurrences"
    )


def stem_russian_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Russian stem dictionary: each Cyrillic title and description token with its stem."""
    token = col("token")
    is_stop_word = expr(
        load_catalogue_analyzer(spark, data_dir).is_stop_word("token", "ru")
    )
    vocabulary = _vocabulary(spark, data_dir).filter(
        token.rlike(r"\p{InCyrillic}") & ~is_stop_word
    )
    return vocabulary.select("token", stem_russian(token).alias("stem"), "occurrences")


def analyzer_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens whose term would change if possessives were stripped before stemming instead of after."""
    current = load_catalogue_analyzer(spark, data_dir)
    proposed = replace(current, stages=POSSESSIVES_FIRST)
    terms = struct(
        current.term(col("token")).alias("old_term"),
        proposed.term(col("token")).alias("new_term"),
    )
    comparison = _vocabulary(spark, data_dir).select(
        "token", inline(array(terms)), "documents"
    )
    return comparison.filter(~col("old_term").eqNullSafe(col("new_term")))


def _vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lowercase title and description ``token`` with its ``occurrences`` and ``documents`` counts."""
    documents = repartition_if_small(table(spark, data_dir, "movie_docs"), "id")
    tokens = explode(LOWERCASE_ANALYZER.slots(concat_ws(" ", "title", "description")))
    token_counts = (
        documents.select("id", tokens.alias("token")).groupBy("id", "token").count()
    )
    return token_counts.groupBy("token").agg(
        F.sum("count").alias("occurrences"), count("*").alias("documents")
    )
