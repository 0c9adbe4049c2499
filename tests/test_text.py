"""Tests for tokenization, stemming and edit distance, using known examples and generated words."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import col

from reelindex.functions.analysis import LOWERCASE_ANALYZER, Analyzer
from reelindex.functions.spelling import edit_distance
from reelindex.functions.stemming import stem_english, stem_russian
from reelindex.search.fuzzy import expand_terms
from tests import stemmers
from tests.plain_search import alignment_distance, expand_term, tokens
from tests.support import assert_same_rows, create_df


def apply_to_texts(spark, column_fn, texts):
    df = create_df(spark, "text string", [(text,) for text in texts]).repartition(4)
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_standard_analyzer_produces_expected_terms(spark):
    expected = {
        "N//A": ["n"],
        "the camp from a hill": ["camp", "from", "hill"],
        "caresses ponies camping relational": ["caress", "poni", "camp", "relat"],
        "Lucas's sci-fi 3.14 K.V.R. tv_show": [
            "lucas'",
            "sci",
            "fi",
            "3.14",
            "k.v.r",
            "tv_show",
        ],
        "Книги и фильмы": ["книг", "фильм"],
        "верностью вернувшись": ["верност", "вернувш"],
        " ?! ": [],
        None: None,
    }
    assert apply_to_texts(spark, Analyzer.standard().terms, expected) == expected


def test_analyzer_stage_order_is_configurable(spark):
    analyzer = Analyzer(
        ["lowercase", "possessive", "english_stop", "english_stem"],
        {"en": ["it", "don't", "\\"]},
    )
    assert apply_to_texts(spark, analyzer.slots, ["It's Lucas's, don't"]).popitem()[
        1
    ] == [None, "luca", None]
    with pytest.raises(ValueError, match="french_stem"):
        Analyzer(["french_stem"])


def test_tokenizer_matches_reference_on_random_text_and_very_long_token(spark):
    rng = random.Random(1)
    texts = {
        "".join(rng.choices("aZяİΣ𝐀1½𝟏_́'’.:,; -\n😀", k=12)) for _ in range(3000)
    } | {"a." * 50_000}
    assert apply_to_texts(spark, LOWERCASE_ANALYZER.terms, texts) == {
        text: tokens(text) for text in texts
    }


def test_english_stemmer_matches_porter_paper_examples(spark):
    examples = """ties>ti cats>cat feed>feed agreed>agre plastered>plaster bled>bled motoring>motor sing>sing
        conflated>conflat troubled>troubl sized>size hopping>hop falling>fall fizzed>fizz filing>file
        happy>happi sky>sky
        rational>ration vietnamization>vietnam sensibiliti>sensibl triplicate>triplic replacement>replac adoption>adopt
        probate>probat rate>rate cease>ceas controll>control roll>roll generalizations>gener oscillators>oscil is>is"""
    expected = dict(example.split(">") for example in examples.split())
    assert apply_to_texts(spark, stem_english, expected) == expected


def test_english_stemmer_matches_reference_on_stem_suffix_combinations(spark):
    stems = ["", *"r a y by ay hop hopp fil tax roll toy adopt control café b2".split()]
    suffixes = [
        "",
        "e",
        "ee",
        "at",
        "bl",
        "iz",
        *stemmers.STEP_2,
        *stemmers.STEP_3,
        *stemmers.STEP_4,
    ]
    endings = [
        "",
        "s",
        "es",
        "ed",
        "d",
        "ing",
        "ings",
        "y",
        "ly",
        "ity",
        "ness",
        "ization",
        "ion",
        "'s",
    ]
    words = set(map("".join, product(stems, suffixes, endings)))
    assert apply_to_texts(spark, stem_english, words) == {
        word: stemmers.porter_stem(word) for word in words
    }


def test_russian_stemmer_matches_reference_on_stem_suffix_combinations(spark):
    stems = [
        "",
        "зл",
        "зна",
        "ёж",
        "чита",
        "верн",
        "важнейш",
        "длиннейш",
        "осторожност",
        "злост",
        "бегущ",
        "читавш",
    ]
    suffix_classes = (
        stemmers.GERUND_SUFFIXES,
        stemmers.ADJECTIVE_SUFFIXES,
        stemmers.PARTICIPLE_SUFFIXES,
        stemmers.VERB_SUFFIXES,
        stemmers.NOUN_SUFFIXES,
    )
    suffixes = [
        "",
        *(suffix for groups in suffix_classes for group in groups for suffix in group),
    ]
    words = set(map("".join, product(stems, suffixes, ["", "ся", "сь", "ий", "и"])))
    assert apply_to_texts(spark, stem_russian, words) == {
        word: stemmers.snowball_russian_stem(word) for word in words
    }


def test_edit_distance_matches_reference_on_short_words(spark):
    words = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("aя𝐀", repeat=length)
    ]
    pairs = random.Random(2).sample(list(product(words, words)), 20_000) + [
        ("ca", "abc"),
        ("abcdefgh", "bacdefhg"),
    ]
    pairs_df = create_df(spark, "one string, other string", pairs).repartition(4)
    for left, right, distance in pairs_df.select(
        "*", edit_distance(col("one"), col("other"))
    ).collect():
        reference_distance = alignment_distance(left, right)
        assert distance == (reference_distance if reference_distance <= 2 else None), (
            left,
            right,
        )


def test_fuzzy_expansion_matches_reference_for_all_term_lengths(spark):
    rng = random.Random(3)
    words = sorted(
        {
            "".join(rng.choices("abя", weights=[5, 3, 1], k=rng.randint(1, 11)))
            for _ in range(1500)
        }
    )
    query_terms = rng.sample(words, 40)
    expected = [
        dict(
            field="title", query_term=query_term, term=term, edits=edits, weight=weight
        )
        for query_term in query_terms
        for term, edits, weight in expand_term(query_term, words)
    ]
    vocabulary_df = create_df(
        spark,
        "field string, term string",
        [("title", word) for word in words] + [("other", query_terms[0])],
    )
    query_terms_df = create_df(
        spark,
        "field string, query_term string",
        [("title", word) for word in query_terms],
    )
    assert_same_rows(expand_terms(vocabulary_df, query_terms_df), expected)
