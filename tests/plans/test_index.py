"""Test stem dictionaries, postings and index statistics against a brute-force reference index."""

from collections import Counter

from reelindex.catalogue import FILM_SEARCH_MAPPING
from reelindex.plans import analysis, index, streams
from reelindex.plans.streams_sql import STREAM_SYNC
from reelindex.plans.sync_sql import INCREMENTAL_SYNC
from tests.plain_search import plain_index, tokens, strip_possessive
from tests.stemmers import porter_stem, snowball_russian_stem
from tests.support import assert_same_rows


def tokenize_documents(catalogue):
    return [
        tokens(row["title"]) + tokens(row["description"])
        for row in catalogue.rows("movie_docs")
    ]


def count_words(catalogue):
    return Counter(word for words in tokenize_documents(catalogue) for word in words)


def frequencies(reference):
    return [
        dict(field=field, term=term, df=reference.df[field][term], total_tf=count)
        for field in FILM_SEARCH_MAPPING.top_level
        for term, count in reference.occurrences(field).items()
    ]


def test_english_stem_dictionary(spark, catalogue):
    expected = [
        dict(
            token=word,
            stem=porter_stem(word),
            term=strip_possessive(porter_stem(word)),
            occurrences=count,
        )
        for word, count in count_words(catalogue).items()
        if word not in plain_index(catalogue).analyzer.english
    ]
    assert_same_rows(
        analysis.stem_english_vocabulary(spark, catalogue.folder), expected
    )


def test_russian_stem_dictionary(spark, catalogue):
    expected = [
        dict(token=word, stem=snowball_russian_stem(word), occurrences=count)
        for word, count in count_words(catalogue).items()
        if any("Ѐ" <= letter <= "ӿ" for letter in word)
        and word not in plain_index(catalogue).analyzer.russian
    ]
    assert_same_rows(
        analysis.stem_russian_vocabulary(spark, catalogue.folder), expected
    )


def test_impact_of_stripping_possessives_first(spark, catalogue):
    analyzer = plain_index(catalogue).analyzer

    def get_new_term(token):
        word = strip_possessive(token)
        return (
            None
            if word in analyzer.english or porter_stem(word) in analyzer.russian
            else snowball_russian_stem(porter_stem(word))
        )

    doc_frequencies = Counter(
        word for words in tokenize_documents(catalogue) for word in set(words)
    )
    expected = [
        dict(
            token=word,
            old_term=analyzer.term(word),
            new_term=get_new_term(word),
            documents=count,
        )
        for word, count in doc_frequencies.items()
        if analyzer.term(word) != get_new_term(word)
    ]
    assert_same_rows(analysis.analyzer_change_impact(spark, catalogue.folder), expected)


def test_stored_postings(spark, catalogue):
    assert_same_rows(
        index.build_search_index(spark, catalogue.folder),
        plain_index(catalogue).postings(),
    )


def test_refreshed_index_matches_full_rebuild(spark, catalogue):
    reference = plain_index(catalogue, INCREMENTAL_SYNC)
    expected = [
        {**posting, "df": reference.df[posting["field"]][posting["term"]]}
        for posting in reference.postings()
    ]
    assert_same_rows(index.refresh_search_index(spark, catalogue.folder), expected)


def test_streaming_statistics_match_full_rebuild(spark, catalogue):
    expected = frequencies(plain_index(catalogue, STREAM_SYNC))
    assert_same_rows(streams.stream_search_index(spark, catalogue.folder), expected)


def test_term_statistics(spark, catalogue):
    reference = plain_index(catalogue)
    expected = [
        {**row, "idf": reference.idf(row["field"], row["term"])}
        for row in frequencies(reference)
    ]
    assert_same_rows(index.term_statistics(spark, catalogue.folder), expected)


def test_field_statistics(spark, catalogue):
    reference = plain_index(catalogue)
    expected = [
        dict(
            field=field,
            units=len(units),
            total_terms=reference.occurrences(field).total(),
            distinct_terms=len(reference.df[field]),
            max_length=max(term_counts.total() for term_counts in units.values()),
            mean_length=reference.mean_dl[field],
        )
        for field, units in reference.units.items()
        if units
    ]
    assert_same_rows(index.field_statistics(spark, catalogue.folder), expected)
