"""Edit distances for fuzzy search. An edit is an insertion, deletion, substitution or adjacent transposition."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, length, when

MAX_EDITS = 2

# Join keys are built from a prefix of this length, which bounds the number of keys per word.
_KEY_LENGTH = 7


def allowed_edits(word: Column) -> Column:
    """Return the maximum edit distance for a word: 0 for up to two characters, 1 for up to five, otherwise 2."""
    return when(length(word) <= 2, 0).when(length(word) <= 5, 1).otherwise(MAX_EDITS)


def edit_distance(left: Column, right: Column) -> Column:
    """Compute the optimal string alignment distance between two words, or null if it exceeds ``MAX_EDITS``.

    The words must not contain spaces. Spark's ``levenshtein`` counts a transposition as two edits, so
    a regex checks for transpositions wherever they could bring a pair within the threshold.
    """
    levenshtein = F.levenshtein(left, right, 2 * MAX_EDITS)
    pair = concat_ws(" ", left, right)
    distance = when(levenshtein < 0, None).when(levenshtein == 0, 0)
    for edits in range(1, MAX_EDITS + 1):
        is_match = levenshtein == edits
        for transpositions in filter(any, product([False, True], repeat=edits)):
            is_match |= (levenshtein <= edits + sum(transpositions)) & pair.rlike(
                _alignment_pattern(transpositions)
            )
        distance = distance.when(is_match, edits)
    return distance


def deletion_join_keys(word_column: str, max_edits: int) -> Column:
    """Generate join keys such that any two words within ``max_edits`` of each other share at least one.

    Such words can be made equal by deleting at most ``max_edits`` characters from each (Mor and Fraenkel
    1982), and the same holds for their prefixes. The keys only generate candidate pairs, which
    ``edit_distance`` then verifies on the full words.
    """
    positions = range(1, _KEY_LENGTH + 1)
    keys = []
    for deleted in (
        combo
        for count in range(max_edits + 1)
        for combo in combinations(positions, count)
    ):
        spans = zip((0, *deleted), (*deleted, _KEY_LENGTH + 1))
        substrings = (
            f"substr(`{word_column}`, {start + 1}, {end - start - 1})"
            for start, end in spans
            if end > start + 1
        )
        keys.append(f"concat({', '.join(substrings)})")
    return expr(f"array_distinct(array({', '.join(keys)}))")


def _alignment_pattern(transpositions: tuple[bool, ...]) -> str:
    """Build a regex for a word pair that differs by one edit per flag: a transposition if true, else any other edit."""
    left = r"(?<same>\S*)(?=\S* \k<same>)"
    right = r"\k<same>"
    for i, is_transposition in enumerate(transpositions):
        left += rf"(?<a{i}>\S)(?<b{i}>\S)" if is_transposition else r"\S?"
        right += rf"\k<b{i}>\k<a{i}>" if is_transposition else r"\S?"
        left += rf"(?<same{i}>\S*)"
        right += rf"\k<same{i}>"
    return f"^{left} {right}$"
