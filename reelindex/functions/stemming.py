"""English and Russian stemmers implemented as chains of ``regexp_replace``.

Both operate on the reversed word. This moves the suffix to the start, where an anchored pattern is
tried only once, and turns conditions on the remaining stem into lookaheads. Stemming is therefore
cheap enough to run on every token in place, without shuffling tokens by word.

The input must be a single lowercase token.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    reverse,
    substring,
    when,
)

RewriteRule = tuple[str, str]


def _vowel_lookahead(vowels: str) -> str:
    return f"(?=[^{vowels}]*+[{vowels}])"


def _measure_lookahead(threshold: int, vowels: str) -> str:
    """Build a lookahead asserting that the stem's measure (its vowel-consonant sequence count) exceeds ``threshold``."""
    return "(?=" + f"[{vowels}]*+[^{vowels}]++[{vowels}]" * (threshold + 1) + ")"


def _apply_rewrites(reversed_word: Column, rewrites: list[RewriteRule]) -> Column:
    for pattern, replacement in rewrites:
        reversed_word = regexp_replace(reversed_word, f"^(?:{pattern})", replacement)
    return reversed_word


def _combine_removals(*patterns: str) -> RewriteRule:
    """Combine consecutive removal-only steps into a single regex pass."""
    return "".join(f"(?:{pattern})?" for pattern in patterns), ""


# The suffix tables of steps 2 to 4 in Porter, "An algorithm for suffix stripping" (1980), with the
# author's later amendments for "bli" and "logi".
_PORTER_STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
_PORTER_STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_PORTER_STEP_4 = "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()

_ENGLISH_VOWELS = "aeiouy"
# Placeholder for a "y" that acts as a consonant. This character never occurs in a token.
_CONSONANT_Y = "#"


def _longest_suffix_rewrites(
    rules: Mapping[str, str], condition: str
) -> list[RewriteRule]:
    """Build rewrites that replace the longest matching suffix in ``rules`` if the stem satisfies ``condition``.

    Each rule strips some letters and may append others. Rules that append the same letters share a
    pattern. Appending rules run first: they leave a final "e", which no other rule in the step matches.
    """
    patterns = defaultdict(list)
    for suffix, replacement in rules.items():
        common_len = len(commonprefix([suffix, replacement]))
        extensions = (
            other.removesuffix(suffix)
            for other in rules
            if other != suffix and other.endswith(suffix)
        )
        longest_match_guard = "".join(
            f"(?!{extension[::-1]})" for extension in extensions
        )
        patterns[replacement[common_len:]].append(
            f"{suffix[common_len:][::-1]}(?={suffix[:common_len][::-1]}{longest_match_guard}{condition})"
        )
    return [
        ("|".join(patterns[appended]), appended[::-1])
        for appended in sorted(patterns, key=len, reverse=True)
    ]


def _build_porter_rewrites() -> tuple[list[RewriteRule], list[RewriteRule]]:
    """Build the Porter rewrites for inflectional suffixes (step 1) and derivational suffixes (steps 2 to 5)."""
    vowels = _ENGLISH_VOWELS
    has_vowel = _vowel_lookahead(vowels)
    measure_gt_0 = _measure_lookahead(0, vowels)
    measure_gt_1 = _measure_lookahead(1, vowels)
    short_stem = f"[^{vowels}wx{_CONSONANT_Y}][{vowels}][^{vowels}]++$"
    ed_or_ing = f"(?:de(?!e)|gni){has_vowel}"
    inflection_rules = [
        # -sses, -ies and a single -s.
        ("se(?=ss|i)|s(?!s)", ""),
        # -eed, and -ed or -ing where the final "e" is restored: after -at, -bl, -iz or a short stem.
        (f"de(?=e{measure_gt_0})|{ed_or_ing}(?=ta|lb|zi|{short_stem})", "e"),
        # Any other -ed or -ing, also undoubling the preceding consonant.
        (rf"{ed_or_ing}(?:([^{vowels}lsz])(?=\1))?", ""),
        (f"[y{_CONSONANT_Y}]{has_vowel}", "i"),
    ]

    ion_only_after_s_or_t = "(?:(?<!noi)|(?=[st]))"
    *step_2_appending, (step_2, _) = _longest_suffix_rewrites(
        _PORTER_STEP_2, measure_gt_0
    )
    [(step_3, _)] = _longest_suffix_rewrites(_PORTER_STEP_3, measure_gt_0)
    [(step_4, _)] = _longest_suffix_rewrites(
        dict.fromkeys(_PORTER_STEP_4, ""), ion_only_after_s_or_t + measure_gt_1
    )
    final_e = f"e{measure_gt_0}(?!{short_stem})"
    double_l = f"l(?=l){measure_gt_1}"
    return inflection_rules, [
        *step_2_appending,
        _combine_removals(step_2, step_3, step_4, final_e, double_l),
    ]


def stem_english(word: Column) -> Column:
    """Return the Porter stem of a word. Words of up to two characters and words in other scripts are unchanged."""
    inflection_rules, derivation_rules = _build_porter_rewrites()
    last_letter = substring(word, -1, 1)
    y_marked = regexp_replace(word, f"(^|[{_ENGLISH_VOWELS}])y", f"$1{_CONSONANT_Y}")
    reversed_word = reverse(when(word.contains("y"), y_marked).otherwise(word))
    uninflected = when(
        lit("sdgy").contains(last_letter),
        _apply_rewrites(reversed_word, inflection_rules),
    ).otherwise(reversed_word)
    stem = replace(
        reverse(_apply_rewrites(uninflected, derivation_rules)),
        lit(_CONSONANT_Y),
        lit("y"),
    )
    # Fast path: skip the regexes when no rule can match the ending, which is true of most words.
    suffixes = ("ed", "ing", "ll", *_PORTER_STEP_2, *_PORTER_STEP_3, *_PORTER_STEP_4)
    known_endings = lit(" ".join(sorted({suffix[-2:] for suffix in suffixes})))
    may_change = lit("esy").contains(last_letter) | known_endings.contains(
        substring(word, -2, 2)
    )
    return when(may_change & (length(word) > 2), stem).otherwise(word)


def strip_possessive(word: Column) -> Column:
    """Remove a trailing ``'s`` or ``’s`` from a word."""
    return when(
        word.endswith("'s") | word.endswith("’s"), left(word, length(word) - 2)
    ).otherwise(word)


# Suffix classes from the published Snowball stemming algorithm for Russian. Suffixes in the
# ``_AFTER_A`` classes match only after "а" or "я", which is not removed.
_RUSSIAN_VOWELS = "аеиоуыэюя"
_GERUND_AFTER_A = "в вши вшись"
_GERUND = "ив ивши ившись ыв ывши ывшись"
_ADJECTIVE = "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею"
_PARTICIPLE_AFTER_A = "ем нн вш ющ щ"
_PARTICIPLE = "ивш ывш ующ"
_REFLEXIVE = "ся сь"
_VERB_AFTER_A = "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно"
_VERB = "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены ить ыть ишь ую ю"
_NOUN = "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь ию ью ю ия ья я"
_SUPERLATIVE = "ейш ейше"
_DERIVATIONAL = "ост ость"


def _russian_suffix_pattern(suffixes: str, suffixes_after_a: str = "") -> str:
    """Build a regex for the longest matching suffix in the RV region (after the word's first vowel)."""
    preceded_by = {
        **dict.fromkeys(suffixes.split(), ""),
        **dict.fromkeys(suffixes_after_a.split(), "[ая]"),
    }
    alternatives = (
        (
            f"{suffix[::-1]}(?={preceded_by[suffix]}{_vowel_lookahead(_RUSSIAN_VOWELS)})"
            if preceded_by[suffix]
            else suffix[::-1]
        )
        for suffix in sorted(preceded_by, key=len, reverse=True)
    )
    return f"(?:(?:{'|'.join(alternatives)}){_vowel_lookahead(_RUSSIAN_VOWELS)})"


def _build_russian_rewrite() -> RewriteRule:
    """Combine the four steps of the Snowball Russian algorithm into one rewrite rule."""
    gerund = _russian_suffix_pattern(_GERUND, _GERUND_AFTER_A)
    adjectival = f"{_russian_suffix_pattern(_ADJECTIVE)}{_russian_suffix_pattern(_PARTICIPLE, _PARTICIPLE_AFTER_A)}?"
    verb = _russian_suffix_pattern(_VERB, _VERB_AFTER_A)
    double_n = f"(?:н(?=н{_vowel_lookahead(_RUSSIAN_VOWELS)}))"
    return _combine_removals(
        f"{gerund}|{_russian_suffix_pattern(_REFLEXIVE)}?(?:{adjectival}|{verb}|{_russian_suffix_pattern(_NOUN)})?",
        _russian_suffix_pattern("и"),
        _russian_suffix_pattern(_DERIVATIONAL) + _measure_lookahead(1, _RUSSIAN_VOWELS),
        f"{_russian_suffix_pattern(_SUPERLATIVE)}{double_n}?|{double_n}|{_russian_suffix_pattern('ь')}",
    )


def stem_russian(word: Column) -> Column:
    """Return the Snowball stem of a Russian word. "ё" is not normalized, and other scripts are unchanged."""
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, word).otherwise(
        reverse(_apply_rewrites(reverse(word), [_build_russian_rewrite()]))
    )
