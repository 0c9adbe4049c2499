"""Pure-Python reference stemmers that follow the published algorithms, used to verify the Spark implementations."""

STEP_2 = dict(
    pair.split(">")
    for pair in """ational>ate tional>tion enci>ence anci>ance izer>ize bli>ble alli>al entli>ent eli>e ousli>ous
    ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble
    logi>log""".split()
)
STEP_3 = dict(
    pair.split(">")
    for pair in "icate>ic ative> alize>al iciti>ic ical>ic ful> ness>".split()
)
STEP_4 = "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()


def _shape(word):
    """Return the word's consonant-vowel pattern, with "v" for each vowel and "c" for each consonant."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _compute_measure(stem):
    return _shape(stem).count("vc")


def _ends_with_cvc(stem):
    return _shape(stem).endswith("cvc") and stem[-1] not in "wxy"


def _split_longest_suffix(word, suffixes):
    suffix = max(
        (suffix for suffix in suffixes if word.endswith(suffix)), key=len, default=""
    )
    return word[: len(word) - len(suffix)], suffix


def _strip_inflection(word):
    stem, suffix = _split_longest_suffix(word, ["eed", "ed", "ing"])
    if suffix == "eed":
        return stem + "ee" if _compute_measure(stem) else word
    if not suffix or "v" not in _shape(stem):
        return word
    if stem.endswith(("at", "bl", "iz")):
        return stem + "e"
    if _shape(stem).endswith("cc") and stem[-1] == stem[-2]:
        return stem if stem[-1] in "lsz" else stem[:-1]
    return stem + "e" if _compute_measure(stem) == 1 and _ends_with_cvc(stem) else stem


def porter_stem(word):
    if len(word) <= 2:
        return word
    plural_rules = {"sses": "ss", "ies": "i", "ss": "ss", "s": "", "": ""}
    stem, suffix = _split_longest_suffix(word, plural_rules)
    word = _strip_inflection(stem + plural_rules[suffix])
    if word.endswith("y") and "v" in _shape(word[:-1]):
        word = word[:-1] + "i"
    for rules in (STEP_2, STEP_3):
        stem, suffix = _split_longest_suffix(word, rules)
        if suffix and _compute_measure(stem) > 0:
            word = stem + rules[suffix]
    stem, suffix = _split_longest_suffix(word, STEP_4)
    if _compute_measure(stem) > 1 and (suffix != "ion" or stem.endswith(("s", "t"))):
        word = stem
    stem = word[:-1]
    if word.endswith("e") and (
        _compute_measure(stem) > 1
        or (_compute_measure(stem) == 1 and not _ends_with_cvc(stem))
    ):
        word = stem
    return word[:-1] if word.endswith("ll") and _compute_measure(word) > 1 else word


VOWELS = "аеиоуыэюя"
GERUND_SUFFIXES = ("в вши вшись".split(), "ив ивши ившись ыв ывши ывшись".split())
ADJECTIVE_SUFFIXES = (
    [],
    "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею".split(),
)
PARTICIPLE_SUFFIXES = ("ем нн вш ющ щ".split(), "ивш ывш ующ".split())
REFLEXIVE_SUFFIXES = ([], ["ся", "сь"])
VERB_SUFFIXES = (
    "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно".split(),
    "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены ить ыть ишь ую ю".split(),
)
NOUN_SUFFIXES = (
    [],
    """а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь ию ью ю ия ья
    я""".split(),
)
SUPERLATIVE_SUFFIXES = ([], ["ейш", "ейше"])
DERIVATIONAL_SUFFIXES = ["ост", "ость"]


def _strip_longest_suffix(region, suffix_class):
    """Return the region without its longest suffix from the class, or None if the class does not apply."""
    after_a_or_ya, unconditional = suffix_class
    stem, suffix = _split_longest_suffix(region, after_a_or_ya + unconditional)
    return (
        stem
        if suffix in unconditional or (suffix and stem.endswith(("а", "я")))
        else None
    )


def _first_not_none(*values):
    return next(value for value in values if value is not None)


def _find_next_region_start(word, start):
    boundaries = (
        i + 1
        for i in range(start + 1, len(word))
        if word[i] not in VOWELS and word[i - 1] in VOWELS
    )
    return next(boundaries, len(word))


def snowball_russian_stem(word):
    rv_start = next(
        (i + 1 for i, letter in enumerate(word) if letter in VOWELS), len(word)
    )
    r2_start = _find_next_region_start(word, _find_next_region_start(word, 0))
    prefix, region = word[:rv_start], word[rv_start:]

    non_reflexive = _first_not_none(
        _strip_longest_suffix(region, REFLEXIVE_SUFFIXES), region
    )
    adjectival_stem = _strip_longest_suffix(non_reflexive, ADJECTIVE_SUFFIXES)
    if adjectival_stem is not None:
        adjectival_stem = _first_not_none(
            _strip_longest_suffix(adjectival_stem, PARTICIPLE_SUFFIXES), adjectival_stem
        )
    region = _first_not_none(
        _strip_longest_suffix(region, GERUND_SUFFIXES),
        adjectival_stem,
        _strip_longest_suffix(non_reflexive, VERB_SUFFIXES),
        _strip_longest_suffix(non_reflexive, NOUN_SUFFIXES),
        non_reflexive,
    )

    region = region.removesuffix("и")
    stem, _ = _split_longest_suffix(region, DERIVATIONAL_SUFFIXES)
    if rv_start + len(stem) >= r2_start:
        region = stem
    if region.endswith("ь"):
        return prefix + region[:-1]
    region = _first_not_none(
        _strip_longest_suffix(region, SUPERLATIVE_SUFFIXES), region
    )
    return prefix + (region[:-1] if region.endswith("нн") else region)
