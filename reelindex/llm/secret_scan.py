"""Detect and redact credentials using only built-in Spark functions, with no shuffle.

Three regexes match secrets with a known format. Other secrets are detected by entropy: a window slides
over every long run of a character class, and the run is flagged wherever the window's Shannon entropy
reaches the class's threshold. Each step updates two counts and a running sum instead of recounting the
window. An allowlist suppresses false positives.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    flatten,
    get,
    instr,
    length,
    lit,
    overlay,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from reelindex.llm.corpus import prepare_texts, unique_column_name, text_or_empty
from reelindex.llm.expressions import (
    merge_spans,
    let,
    find_match_spans,
    replace_spans,
    stretch,
)
from reelindex.operators.frames import with_optimizer_barrier

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "entropy")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_LONG_HEX_PATTERN = "[0-9a-f]{24,}"
# Entropy is summed in fixed point with this resolution, so rounding error doesn't accumulate along a run.
_FIXED_POINT_UNIT = 1e-9
# Long runs are scanned in chunks of this many windows to keep the aggregation state small.
_WINDOWS_PER_CHUNK = 1024


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet to scan. A ``window`` with at least ``min_bits`` of entropy per character is a secret."""

    alphabet: str
    window: int
    min_bits: float

    def __post_init__(self) -> None:
        if not self.alphabet.isascii() or not 0 < self.window < 256:
            raise ValueError("a class has ASCII characters and a window of 1 to 255")

    @property
    def pattern(self) -> str:
        """Regex matching a run of at least ``window`` characters from the alphabet."""
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"


# Each threshold is about three standard deviations below the entropy of a random window.
HEXADECIMAL = CharacterClass(string.hexdigits, 24, 3.0)
ALPHANUMERIC = CharacterClass(string.digits + string.ascii_letters, 20, 3.55)
BASE64 = CharacterClass(string.digits + string.ascii_letters + "+/_-", 32, 4.2)

# High-entropy strings that are not credentials.
ALLOWLIST_PATTERNS = (
    # Words, numbers, slugs and paths: no digit next to a letter, and no uppercase letter after a lowercase one.
    r"^(?!.*(?:[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]))",
    # Camel-case identifiers, optionally with a version number.
    r"^[a-z]*+(?:[A-Z]{1,4}[a-z]{2,}+[0-9]{0,4}+[_/-]?+){2,20}+$",
    # UUIDs and subresource integrity digests.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:256|384|512)-",
    # Placeholders and alphabets.
    r"(?i:example|placeholder|abcdefghijklmnop)",
)


@dataclass(frozen=True)
class SecretRules:
    """Character classes and allowlist for entropy-based detection.

    Attributes:
        classes: The character classes to scan, each with its own window size and threshold.
        allowed: Allowlist regexes. A candidate (a maximal run of characters from any class) that contains
            a match is skipped, as is a single-class run that contains one. The allowlist never applies
            to the three regex detectors.
    """

    classes: Sequence[CharacterClass] = (HEXADECIMAL, ALPHANUMERIC, BASE64)
    allowed: Sequence[str] = ALLOWLIST_PATTERNS


def find_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` for every row, including duplicates and rows with a null id.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``secret_start``, which
    for an assignment is where the value begins. Spans are sorted by start, then in ``SECRET_KINDS`` order.
    Spans of different kinds may overlap:

    - ``assign``: a password, secret, token or API key assigned a value of at least six characters.
    - ``access``: ``AKIA`` followed by at least sixteen uppercase letters or digits.
    - ``hex``: at least 24 lowercase hexadecimal digits.
    - ``entropy``: a range covered by windows that reach the entropy threshold of their class.

    Null or empty text has no spans. Other columns are ignored, and empty input returns no rows.
    """
    return prepare_texts(docs).select(
        "doc_id",
        with_optimizer_barrier(_find_secret_spans(col("text"), rules)).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace every secret with ``mask``, using a single mask for overlapping secrets.

    All rows and columns are preserved. If there is an ``n_chars`` column, it is updated for redacted rows.
    All other rows are unchanged, including those with null text.
    """
    spans_col = unique_column_name(docs, "spans")
    redacted_col = unique_column_name(docs, "masked")
    secret_spans = transform(
        spans_col, lambda span: stretch(span["secret_start"], span["end"])
    )
    redacted = when(
        size(spans_col) > 0, replace_spans(text_or_empty(), secret_spans, mask)
    )
    scanned = docs.withColumn(
        spans_col, with_optimizer_barrier(_find_secret_spans(text_or_empty(), rules))
    )
    updates = {"text": coalesce(redacted_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(
            length(redacted_col).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return (
        scanned.withColumn(redacted_col, with_optimizer_barrier(redacted))
        .withColumns(updates)
        .drop(spans_col, redacted_col)
    )


def _find_secret_spans(text: Column, rules: SecretRules) -> Column:
    def find_pattern_spans(kind: str, pattern: str) -> Column:
        return transform(
            find_match_spans(text, pattern),
            lambda match: _build_span(kind, match["start"], match["end"]),
        )

    def build_assignment_span(match: Column) -> Column:
        value = regexp_extract(match["match"], _ASSIGNMENT_PATTERN, 2)
        return _build_span(
            "assign", match["start"], match["end"], match["end"] - length(value)
        )

    assignments = transform(
        find_match_spans(text, _ASSIGNMENT_PATTERN), build_assignment_span
    )
    spans = concat(
        F.filter(
            assignments,
            lambda span: span["end"] - span["secret_start"]
            >= _MIN_ASSIGNED_VALUE_LENGTH,
        ),
        find_pattern_spans("access", _ACCESS_KEY_PATTERN),
        find_pattern_spans("hex", _LONG_HEX_PATTERN),
        _find_entropy_spans(text, rules),
    )
    return transform(sort_array(spans), lambda span: span.dropFields("rank"))


def _build_span(
    kind: str, start: Column, end: Column, secret_start: Column | None = None
) -> Column:
    return struct(
        start.alias("start"),
        lit(SECRET_KINDS.index(kind)).alias("rank"),
        end.alias("end"),
        lit(kind).alias("kind"),
        (start if secret_start is None else secret_start).alias("secret_start"),
    )


def _find_entropy_spans(text: Column, rules: SecretRules) -> Column:
    """Find candidates in one pass over the text, then scan only those for each class's high-entropy runs."""
    allowlist_pattern = (
        "|".join(f"(?:{pattern})" for pattern in rules.allowed) or "(?!)"
    )

    def find_suspect_runs(source: Column, pattern: str) -> Column:
        return F.filter(
            find_match_spans(source, pattern),
            lambda run: ~run["match"].rlike(allowlist_pattern),
        )

    def scan_class(candidate: Column, char_class: CharacterClass) -> Column:
        def scan_run(run: Column) -> Column:
            return _find_high_entropy_ranges(
                run["match"], candidate["start"] + run["start"], char_class
            )

        return flatten(
            transform(
                find_suspect_runs(candidate["match"], char_class.pattern), scan_run
            )
        )

    def scan_candidate(candidate: Column) -> Column:
        spans = merge_spans(
            concat(*(scan_class(candidate, char_class) for char_class in rules.classes))
        )
        return transform(
            spans, lambda span: _build_span("entropy", span["start"], span["end"])
        )

    if not rules.classes:
        return array()
    alphabet = "".join(
        sorted({char for char_class in rules.classes for char in char_class.alphabet})
    )
    union_class = CharacterClass(
        alphabet, min(char_class.window for char_class in rules.classes), 0.0
    )
    return flatten(
        transform(find_suspect_runs(text, union_class.pattern), scan_candidate)
    )


def _find_high_entropy_ranges(
    run: Column, offset: Column, char_class: CharacterClass
) -> Column:
    """Return spans covering the windows at or above the threshold, for a run that starts at ``offset``."""

    def scan_in_chunks(run_bytes: Column) -> Column:
        def scan_chunk(start: Column) -> Column:
            chunk = substring(
                run_bytes, start + 1, _WINDOWS_PER_CHUNK + char_class.window - 1
            ).cast("string")
            symbols = transform(
                split(chunk, ""), lambda char: instr(lit(char_class.alphabet), char)
            )
            return let(
                symbols,
                lambda bound_symbols: _scan_entropy_windows(
                    bound_symbols, offset + start, char_class
                ),
            )

        chunk_starts = sequence(
            lit(0), length(run_bytes) - char_class.window, lit(_WINDOWS_PER_CHUNK)
        )
        return flatten(transform(chunk_starts, scan_chunk))

    # Cast to binary for constant-time access to any position in the run.
    return let(run.cast("binary"), scan_in_chunks)


def _scan_entropy_windows(
    symbols: Column, offset: Column, char_class: CharacterClass
) -> Column:
    """Slide a window over ``symbols`` (1-based indices into the alphabet) and return the high-entropy spans.

    A window of w characters has entropy log2(w) - S / w, where S is the sum of n * log2(n) over its
    character counts. The accumulator holds the ``counts``, S (``sameness``) and the spans so far (``stretches``).
    The counts are stored as a string with one character per symbol, which is far cheaper to update than an array.
    """
    window = char_class.window
    nlogn_table = lit(
        [round(n * math.log2(max(n, 1)) / _FIXED_POINT_UNIT) for n in range(window + 1)]
    ).cast("array<long>")
    max_nlogn_sum = round(
        window * (math.log2(window) - char_class.min_bits) / _FIXED_POINT_UNIT
    )

    def build_state(counts: Column, nlogn_sum: Column, spans: Column) -> Column:
        return struct(
            counts.alias("counts"),
            nlogn_sum.alias("sameness"),
            spans.alias("stretches"),
        )

    def slide_window(acc: Column, end: Column) -> Column:
        # The outgoing symbol is null until the window is full.
        incoming = symbols[end - 1]
        outgoing = get(symbols, end - 1 - window)

        def get_count(symbol: Column) -> Column:
            return F.ascii(substring(acc["counts"], symbol, 1))

        def nlogn_delta(symbol: Column, delta: int) -> Column:
            return coalesce(
                nlogn_table[get_count(symbol) + delta] - nlogn_table[get_count(symbol)],
                lit(0),
            )

        def update_count(counts: Column, symbol: Column, delta: int) -> Column:
            return when(symbol.isNull(), counts).otherwise(
                overlay(counts, F.char(get_count(symbol) + delta), symbol, 1)
            )

        is_same_symbol = incoming.eqNullSafe(outgoing)
        updated_counts = update_count(
            update_count(acc["counts"], incoming, 1), outgoing, -1
        )
        counts = when(is_same_symbol, acc["counts"]).otherwise(updated_counts)
        nlogn_sum = acc["sameness"] + when(is_same_symbol, 0).otherwise(
            nlogn_delta(incoming, 1) + nlogn_delta(outgoing, -1)
        )
        extended_spans = _append_or_merge_span(
            acc["stretches"], offset + end - window, offset + end
        )
        is_high_entropy = (end >= window) & (nlogn_sum <= max_nlogn_sum)
        return build_state(
            counts,
            nlogn_sum,
            when(is_high_entropy, extended_spans).otherwise(acc["stretches"]),
        )

    initial_state = build_state(
        lit(chr(0) * len(char_class.alphabet)), lit(0), array()
    ).cast(
        "struct<counts: string, sameness: long, stretches: array<struct<start: int, end: int>>>"
    )
    return aggregate(sequence(lit(1), size(symbols)), initial_state, slide_window)[
        "stretches"
    ]


def _append_or_merge_span(spans: Column, start: Column, end: Column) -> Column:
    """Append a span to ``spans``, merging it into the last one if they overlap or are adjacent."""
    last = try_element_at(spans, lit(-1))
    merged = concat(
        F.slice(spans, 1, size(spans) - 1), array(stretch(last["start"], end))
    )
    return when(last["end"] >= start, merged).otherwise(
        concat(spans, array(stretch(start, end)))
    )
