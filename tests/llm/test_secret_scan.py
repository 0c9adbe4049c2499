"""Test secret detection against a regex and brute-force sliding-window entropy reference. All credentials are fake."""

import math
import random
import re
import string
from collections import Counter
from itertools import groupby

from reelindex.llm.secret_scan import (
    SECRET_KINDS,
    SecretRules,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)
from tests.support import get_physical_plan

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES_WITHOUT_ALLOWLIST = SecretRules(allowed=())


def generate_fake_key(seed, length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def make_rows_with_secrets():
    hex_key = generate_fake_key(1, 40, "0123456789abcdef")
    texts = [
        f"😀 é token = \"{hex_key}\" and API_KEY:'abc.def' but passwd=short",
        "secret: token = hidden-by-the-failed-match",
        f"AKIA{'7' * 30} AKIA{'B' * 15} AKIAAKIA{'C' * 12}",
        f"{hex_key[:23]} {hex_key[:24]} {hex_key.upper()}",
        f"{'a' * 50}{generate_fake_key(2, 30)}{'z' * 50}{generate_fake_key(3, 44, string.ascii_letters + '+/')}",
        "".join(
            f"é😀 password={generate_fake_key(seed, 8 + seed % 30)}\n"
            for seed in range(300)
        ),
        generate_fake_key(4, 3000),
        generate_fake_key(8, 60_000, "0123456789AB"),
    ]
    return make_edge_case_rows() + list(enumerate(texts, start=1000))


def iter_consecutive_ranges(positions):
    for _, run in groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]):
        run = list(run)
        yield run[0][1], run[-1][1] + 1


def reference_secret_spans(text):
    spans = {
        (m.start(), "assign", m.end(), m.start(2))
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    }
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ):
        spans |= {
            (m.start(), kind, m.end(), m.start())
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        }
    high_entropy_positions = set()
    for char_class in RULES_WITHOUT_ALLOWLIST.classes:
        size = char_class.window
        for window in re.finditer(
            f"(?=([{re.escape(char_class.alphabet)}]{{{size}}}))", text
        ):
            if (
                -sum(
                    n / size * math.log2(n / size) for n in Counter(window[1]).values()
                )
                >= char_class.min_bits
            ):
                high_entropy_positions.update(range(*window.span(1)))
    spans |= {
        (start, "entropy", end, start)
        for start, end in iter_consecutive_ranges(high_entropy_positions)
    }
    return sorted(
        spans, key=lambda span: (span[0], SECRET_KINDS.index(span[1]), span[2])
    )


def collect_secret_spans(spark, rows, rules=SecretRules()):
    return sort_rows(
        (
            doc_id,
            [
                (span["start"], span["kind"], span["end"], span["secret_start"])
                for span in spans
            ],
        )
        for doc_id, spans in collect_sorted_tuples(
            find_secrets(documents(spark, rows), rules)
        )
    )


def test_spans_match_brute_force(spark):
    rows = make_rows_with_secrets()
    expected = sort_rows(
        (doc_id, reference_secret_spans(text or "")) for doc_id, text in rows
    )
    assert {span[1] for _, spans in expected for span in spans} == set(SECRET_KINDS)
    assert collect_secret_spans(spark, rows, RULES_WITHOUT_ALLOWLIST) == expected


def test_redaction_masks_exactly_the_secrets(spark):
    def reference_redact(text):
        secret_positions = {
            pos
            for _, _, end, start in reference_secret_spans(text or "")
            for pos in range(start, end)
        }
        for start, end in reversed(list(iter_consecutive_ranges(secret_positions))):
            text = f"{text[:start]}[REDACTED]{text[end:]}"
        return text

    rows = make_rows_with_secrets()
    expected_df = documents(
        spark, [(doc_id, reference_redact(text)) for doc_id, text in rows]
    )
    assert collect_sorted_tuples(
        redact_secrets(documents(spark, rows), RULES_WITHOUT_ALLOWLIST)
    ) == collect_sorted_tuples(expected_df)


def test_allowlist_suppresses_false_positives_with_minimal_recall_loss(spark):
    benign_texts = [
        "Donaudampfschifffahrtsgesellschaftskapitaenswitwe",
        "https://host.test/questions/40217/how-do-i-quickly-jump-over-a-lazy-fox",
        "AbstractSingletonProxyFactoryBeanWithJdbc4",
        f"sha256-{generate_fake_key(5, 43)}",
        f"{generate_fake_key(6, 30)}EXAMPLE",
        string.ascii_letters + string.digits,
        "31415926535897932384 2718281828459045235",
    ]
    rows = list(enumerate(benign_texts))
    assert all(
        spans
        for _, spans in collect_secret_spans(spark, rows[:-1], RULES_WITHOUT_ALLOWLIST)
    )
    assert not any(spans for _, spans in collect_secret_spans(spark, rows))
    rows_with_keys = [
        (seed, f"use {generate_fake_key(seed, 24 + seed % 20)} here")
        for seed in range(200)
    ]
    assert (
        sum(bool(spans) for _, spans in collect_secret_spans(spark, rows_with_keys))
        >= 198
    )


def test_pattern_matches_are_never_suppressed(spark):
    for rules in (SecretRules(allowed=["."]), SecretRules(classes=())):
        assert collect_secret_spans(
            spark, [(1, f"token={generate_fake_key(7, 30)}")], rules
        ) == [(1, [(0, "assign", 36, 6)])]


def test_scan_uses_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(redact_secrets(documents(spark, [(1, "text")])))
    assert not re.search("Python|Arrow|Exchange", plan)
    assert (
        collect_sorted_tuples(redact_secrets(documents(spark, [])))
        == collect_secret_spans(spark, [])
        == []
    )
