"""Document-level and host-level quality filtering, using only built-in Spark functions.

A document is evaluated on both its text and its host: if most of a host's documents fail a rule,
the rest are rejected too. A host with few documents may look bad by chance, so each failure rate
is shrunk towards a beta prior fitted across all hosts (Kleinman 1973).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    concat_ws,
    count,
    count_if,
    get,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from reelindex.llm.corpus import prepare_texts, row_key, unique_column_name
from reelindex.llm.expressions import let
from reelindex.operators.frames import with_optimizer_barrier
from reelindex.operators.skew import salted_join
from reelindex.storage.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 8
# Bounds on the prior's effective sample size, in documents, regardless of the variance between hosts.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for a document and its host. A value exactly at a threshold passes.

    Attributes:
        min_words: Minimum number of words, split on ASCII whitespace.
        max_repeat_percent: Maximum percentage of words covered by 8-grams that occur more than once.
        max_symbol_percent: Maximum number of ``#*$%&|<>`` characters per hundred words.
        max_duplicate_line_percent: Maximum percentage of non-blank lines that duplicate an earlier line.
        max_capital_percent: Maximum percentage of word characters that are uppercase letters.
        max_host_failure_rate: Maximum smoothed fraction of a host's documents that fail any rule.
        host_column: Name of the column containing each document's host name or URL.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 25
    max_duplicate_line_percent: int = 50
    max_capital_percent: int = 50
    max_host_failure_rate: float = 0.5
    host_column: str = "source"

    def failures(self) -> dict[str, Column]:
        """Map each rule name to a condition that is true when a row's metrics fail the rule."""

        def exceeds_percent(
            numerator_col: str, max_percent: int, denominator_col: str
        ) -> Column:
            return 100 * col(numerator_col) > max_percent * col(denominator_col)

        return {
            "too_short": col("n_words") < self.min_words,
            "repetitive": exceeds_percent(
                "n_repeat_words", self.max_repeat_percent, "n_words"
            ),
            "symbols": exceeds_percent("n_symbols", self.max_symbol_percent, "n_words"),
            "duplicate_lines": exceeds_percent(
                "n_dup_lines", self.max_duplicate_line_percent, "n_lines"
            ),
            "capitals": exceeds_percent(
                "n_capitals", self.max_capital_percent, "word_chars"
            ),
        }


@dataclass(frozen=True)
class QualityReport:
    """The results of ``evaluate_quality``.

    Attributes:
        documents: ``doc_id``, ``host``, the text metrics, ``failed_rules``, ``host_rate``, ``host_rejected``,
            ``kept``, and ``key``, the join key back to the input row.
        hosts: ``host``, ``n_docs``, ``n_failed``, a failure count per rule, ``host_rate`` (smoothed) and
            ``host_rejected``.
    """

    documents: DataFrame
    hosts: DataFrame


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> QualityReport:
    """Compute full-text metrics and host failure rates, and mark a document as kept if it and its host pass.

    Every row is evaluated and counts towards its host, including duplicates and rows with a null id. A null
    or empty text has no words and fails as too short. A row without a host is evaluated on its text alone.
    Other columns are ignored, and empty input produces two empty DataFrames. The texts are read once and
    never shuffled.
    """
    texts = prepare_texts(
        docs,
        _extract_host(rules).alias("host"),
        row_key(_extract_host(rules)).alias("key"),
    )
    failed_rules = array_compact(
        array(*(when(condition, name) for name, condition in rules.failures().items()))
    )
    metrics = materialize(_compute_text_metrics(texts)).withColumn(
        "failed_rules", failed_rules
    )
    hosts = _evaluate_hosts(metrics, rules)
    host_results = hosts.select("host", "host_rate", "host_rejected")
    doc_results = salted_join(
        metrics, host_results, "host", "left", spread_by="key"
    ).fillna({"host_rejected": False})
    return QualityReport(
        doc_results.withColumn(
            "kept", (size("failed_rules") == 0) & ~col("host_rejected")
        ),
        hosts,
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged. Duplicate rows are kept or dropped together."""
    key_col = unique_column_name(docs, "key")
    rejected_keys = materialize(
        evaluate_quality(docs, rules)
        .documents.filter(~col("kept"))
        .select(col("key").alias(key_col))
    )
    return docs.join(
        rejected_keys, row_key(_extract_host(rules)) == col(key_col), "left_anti"
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta from each host's ``n_docs`` and ``n_failed`` by the method of moments.

    The lower the overdispersion in the hosts' failure rates, the stronger the prior.
    """
    n_docs = col("n_docs").cast("double")
    n_failed = col("n_failed").cast("double")
    aggregates = (
        count("*"),
        F.sum(n_docs),
        F.sum(n_failed),
        F.sum(n_docs * n_docs),
        F.sum(n_failed * n_failed / n_docs),
    )
    num_hosts, total_docs, total_failed, sum_sq_docs, weighted_sum_sq_rates = (
        hosts.select(*aggregates).first()
    )
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if not num_hosts:
        return min_strength / 2, min_strength / 2
    mean = total_failed / total_docs
    variance = mean * (1 - mean)
    # The expected sum of squares is variance * (num_hosts - 1), plus `max_excess_ss` times the intra-host correlation.
    excess_ss = (
        weighted_sum_sq_rates - total_docs * mean * mean - variance * (num_hosts - 1)
    )
    max_excess_ss = variance * (total_docs - sum_sq_docs / total_docs - (num_hosts - 1))
    no_overdispersion = num_hosts == 1 or num_hosts == total_docs or excess_ss <= 0
    strength = (
        max_strength
        if no_overdispersion
        else min(max_strength, max(min_strength, max_excess_ss / excess_ss - 1))
    )
    return mean * strength, (1 - mean) * strength


def _evaluate_hosts(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    rule_counts = (
        count_if(array_contains("failed_rules", name)).alias(name)
        for name in rules.failures()
    )
    host_counts = materialize(
        metrics.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("n_docs"),
            count_if(size("failed_rules") > 0).alias("n_failed"),
            *rule_counts,
        )
    )
    alpha, beta = fit_beta_prior(host_counts)
    smoothed_rate = (col("n_failed") + alpha) / (col("n_docs") + alpha + beta)
    return host_counts.withColumns(
        {
            "host_rate": smoothed_rate,
            "host_rejected": smoothed_rate > rules.max_host_failure_rate,
        }
    )


def _extract_host(rules: QualityRules) -> Column:
    """Extract the lowercase domain without scheme, user info, ``www.``, port or path, or null if there is none."""
    url = lower(trim(col(rules.host_column).cast("string")))
    domain = regexp_extract(
        url, r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1
    )
    return nullif(domain, lit(""))


def _compute_text_metrics(texts: DataFrame) -> DataFrame:
    words = regexp_extract_all("text", lit(_WORD_PATTERN), 0)
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN))
    tokenized = texts.withColumn("words", with_optimizer_barrier(words)).withColumn(
        "lines", with_optimizer_barrier(lines)
    )
    metric_exprs = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
    }
    return tokenized.select(
        "doc_id",
        "host",
        "key",
        *(expr.cast("long").alias(name) for name, expr in metric_exprs.items()),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Most texts have none and skip the sort."""
    starts = sequence(lit(1), size(words) - _REPEAT_NGRAM_SIZE + 1)
    ngrams = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, _REPEAT_NGRAM_SIZE))
    )

    def count_covered(ngrams: Column) -> Column:
        has_repeats = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_repeats, let(_find_repeated_positions(ngrams), _count_covered_words)
        ).otherwise(0)

    return when(size(words) > _REPEAT_NGRAM_SIZE, let(ngrams, count_covered)).otherwise(
        0
    )


def _find_repeated_positions(ngrams: Column) -> Column:
    """Return the positions of duplicated n-grams in ascending order. Sorting makes duplicates adjacent."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_entries, i - 1)["window"],
                get(sorted_entries, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["place"])

    entries = transform(
        ngrams, lambda ngram, pos: struct(ngram.alias("window"), pos.alias("place"))
    )
    return let(sort_array(entries), find_adjacent_duplicates)


def _count_covered_words(places: Column) -> Column:
    """Count the words covered by the n-grams starting at the sorted positions ``places``, counting overlaps once."""
    span_lengths = transform(
        places, lambda pos, i: least(get(places, i + 1) - pos, lit(_REPEAT_NGRAM_SIZE))
    )
    return aggregate(span_lengths, lit(0), lambda acc, x: acc + x)
