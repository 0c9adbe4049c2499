"""Inverted index: postings plus the term frequency and field length statistics used for ranking."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, struct
from pyspark.sql.types import DataType

from reelindex.concurrency import run_concurrently
from reelindex.functions.analysis import Analyzer
from reelindex.functions.literals import sql_in_condition
from reelindex.operators.frames import (
    TASK_BYTES,
    repartition_by_size,
    repartition_if_small,
)
from reelindex.operators.keys import digest
from reelindex.operators.sieve import anti_join_by_keys
from reelindex.schemas import LONG, TEXT, extend_schema, record
from reelindex.search.postings import (
    UNITS_TYPE,
    analyze_units,
    build_analyzed_units,
    count_terms,
    posting_schema,
    build_units_expr,
)
from reelindex.storage.keyed_table import KeyedTable, compute_bucket_id
from reelindex.storage.scratch import Materialize, materialize, scratch_space
from reelindex.storage.totals import RunningTotals, compute_net_change

# Maximum number of query terms to push down to the Parquet reader as a filter.
MAX_PUSHED_TERMS = 5000
# Input bytes per indexing task, small enough that the task can sort its postings in memory.
SEGMENT_BYTES = TASK_BYTES // 16
# Kept low because every file of a segment repeats nearly all of the segment's document ids.
FILES_PER_SEGMENT = 4

_MARKER_CONDITION = "term IS NULL"


def term_frequencies(postings: DataFrame, with_units: bool = False) -> DataFrame:
    """Compute the document frequency (``df``, in units) and occurrence count (``total_tf``) per field and term.

    ``with_units`` adds ``units``, the number of the term's postings flagged ``opens_unit``, so that
    ``field_lengths`` can avoid a second scan of the postings.
    """
    unit_aggs = [count_if("opens_unit").alias("units")] if with_units else []
    return postings.groupBy("field", "term").agg(
        count("*").alias("df"), F.sum("tf").alias("total_tf"), *unit_aggs
    )


def field_lengths(postings: DataFrame) -> DataFrame:
    """Compute the number of non-empty ``units`` and their ``total_terms`` per ``field``.

    ``postings`` may also be pre-aggregated: the output of ``term_frequencies(with_units=True)`` for all terms.
    """
    if "total_tf" in postings.columns:
        return postings.groupBy("field").agg(
            F.sum("units").alias("units"), F.sum("total_tf").alias("total_terms")
        )
    units = postings.filter("opens_unit")
    return units.groupBy("field").agg(
        count("*").alias("units"), F.sum("dl").alias("total_terms")
    )


@dataclass(frozen=True)
class SearchIndex:
    """The index tables, plus the ``analyzer`` that must be applied to both documents and queries.

    An ad hoc index provides ``analyze_only`` to build postings for selected terms only. A persisted
    index provides ``open_only`` to read only the buckets that contain those terms.
    """

    analyzer: Analyzer
    postings: DataFrame
    frequencies: DataFrame
    lengths: DataFrame
    analyze_only: Callable[[Sequence[str]], DataFrame] | None = None
    open_only: Callable[[Collection[int]], SearchIndex] | None = None

    @classmethod
    def of(
        cls, documents: DataFrame, fields: Sequence[str], analyzer: Analyzer
    ) -> SearchIndex:
        """Build an ad hoc index for one batch of queries, analyzing the text once and keeping only what is needed."""
        units = build_analyzed_units(documents, fields, analyzer)
        return replace(
            cls._derived(analyzer, count_terms(units)),
            analyze_only=partial(count_terms, units),
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the index belongs to."""
        return self.postings.sparkSession

    def without_positions(self) -> SearchIndex:
        """Drop ``positions`` to avoid materializing them. Only phrase queries need them."""
        analyze_only = self.analyze_only and (
            lambda terms: self.analyze_only(terms).drop("positions")
        )
        return replace(
            self, postings=self.postings.drop("positions"), analyze_only=analyze_only
        )

    def whole(self) -> SearchIndex:
        """Return the index with its full vocabulary, materializing the postings of an ad hoc index."""
        return (
            self._derived(self.analyzer, materialize(self.postings))
            if self.analyze_only
            else self
        )

    def narrowed_to(self, terms: DataFrame) -> SearchIndex:
        """Prune the index to the values of ``terms.term``.

        Up to ``MAX_PUSHED_TERMS`` terms are pushed down as filters, so Spark prunes buckets and Parquet skips
        most pages of the sorted files. Above that, the full index is returned and the caller's join filters it.
        """
        rows = terms.select("term", compute_bucket_id("term").alias("bucket")).take(
            MAX_PUSHED_TERMS + 1
        )
        if len(rows) > MAX_PUSHED_TERMS:
            return self.whole()
        index = self
        query_terms = sorted({row.term for row in rows})
        if self.analyze_only:
            index = self._derived(
                self.analyzer, materialize(self.analyze_only(query_terms))
            )
        elif self.open_only:
            index = self.open_only({row.bucket for row in rows})
        term_filter = sql_in_condition("term", query_terms)
        return replace(
            index,
            postings=index.postings.filter(term_filter),
            frequencies=index.frequencies.filter(term_filter),
        )

    @classmethod
    def _derived(cls, analyzer: Analyzer, postings: DataFrame) -> SearchIndex:
        return cls(
            analyzer, postings, term_frequencies(postings), field_lengths(postings)
        )


class IndexStore:
    """A persisted index of ``fields``, updated incrementally by analyzing only changed documents.

    Postings are keyed by document id, so an upsert replaces exactly that document's postings.
    The table also holds one *marker* row per document, with its indexed text and a null term. Postings are
    bucketed by term for queries, and markers by id for updates: the terms that an update replaces are derived
    from the previous marker, so old postings are never read. Statistics catch up automatically after a crash.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fields: Sequence[str],
        analyzer: Analyzer,
        id_type: DataType = TEXT,
    ) -> None:
        self.fields = fields
        self.analyzer = analyzer
        self.postings = KeyedTable(
            spark,
            f"{folder}/postings",
            extend_schema(posting_schema(id_type), units=UNITS_TYPE),
            sort_by=("term", "field", "id"),
            bucket_by="coalesce(term, string(id))",
            marker=_MARKER_CONDITION,
            max_unshuffled_buckets=FILES_PER_SEGMENT,
        )
        frequencies_schema = record(field=TEXT, term=TEXT, df=LONG, total_tf=LONG)
        self.frequencies = RunningTotals(
            KeyedTable(
                spark,
                f"{folder}/frequencies",
                frequencies_schema,
                key=("term", "field"),
                sort_by=("term", "field"),
            ),
            lambda df: term_frequencies(_drop_markers(df)),
        )
        self.lengths = RunningTotals(
            KeyedTable(
                spark,
                f"{folder}/lengths",
                record(field=TEXT, units=LONG, total_terms=LONG),
                key=("field",),
            ),
            field_lengths,
        )

    def open(self, keep: Materialize | None = None) -> SearchIndex:
        """Open a snapshot of the current index. Pass ``keep`` for full postings scans; see ``KeyedTable.read``."""
        postings_version = self.postings.version
        frequencies_version = self.frequencies.table.version
        lengths = self.lengths.read()

        def open_buckets(buckets: Collection[int] | None) -> SearchIndex:
            postings = _drop_markers(
                self.postings.read(postings_version, buckets, keep)
            )
            return SearchIndex(
                self.analyzer,
                postings,
                self.frequencies.read(frequencies_version, buckets),
                lengths,
            )

        return replace(open_buckets(None), open_only=open_buckets)

    def build(self, documents: DataFrame, progress: int = 0) -> None:
        """Rebuild the index from ``documents``, overwriting its previous contents."""
        with self.postings.writes.listed_once():
            self.postings.replace(self._postings_and_markers(documents), progress)
            self._update_statistics()

    def refresh(self, documents: DataFrame, progress: int = 0) -> None:
        """Upsert new or updated ``documents``, replacing their old postings. No other documents are analyzed."""
        with self.postings.writes.listed_once():
            self.postings.upsert(self._postings_and_markers(documents), progress)
            self._update_statistics()

    def follow(self, collection: KeyedTable) -> None:
        """Reindex the documents in ``collection`` whose indexed text has changed since the last call."""
        indexed_version = self.postings.progress
        current_version = collection.version
        if indexed_version == current_version:
            self._update_statistics()
        elif collection.replaced_after(indexed_version):
            self.build(collection.read(current_version), current_version)
        else:
            upserted_df = collection.written_after(indexed_version, current_version)
            indexed_df = collection.lookup(
                upserted_df.select("id"), as_of=indexed_version, exact=False
            )
            with scratch_space(collection.spark) as keep:
                self.refresh(
                    keep(self._with_new_texts(upserted_df, indexed_df, keep)),
                    current_version,
                )

    def _with_new_texts(
        self, upserted_df: DataFrame, indexed_df: DataFrame, keep: Materialize
    ) -> DataFrame:
        """Return the upserted documents whose indexed text is new or changed.

        Overlapping polls, replays and rating updates all rewrite documents whose postings are still valid.
        """
        columns = list(dict.fromkeys(field.split(".")[0] for field in self.fields))
        text_hash = digest(struct(*columns))
        hashes = upserted_df.select("id", text_hash.alias("new")).join(
            indexed_df.select("id", text_hash.alias("old")), "id", "left"
        )
        comparison_df = keep(
            hashes.groupBy("id").agg(expr("bool_and(new <=> old) AS is_same"))
        )
        unchanged_ids, changed_ids = (
            comparison_df.filter(condition).select("id")
            for condition in ("is_same", "NOT is_same")
        )
        return anti_join_by_keys(
            upserted_df.select("id", *columns), unchanged_ids, others=changed_ids
        )

    def _postings_and_markers(self, documents: DataFrame) -> DataFrame:
        """Build postings and markers from one scan and one shuffle, so no task sorts more than a segment."""
        units_expr = build_units_expr(documents, self.fields)
        segments = repartition_by_size(documents, "id", SEGMENT_BYTES)
        markers = segments.selectExpr("id", f"{units_expr} AS units")
        # With a plain ``inline``, Spark would push a filter below this branch's shuffle, preventing exchange reuse.
        postings = count_terms(
            analyze_units(
                markers.selectExpr("id", "inline_outer(units)"), self.analyzer
            )
        )
        return postings.unionByName(markers, allowMissingColumns=True)

    def _update_statistics(self) -> None:
        statistics = (self.frequencies, self.lengths)
        current_version = self.postings.version
        stale_versions = {totals.table.progress for totals in statistics} - {
            current_version
        }
        with scratch_space(self.postings.spark) as keep:
            # Both statistics tables are usually at the same version, so they share one scan of the newer postings.
            deltas = {
                version: keep(self._term_changes(version, current_version))
                for version in stale_versions
            }
            updates = [
                partial(
                    self.frequencies.follow,
                    self.postings,
                    lambda version: deltas[version].drop("units"),
                ),
                partial(
                    self.lengths.follow,
                    self.postings,
                    lambda version: keep(field_lengths(deltas[version])),
                ),
            ]
            run_concurrently(self.postings.spark, updates)

    def _term_changes(self, from_version: int, to_version: int) -> DataFrame:
        """Compute per-term count deltas between two versions, or the full counts after a rebuild."""
        aggregate_counts = partial(term_frequencies, with_units=True)
        if self.postings.replaced_after(from_version):
            return aggregate_counts(_drop_markers(self.postings.read(to_version)))
        new_postings = _drop_markers(
            self.postings.written_after(from_version, to_version)
        )
        return compute_net_change(
            aggregate_counts(new_postings),
            aggregate_counts(self._replaced(from_version)),
            ["field", "term"],
        )

    def _replaced(self, version: int) -> DataFrame:
        """Reconstruct the postings as of ``version`` for documents that have since been overwritten."""
        upserted_ids = (
            self.postings.written_after(version).filter(_MARKER_CONDITION).select("id")
        )
        markers = (
            replace(self.postings, bucket_by="id")
            .lookup(upserted_ids, as_of=version)
            .filter(_MARKER_CONDITION)
        )
        units = repartition_if_small(markers.select("id", "units"), "id").selectExpr(
            "id", "inline(units)"
        )
        return count_terms(analyze_units(units, self.analyzer)).drop("positions")


def _drop_markers(postings: DataFrame) -> DataFrame:
    return postings.filter(f"NOT {_MARKER_CONDITION}").drop("units")
