"""Reverse search (percolation): match incoming documents against saved searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from reelindex.functions.analysis import Analyzer
from reelindex.model import DocumentModel, SearchMapping
from reelindex.operators.actions import validate_actions
from reelindex.operators.frames import is_small
from reelindex.operators.skew import salted_join
from reelindex.schemas import LONG, TEXT, record
from reelindex.search.postings import build_analyzed_units
from reelindex.search.requests import build_clauses
from reelindex.search.scoring import extract_query_terms
from reelindex.storage.keyed_table import KeyedTable
from reelindex.storage.scratch import materialize, scratch_space
from reelindex.streaming.runner import StreamJob


class SearchAlerts:
    """Maintains the ``alerts`` table: one row per saved search and document, summarizing the matching actions.

    The stream is stateless. Individual matches are stored in ``matches``, and the affected alerts are recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: DocumentModel,
        mapping: SearchMapping,
        analyzer: Analyzer,
    ) -> None:
        match_schema = record(request_id=LONG, doc_id=TEXT, action_id=LONG)
        alert_schema = record(
            request_id=LONG, doc_id=TEXT, first_action_id=LONG, actions=LONG
        )
        self.matches = KeyedTable(
            spark,
            f"{folder}/matches",
            match_schema,
            key=("doc_id", "request_id", "action_id"),
        )
        self.alerts = KeyedTable(
            spark, f"{folder}/alerts", alert_schema, key=("doc_id", "request_id")
        )
        self.model = model
        self.mapping = mapping
        self.analyzer = analyzer

    def job(self, actions_df: DataFrame, requests_df: DataFrame) -> StreamJob:
        """Build a job that matches the fields of each valid action against the requests of kind ``match``.

        Redelivered actions are deduplicated, both within and across batches.
        """
        clauses_df = build_clauses(
            requests_df.filter(col("kind") == "match"), self.mapping
        )
        query_terms_df = materialize(
            extract_query_terms(clauses_df, self.analyzer).select(
                "request_id", "field", "term"
            )
        )
        return StreamJob(
            actions_df, lambda batch_df: self._handle(batch_df, query_terms_df)
        )

    def _handle(self, actions_df: DataFrame, query_terms_df: DataFrame) -> None:
        valid_df = validate_actions(actions_df, self.model).filter(
            col("status") == "ok"
        )
        fields = self.mapping.top_level
        documents_df = valid_df.select(
            struct("action_id", "doc_id").alias("id"),
            *(f"values.{name}" for name in fields),
        )
        distinct_terms = expr(
            "explode(array_distinct(array_compact(flatten(array_compact(slots))))) AS term"
        )
        terms_df = build_analyzed_units(documents_df, fields, self.analyzer).select(
            "id.*", "field", distinct_terms
        )
        with scratch_space(self.matches.spark) as persist:
            # Detecting skewed terms takes an extra pass, so persist the terms to avoid analyzing the text twice.
            terms_df = terms_df if is_small(query_terms_df) else persist(terms_df)
            matches_df = salted_join(
                terms_df, query_terms_df, ["field", "term"], spread_by="action_id"
            )
            self.matches.upsert(matches_df.select(*self.matches.key).distinct())

        changed_keys_df = self.matches.written_after(self.alerts.progress).select(
            *self.alerts.key
        )
        grouped_matches = self.matches.lookup(changed_keys_df).groupBy(*self.alerts.key)
        alerts_df = grouped_matches.agg(
            F.min("action_id").alias("first_action_id"), count("*").alias("actions")
        )
        self.alerts.upsert(alerts_df, progress=self.matches.version)
