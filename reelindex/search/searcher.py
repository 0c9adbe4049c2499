"""Python API for running individual search queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelindex.functions.relevance import Bm25
from reelindex.operators.frames import create_literal_df
from reelindex.schemas import LONG, TEXT, record
from reelindex.search.index import SearchIndex
from reelindex.search.phrases import find_phrase_matches
from reelindex.search.scoring import CLAUSE_SCHEMA, score_hits, compute_term_scores


@dataclass(frozen=True)
class Searcher:
    """Runs queries that return all hits as ``(id, score)``, ready to rank, count or join to the documents."""

    index: SearchIndex
    similarity: Bm25 = Bm25()

    def match(self, field: str, text: str, fuzzy: bool = False) -> DataFrame:
        """Return the documents whose ``field`` contains any term of ``text``."""
        return self.best_field([field], text, fuzzy)

    def best_field(
        self, fields: Sequence[str], text: str, fuzzy: bool = False
    ) -> DataFrame:
        """Return the documents that match in any of ``fields``, scored by the best-matching field."""
        return self._hits([(field, text) for field in fields], fuzzy, must_match=None)

    def all_of(self, *clauses: tuple[str, str]) -> DataFrame:
        """Return the documents that match every ``(field, text)``. Nested clauses must match the same element."""
        return self._hits(clauses, fuzzy=False, must_match=len(clauses))

    def phrase(self, field: str, text: str) -> DataFrame:
        """Return the documents that contain ``text`` as a phrase, scored by the number of occurrences."""
        phrase_df = create_literal_df(
            self.index.spark,
            [(0, field, text)],
            record(request_id=LONG, field=TEXT, text=TEXT),
        )
        return find_phrase_matches(self.index, phrase_df).selectExpr(
            "id", "double(occurrences) AS score"
        )

    def _hits(
        self, clauses: Sequence[tuple[str, str]], fuzzy: bool, must_match: int | None
    ) -> DataFrame:
        rows = [
            (0, clause_index, field, text, fuzzy, must_match)
            for clause_index, (field, text) in enumerate(clauses)
        ]
        contributions = compute_term_scores(
            self.index,
            create_literal_df(self.index.spark, rows, CLAUSE_SCHEMA),
            self.similarity,
        )
        return score_hits(contributions).select("id", "score")
