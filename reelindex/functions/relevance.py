"""BM25 relevance scoring, based on Robertson and Zaragoza, "The Probabilistic Relevance Framework" (2009)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log


def inverse_document_frequency(doc_freq: Column, doc_count: Column) -> Column:
    """Compute the IDF of a term found in ``doc_freq`` of ``doc_count`` documents. The result is always positive."""
    return log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))


@dataclass(frozen=True)
class Bm25:
    """BM25 scorer. ``k1`` controls term frequency saturation and ``b`` controls length normalization."""

    k1: float = 1.2
    b: float = 0.75

    def weight(
        self,
        tf: Column,
        doc_len: Column,
        doc_freq: Column,
        doc_count: Column,
        avg_doc_len: Column,
    ) -> Column:
        """Compute the BM25 weight of a term that occurs ``tf`` times in a document of ``doc_len`` terms."""
        length_norm = self.k1 * (1 - self.b + self.b * doc_len / avg_doc_len)
        return (
            inverse_document_frequency(doc_freq, doc_count)
            * tf
            * (self.k1 + 1)
            / (tf + length_norm)
        )


def relevance_order(key: str = "id") -> list[Column]:
    """Return the sort order for hits. Scores are rounded so that floating-point summation order can't break ties."""
    return [F.round("score", 6).desc(), col(key)]
