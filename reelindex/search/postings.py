"""Build postings, with term frequencies and positions, from documents.

Scores are computed per *unit*. A unit is either a top-level field of a document (array elements are
combined and ``elem`` is -1) or one element of a nested array (``elem`` is its array index).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, transform, when
from pyspark.sql.types import ArrayType, DataType, StructType

from reelindex.functions.analysis import Analyzer
from reelindex.functions.literals import sql_in_condition
from reelindex.operators.frames import repartition_if_small
from reelindex.schemas import BOOLEAN, INT, LONG, TEXT, record

# A unit's occurrences that pass the term filter, sorted by term. Array elements are 2^32 positions apart,
# so a phrase cannot match across two of them.
_OCCURRENCES_SQL = """
    sort_array(array_compact(flatten(transform(slots, (terms, entry) -> transform(
        coalesce(terms, array()),
        (term, place) -> if({is_wanted}, struct(term, shiftleft(bigint(entry), 32) + place AS position), NULL)
    )))))
"""
_UNIT_LENGTH_SQL = "aggregate(array_compact(slots), 0, (so_far, terms) -> so_far + size(array_compact(terms)))"
# The start index of each term's run in the sorted occurrences.
_RUN_STARTS_SQL = """
    filter(
        transform(occurrences, (occurrence, at) -> at),
        at -> at = 0 OR occurrences[at].term != occurrences[at - 1].term
    )
"""
# The term and positions of each run. Avoids ``slice``, which would copy the whole array for every run.
_TERM_RUNS_SQL = """
    transform(starts, (start, run) -> struct(
        occurrences[start].term AS term,
        transform(
            array_repeat(start, coalesce(get(starts, run + 1), size(occurrences)) - start),
            (origin, step) -> occurrences[origin + step].position
        ) AS positions
    ))
"""

# Data type of a document's units, as produced by ``build_units_expr``.
UNITS_TYPE = ArrayType(record(field=TEXT, elem=INT, texts=ArrayType(TEXT)))


def posting_schema(id_type: DataType = TEXT) -> StructType:
    """Return the output schema of ``build_postings``."""
    return record(
        field=TEXT,
        term=TEXT,
        id=id_type,
        elem=INT,
        tf=INT,
        dl=INT,
        positions=ArrayType(LONG),
        opens_unit=BOOLEAN,
    )


def build_postings(
    documents: DataFrame, fields: Sequence[str], analyzer: Analyzer
) -> DataFrame:
    """Return one posting per unit and distinct term.

    ``tf`` is the term frequency, ``dl`` the unit's length in terms, and ``positions`` the term's token
    positions. ``opens_unit`` is true for exactly one posting per unit, so units can be counted
    without a distinct.

    Terms are counted within each unit's row, so the aggregation needs no shuffle and very common
    terms cause no skew.
    """
    return count_terms(build_analyzed_units(documents, fields, analyzer))


def build_analyzed_units(
    documents: DataFrame, fields: Sequence[str], analyzer: Analyzer
) -> DataFrame:
    """Return one ``(id, field, elem, slots)`` row per unit, with the analyzer's token slots for each text."""
    return analyze_units(_explode_units(documents, fields), analyzer)


def analyze_units(units: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Tokenize each unit's ``texts`` into ``slots``."""
    return units.select(
        "id", "field", "elem", transform("texts", analyzer.slots).alias("slots")
    )


def count_terms(units: DataFrame, only_terms: Sequence[str] | None = None) -> DataFrame:
    """Convert the output of ``build_analyzed_units`` to postings.

    If ``only_terms`` is given, other terms only count towards ``dl``, and a unit that contains none of
    the selected terms yields a single row with a null term.
    """
    if only_terms is None:
        explode_fn = "posexplode"
        occurrences_expr = _OCCURRENCES_SQL.format(is_wanted="term IS NOT NULL")
    else:
        explode_fn = "posexplode_outer"
        occurrences_expr = _OCCURRENCES_SQL.format(
            is_wanted=sql_in_condition("term", only_terms)
        )
    return (
        units.selectExpr(
            "id",
            "field",
            "elem",
            f"{_UNIT_LENGTH_SQL} AS dl",
            f"{occurrences_expr} AS occurrences",
        )
        .selectExpr("*", f"{_RUN_STARTS_SQL} AS starts")
        .selectExpr(
            "id",
            "field",
            "elem",
            "dl",
            f"{explode_fn}({_TERM_RUNS_SQL}) AS (run_no, run)",
        )
        .selectExpr(
            "field",
            "run.term",
            "id",
            "elem",
            "size(run.positions) AS tf",
            "dl",
            "run.positions",
            "coalesce(run_no = 0, dl > 0, false) AS opens_unit",
        )
    )


def explode_tokens(
    documents: DataFrame, fields: Sequence[str], analyzer: Analyzer
) -> DataFrame:
    """Return one ``(id, field, elem, pos, term)`` row per token, where ``pos`` is its position within one text.

    Unlike in postings, ``elem`` is the array index for both top-level and nested arrays, and -1 only for scalars.
    """
    array_fields = [field for field in fields if _is_array_field(documents, field)]
    texts = _explode_units(documents, fields).select(
        "id", "field", "elem", posexplode("texts").alias("entry", "text")
    )
    elem = when(col("field").isin(array_fields), col("entry")).otherwise(col("elem"))
    tokens = posexplode(analyzer.slots(col("text"))).alias("pos", "term")
    return texts.select("id", "field", elem.alias("elem"), tokens).filter(
        col("term").isNotNull()
    )


def build_units_expr(documents: DataFrame, fields: Sequence[str]) -> str:
    """Build the SQL expression for a document's ``UNITS_TYPE`` array, so one analyzer expression covers all fields."""
    unit_exprs = []
    for field in fields:
        if "." in field:
            unit_exprs.append(
                f"transform({field}, (text, elem) -> struct('{field}' AS field, elem, array(text) AS texts))"
            )
        else:
            texts_expr = (
                field if _is_array_field(documents, field) else f"array({field})"
            )
            unit_exprs.append(
                f"array(struct('{field}' AS field, -1 AS elem, {texts_expr} AS texts))"
            )
    concat_args = ", ".join(
        f"coalesce({unit_expr}, array())" for unit_expr in unit_exprs
    )
    return f"concat({concat_args})"


def _explode_units(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    return repartition_if_small(documents, "id").selectExpr(
        "id", f"inline({build_units_expr(documents, fields)})"
    )


def _is_array_field(documents: DataFrame, field: str) -> bool:
    return "." not in field and isinstance(documents.schema[field].dataType, ArrayType)
