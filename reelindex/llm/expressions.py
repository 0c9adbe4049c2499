"""Column expressions that process long texts in roughly linear time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat_ws,
    element_at,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_VALUES_PER_BLOCK = 128
_CHARACTERS_PER_BLOCK = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of where or how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def cumulative_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty integer array.

    Appending to an array copies it, so the sums are accumulated in blocks.
    """

    def append_sum(sums: Column, value: Column) -> Column:
        return array_append(sums, element_at(sums, -1) + value)

    def compute_prefix_sums(values: Column) -> Column:
        def append_block(blocks: Column, block_start: Column) -> Column:
            carry = F.slice(element_at(blocks, -1), -1, 1)
            sums = aggregate(
                F.slice(values, block_start, _VALUES_PER_BLOCK), carry, append_sum
            )
            return array_append(blocks, F.slice(sums, 2, _VALUES_PER_BLOCK))

        block_starts = sequence(lit(1), size(values), lit(_VALUES_PER_BLOCK))
        blocks = aggregate(
            block_starts, array(array(lit(0))).cast("array<array<int>>"), append_block
        )
        return F.slice(flatten(blocks), 2, size(values))

    return let(values, compute_prefix_sums)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``match``, ``start`` and exclusive ``end``.

    Offsets are in code points. The pattern must not match the empty string.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = cumulative_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return when(size(matches) > 0, zip_with(matches, ends, build_span)).otherwise(
            array()
        )

    def build_span(match: Column, end: Column) -> Column:
        return struct(
            match.alias("match"), (end - length(match)).alias("start"), end.alias("end")
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def stretch(start: Column, end: Column) -> Column:
    """Build a span struct with ``start`` and exclusive ``end`` fields."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return the result in ascending order."""

    def merge(bounds: Column) -> Column:
        # With starts and ends sorted independently, a gap exists wherever start i + 1 is greater than end i.
        starts = F.filter(
            bounds[0],
            lambda start, i: coalesce(start > get(bounds[1], i - 1), lit(True)),
        )
        ends = F.filter(
            bounds[1], lambda end, i: coalesce(end < get(bounds[0], i + 1), lit(True))
        )
        return zip_with(starts, ends, stretch)

    return let(
        let(spans, lambda arr: array(sort_array(arr["start"]), sort_array(arr["end"]))),
        merge,
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Merge ``spans`` with ``merge_spans`` and replace each resulting span of ``text`` with ``replacement``."""

    def get_retained_segments(blocks: Column) -> Column:
        def extract_gaps(merged: Column) -> Column:
            starts = array_prepend(merged["end"], 0)
            ends = array_append(merged["start"], length(text))
            return zip_with(
                starts,
                ends,
                lambda start, end: _substring_from_blocks(blocks, start, end),
            )

        return let(merge_spans(spans), extract_gaps)

    # Indexing by code point scans from the start of the string, so split the text into blocks first.
    blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHARACTERS_PER_BLOCK}}}+"), 0)
    return array_join(let(blocks, get_retained_segments), replacement)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    first_block, last_block = (
        (offset / _CHARACTERS_PER_BLOCK).cast("int") for offset in (start, end)
    )
    enclosing_text = concat_ws(
        "", F.slice(blocks, first_block + 1, last_block - first_block + 1)
    )
    return substring(enclosing_text, start % _CHARACTERS_PER_BLOCK + 1, end - start)
