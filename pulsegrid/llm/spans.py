"""Near-linear span and run-length encoded (RLE) mask operations on a text's words or lines.

A span is a struct with a zero-based ``start`` (inclusive) and ``end`` (exclusive).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    concat,
    flatten,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from pulsegrid.llm.columns import let, named_struct

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def empty_spans() -> Column:
    return array().cast(SPANS_SCHEMA)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans.

    With starts and ends sorted separately, a gap occurs wherever a start exceeds the previous end.
    """

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (end < get(starts, i + 1))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: named_struct(start=start, end=end),
        )

    bounds = named_struct(
        starts=sort_array(spans["start"]), ends=sort_array(spans["end"])
    )
    return let(bounds, merge_sorted)


def total_length(spans: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def keep_runs(dropped_spans: Column, n_positions: Column) -> Column:
    """Convert merged spans to drop into an RLE mask of alternating keep and drop run lengths."""
    bounds = flatten(
        transform(dropped_spans, lambda span: array(span["start"], span["end"]))
    )
    starts = array_prepend(bounds, 0)
    ends = array_append(bounds, n_positions)
    return zip_with(starts, ends, lambda start, end: end - start)


def apply_rle_mask(items: Column, run_lengths: Column) -> Column:
    """Filter an array with an RLE mask from ``keep_runs``."""
    mask = flatten(
        transform(run_lengths, lambda length, i: array_repeat(i % 2 == 0, length))
    )
    return let(mask, lambda keep: F.filter(items, lambda _, i: keep[i]))


def remove_word_spans(text: Column, spans: Column, separators: str) -> Column:
    """Remove the words in merged ``spans`` from the text, along with their trailing separators."""
    leading_separators = regexp_extract(text, f"^[{separators}]*", 0)
    remaining_text = let(
        regexp_extract_all(text, lit(f"[^{separators}]+[{separators}]*"), 0),
        lambda words: array_join(
            apply_rle_mask(words, keep_runs(spans, size(words))), ""
        ),
    )
    return when(size(spans) > 0, concat(leading_separators, remaining_text)).otherwise(
        text
    )
