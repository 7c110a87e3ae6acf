"""Line deduplication by a range-partitioned sort of line hashes, using only built-in functions.

Duplicate detection never shuffles text. It returns a run-length encoded bitmap per document, which
can be stored alongside the corpus and applied at read time.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_set,
    count,
    explode,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    size,
    split,
    struct,
    when,
)

from pulsegrid.llm.columns import (
    pack_row,
    with_columns_no_inline,
    document_key,
    fingerprint,
    lowercase_ascii,
    named_struct,
    null_to_empty,
    unpack_row,
)
from pulsegrid.llm.spans import keep_runs, apply_rle_mask, merge_spans, total_length
from pulsegrid.session import get_salt_count
from pulsegrid.sources.scratch import materialize


def build_line_bitmaps(
    docs: DataFrame, min_documents: int = 2, keep_first: bool = True
) -> DataFrame:
    """Build a bitmap of the lines to keep for each document in ``docs`` (``doc_id``, ``text``).

    Lines are compared after trimming whitespace and lower-casing A-Z. A line found in at least
    ``min_documents`` rows is dropped everywhere, except that ``keep_first`` retains its first
    occurrence by id (nulls last) and position. Blank lines are always kept.

    Returns ``document`` (a key derived from id and text), ``n_lines``, ``n_dropped`` and
    ``keep_runs``, the alternating run lengths of kept and dropped lines. A null or empty text is one
    blank line. Rows with the same id and text each count as a document and share one bitmap. Other
    columns are ignored.
    """
    lines = materialize(_hash_lines(docs))
    non_blank_lines = lines.filter(col("line").isNotNull())
    dropped_lines = non_blank_lines.join(
        _find_frequent_lines(non_blank_lines, min_documents), ["line", "block"]
    )
    if keep_first:
        dropped_lines = dropped_lines.filter(
            struct("document", "position") != col("first")
        )

    span = named_struct(start=col("position"), end=col("position") + 1)
    all_docs = lines.filter("position = 0").select("document", "n_lines")
    dropped_spans = dropped_lines.select("document", "n_lines", span.alias("span"))
    spans_by_doc = (
        dropped_spans.unionByName(all_docs, allowMissingColumns=True)
        .groupBy("document", "n_lines")
        .agg(collect_set("span").alias("spans"))
    )
    return with_columns_no_inline(
        spans_by_doc, dropped=merge_spans(col("spans"))
    ).select(
        "document",
        col("n_lines").cast("long"),
        total_length(col("dropped")).alias("n_dropped"),
        keep_runs(col("dropped"), col("n_lines")).alias("keep_runs"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the dropped lines from each row's ``text`` and add ``n_lines`` and ``n_dropped``.

    A null text stays null. A text without a bitmap, such as one modified after the bitmaps were
    built, is left unchanged and has null counts. Existing columns with the same names are replaced.
    """
    joined = pack_row(docs, document=document_key()).join(bitmaps, "document", "left")
    text = col("row.text")
    filtered_text = array_join(
        apply_rle_mask(_split_lines(text), col("keep_runs")), "\n"
    )
    cleaned = when(col("n_dropped") > 0, filtered_text).otherwise(text)
    return unpack_row(joined, "n_lines", "n_dropped", text=cleaned)


def _split_lines(text: Column) -> Column:
    return split(null_to_empty(text), "\n")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one narrow row per line. ``block`` is a per-document salt that spreads frequent lines."""
    split_docs = docs.select(
        document_key().alias("document"),
        monotonically_increasing_id().alias("row_no"),
        _split_lines(col("text")).alias("lines"),
    ).withColumn("n_lines", size("lines"))
    lines = split_docs.select(
        "document",
        "row_no",
        "n_lines",
        posexplode_outer("lines").alias("position", "line"),
    )
    trimmed = btrim("line", lit(string.whitespace))
    return lines.withColumns(
        {
            "line": when(trimmed != "", fingerprint(lowercase_ascii(trimmed))),
            "block": pmod(F.hash("row_no"), lit(get_salt_count(docs.sparkSession))),
        }
    )


def _find_frequent_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return one row per frequent line and ``block``, with the line's global ``first`` occurrence.

    A scan of the sorted rows selects each document's first occurrence. Range partitioning keeps a
    line's blocks adjacent, so they are partially aggregated before the next shuffle, however many
    partitions they span.
    """
    window = Window.partitionBy("line", "block").orderBy(
        "document", "row_no", "position"
    )
    first_in_document = (
        lines.repartitionByRange("line", "block")
        .withColumn("row_before", lag("row_no").over(window))
        .filter(~col("row_before").eqNullSafe(col("row_no")))
    )
    line_stats = first_in_document.groupBy("line").agg(
        count("*").alias("n_documents"),
        F.min(struct("document", "position")).alias("first"),
        collect_set("block").alias("blocks"),
    )
    frequent_lines = line_stats.filter(col("n_documents") >= min_documents)
    return frequent_lines.select("line", "first", explode("blocks").alias("block"))
