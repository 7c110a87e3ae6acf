"""Deduplicate long passages across documents with a sparse suffix array.

Only suffixes at minimiser positions are retained, about one word in twenty. Suffixes whose anchor
occurs in another text are joined to their surrounding words, sorted and compared with their
neighbours, extending matches right and left. Overlapping matches are then merged into passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    dense_rank,
    flatten,
    inline,
    inline_outer,
    lit,
    monotonically_increasing_id,
    octet_length,
    reverse,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from pulsegrid.llm.columns import (
    WHITESPACE,
    pack_row,
    with_columns_no_inline,
    document_key,
    fingerprint,
    named_struct,
    null_to_empty,
    unpack_row,
    split_words,
)
from pulsegrid.llm.groups import filter_groups
from pulsegrid.llm.spans import (
    remove_word_spans,
    merge_spans,
    empty_spans,
    total_length,
)
from pulsegrid.llm.suffixes import extend_matches, minimisers, rebatch_by_anchor
from pulsegrid.llm.words import build_translation_table, tokenize_in_chunks
from pulsegrid.operators.ordering import first_per_group
from pulsegrid.sources.scratch import materialize

_TRANSLATION_TABLE = build_translation_table(WHITESPACE, fold_case=False)


@dataclass(frozen=True)
class PassageSearch:
    """Finds every passage of at least ``min_words`` words that appears verbatim in two documents.

    Words are split on ASCII whitespace and compared by case-sensitive hash. The document with the
    lowest id (nulls last) holds the original; repeats within a single document are ignored. Null,
    blank and short texts have no passages, and long texts are not truncated. Rows with the same id
    and text are treated as one document and get the same result.

    The other settings affect only performance. Longer anchors produce more suffixes but fewer false
    candidates, and an anchor with more than ``max_suffixes`` is not sorted in a single task.
    """

    min_words: int = 50
    anchor_words: int = 12
    max_suffixes: int = 1024

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must be between 1 and min_words")

    def find(self, docs: DataFrame) -> DataFrame:
        """Find the documents in ``docs`` (``doc_id``, ``text``) that contain a duplicate passage.

        Returns ``document`` (a key built from id and text) and two arrays of word spans:
        ``repeated`` for all duplicate passages, and ``copied`` for those in an earlier document.
        """
        rows = docs.select(
            document_key().alias("document"), null_to_empty().alias("text")
        )
        anchored = materialize(self._anchored(rows)).filter(
            col("n_words") >= self.min_words
        )
        candidates = materialize(_with_shared_anchors(anchored, rows))
        spans = (
            self._sorted_matches(candidates)
            .unionByName(self._crowded_matches(candidates))
            .unionByName(_find_exact_duplicates(anchored))
        )
        span = struct("start", "end")
        spans_by_doc = spans.groupBy("document").agg(
            collect_list(span).alias("all"),
            collect_list(when(col("later"), span)).alias("later"),
        )
        merged = {
            "repeated": merge_spans(col("all")),
            "copied": merge_spans(col("later")),
        }
        return with_columns_no_inline(spans_by_doc, **merged).select(
            "document", *merged
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove copied passages from ``text``, keeping the originals and every row of ``docs``.

        Adds ``has_repeat`` and ``n_repeated_words``, which also count originals, plus
        ``n_removed_words`` and ``removed_spans``. Input columns with these names are overwritten.
        """
        matches = materialize(self.find(docs))
        joined = pack_row(docs, document=document_key()).join(
            matches, "document", "left"
        )
        repeated, copied = (
            coalesce(name, empty_spans()) for name in ("repeated", "copied")
        )
        return unpack_row(
            joined,
            text=remove_word_spans(col("row.text"), copied, WHITESPACE),
            has_repeat=size(repeated) > 0,
            n_repeated_words=total_length(repeated),
            n_removed_words=total_length(copied),
            removed_spans=copied,
        )

    def _anchored(self, docs: DataFrame) -> DataFrame:
        min_words = self.min_words
        anchor_words = self.anchor_words
        entry_ddl = "struct<anchor: long, at: int, first: int, last: int>"

        @arrow_udf(f"n_words int, entries array<{entry_ddl}>")
        def extract_anchors(texts: pa.Array) -> pa.Array:
            chunks = []
            for tokens in tokenize_in_chunks(texts, _TRANSLATION_TABLE):
                entries = minimisers(tokens, min_words, anchor_words)
                fields = [tokens.counts.astype("int32"), entries]
                chunks.append(
                    pa.StructArray.from_arrays(fields, ["n_words", "entries"])
                )
            return pa.concat_arrays(chunks)

        anchored = docs.withColumn("scan", extract_anchors(col("text").cast("binary")))
        row_id = monotonically_increasing_id().alias("number")
        content_hash = fingerprint(col("text")).alias("content")
        return anchored.select("document", row_id, content_hash, "scan.*")

    def _sorted_matches(self, candidates: DataFrame) -> DataFrame:
        min_words = self.min_words

        def to_suffix(entry: Column) -> Column:
            anchor_pos = entry["at"]
            start = entry["first"]
            end = entry["last"] + min_words
            return named_struct(
                anchor=entry["anchor"],
                at=anchor_pos,
                right=F.slice("words", anchor_pos + 1, end - anchor_pos),
                left=reverse(F.slice("words", start + 1, anchor_pos - start)),
            )

        def match_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_anchor(batches):
                yield from extend_matches(batch, min_words)

        entries = F.filter(
            "entries", lambda entry: entry["group_size"] <= self.max_suffixes
        )
        suffixes = candidates.select(
            "document", "number", inline(transform(entries, to_suffix))
        )
        ordered = suffixes.repartition("anchor").sortWithinPartitions("anchor", "right")
        span_schema = StructType.fromDDL("start int, end int, later boolean")
        return ordered.mapInArrow(
            match_suffixes, StructType([ordered.schema["document"], *span_schema])
        )

    def _crowded_matches(self, candidates: DataFrame) -> DataFrame:
        """Match word windows by hash for skewed anchors with more than ``max_suffixes`` suffixes.

        A window is a copy unless its document is the first to contain it. Only the first two
        documents per window are therefore needed, and Spark drops the rest before the shuffle.
        """

        def get_starts(entry: Column) -> Column:
            return sequence(entry["first"], entry["last"])

        def hash_windows(entry: Column) -> Column:
            def hash_window(start: Column) -> Column:
                window_hash = xxhash64(F.slice("words", start + 1, self.min_words))
                return named_struct(
                    start=start, anchor=entry["anchor"], window=window_hash
                )

            return transform(get_starts(entry), hash_window)

        def to_spans(starts: Column, is_copy: bool) -> Column:
            spans = transform(
                starts, lambda i: named_struct(start=i, end=i + self.min_words)
            )
            return transform(
                merge_spans(spans), lambda s: s.withField("later", lit(is_copy))
            )

        entries = F.filter(
            "entries", lambda entry: entry["group_size"] > self.max_suffixes
        )
        skewed = candidates.withColumn("entries", entries).filter(size("entries") > 0)
        by_hash = Window.partitionBy("anchor", "window")
        originals = (
            skewed.select(
                "document", inline(flatten(transform("entries", hash_windows)))
            )
            .withColumn("holder", dense_rank().over(by_hash.orderBy("document")))
            .filter("holder <= 2")
            .withColumn("lent", when(F.max("holder").over(by_hash) > 1, col("start")))
            .filter("holder = 1")
            .groupBy("document")
            .agg(collect_list("start").alias("own"), collect_list("lent").alias("lent"))
        )
        first_seen, shared = (coalesce(name, array()) for name in ("own", "lent"))
        starts = skewed.withColumn("all", flatten(transform("entries", get_starts)))
        spans = concat(
            to_spans(array_except("all", first_seen), True), to_spans(shared, False)
        )
        return starts.join(originals, "document", "left").select(
            "document", inline(spans)
        )


def _with_shared_anchors(anchored: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the shared anchor entries and word hashes of each distinct text sharing an anchor."""
    distinct_texts = materialize(
        first_per_group(anchored, ["content"], ["document", "number"])
    )
    entries = distinct_texts.select("number", inline_outer("entries"))
    shared_entries = filter_groups(
        entries,
        "anchor",
        "number",
        "low < high",
        low=F.min("number"),
        high=F.max("number"),
    )
    entry = struct("anchor", "at", "first", "last", "group_size")
    entries_by_text = shared_entries.groupBy("number").agg(
        collect_list(entry).alias("entries")
    )
    distinct_docs = first_per_group(docs, ["document"], [octet_length("text")])
    word_hashes = transform(
        split_words(col("text")), lambda word: xxhash64(word) % (1 << 31)
    )
    return (
        entries_by_text.join(distinct_texts.select("number", "document"), "number")
        .join(distinct_docs, "document")
        .select(
            "document",
            "number",
            "entries",
            word_hashes.cast("array<int>").alias("words"),
        )
    )


def _find_exact_duplicates(anchored: DataFrame) -> DataFrame:
    """Return full-length spans for identical texts, as only the first enters the suffix array."""
    copies = filter_groups(
        anchored,
        "content",
        "document",
        "low < high",
        low=F.min("document"),
        high=F.max("document"),
    )
    return copies.selectExpr(
        "document", "0 AS start", "n_words AS end", "document > low AS later"
    )
