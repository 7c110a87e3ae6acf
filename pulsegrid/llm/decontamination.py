"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-gram hashes are broadcast. Every document n-gram is looked up in that index,
and each hash match is verified word by word. The corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    col,
    concat,
    expr,
    size,
    sort_array,
    xxhash64,
)

from pulsegrid.llm.columns import (
    NOT_ALPHANUMERIC,
    pack_row,
    with_columns_no_inline,
    null_to_empty,
    unpack_row,
)
from pulsegrid.llm.groups import with_offsets
from pulsegrid.llm.spans import (
    SPANS_SCHEMA,
    remove_word_spans,
    merge_spans,
    empty_spans,
    total_length,
)
from pulsegrid.llm.words import (
    TokenizedTexts,
    build_translation_table,
    tokenize_in_chunks,
)
from pulsegrid.sources.scratch import materialize

_TRANSLATION_TABLE = build_translation_table(NOT_ALPHANUMERIC, fold_case=True)
_SCAN_RESULT_SCHEMA = f"n_words long, spans {SPANS_SCHEMA}, item_ids array<string>"
_SCAN_RESULT_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "item_ids": pa.list_(pa.string()),
    }
)


class Benchmark:
    """Test items (``item_id``, ``text``) that must not leak into training documents (``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Items
    are split into overlapping n-grams of ``window_words`` words, and a shorter item is a single
    n-gram. A document word is contaminated if it falls within a matching n-gram.

    At most ``bytes_per_pass`` of item text, plus one item, are broadcast at a time; a larger
    benchmark takes several passes over the corpus and gives the same result.

    Null and empty texts have no words, in both items and documents. Items that share an id count as
    one item, and an item with a null id is matched but not reported. Each document row is processed
    independently, regardless of length. Its other columns are preserved unless an output column has
    the same name.
    """

    def __init__(
        self, items: DataFrame, window_words: int = 10, bytes_per_pass: int = 16 << 20
    ):
        if min(window_words, bytes_per_pass) < 1:
            raise ValueError("window_words and bytes_per_pass must be positive")
        self._items = items
        self._window_words = window_words
        self._bytes_per_pass = bytes_per_pass

    def find_in(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_hit``, ``hit_spans`` (word offsets) and ``item_ids`` (sorted strings)."""
        n_hit = total_length(col("hit_spans"))
        return unpack_row(
            self._scan(docs), "n_words", "hit_spans", "item_ids", n_hit=n_hit
        )

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """Return only the rows with no contaminated words."""
        return unpack_row(self._scan(docs).filter(size("hit_spans") == 0))

    def cut_spans(self, docs: DataFrame) -> DataFrame:
        """Return all rows with contaminated words removed from ``text``."""
        cleaned = remove_word_spans(col("row.text"), col("hit_spans"), NOT_ALPHANUMERIC)
        return unpack_row(self._scan(docs), text=cleaned)

    def _scan(self, docs: DataFrame) -> DataFrame:
        scanned = pack_row(
            docs, spans=empty_spans(), items=array().cast("array<string>")
        )
        broadcast_index = None
        for index in self._window_sets():
            if broadcast_index is not None:
                scanned = materialize(scanned)
                broadcast_index.destroy()
            broadcast_index = docs.sparkSession.sparkContext.broadcast(
                cloudpickle.dumps(index)
            )
            scan_result = _make_scan_udf(broadcast_index)(
                null_to_empty("row.text").cast("binary")
            )
            scanned = scanned.withColumn("new", scan_result).select(
                "row",
                "new.n_words",
                concat("spans", "new.spans").alias("spans"),
                array_union("items", "new.item_ids").alias("items"),
            )
        return with_columns_no_inline(
            scanned, hit_spans=merge_spans(col("spans")), item_ids=sort_array("items")
        )

    def _window_sets(self) -> Iterator[_NgramIndex]:
        items = self._items.select(
            col("item_id").cast("string"), null_to_empty().cast("binary").alias("text")
        ).distinct()
        items_with_offsets = with_offsets(
            items, [], F.length("text") + 1, xxhash64("item_id", "text")
        )
        batch_id_expr = expr(f"offset div {self._bytes_per_pass}")
        batched_items = materialize(
            items_with_offsets.withColumn("part", batch_id_expr)
        )
        for batch_id in range((batched_items.agg(F.max("part")).first()[0] or 0) + 1):
            batch = batched_items.filter(col("part") == batch_id).toArrow().to_pydict()
            yield _NgramIndex(batch["item_id"], batch["text"], self._window_words)


class _NgramIndex:
    """Benchmark n-grams sorted by hash, with a hash-prefix filter that rejects most non-matches."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], window_words: int
    ):
        tokens = TokenizedTexts(texts, _TRANSLATION_TABLE)
        starts, lengths = tokens.shingles(window_words)
        hashes = tokens.hashes(starts, lengths)
        order = np.argsort(hashes)
        locations = [
            tokens.text_of(starts),
            tokens.starts[starts],
            tokens.ends[starts + lengths - 1],
        ]
        self._item_ids, self._data = item_ids, tokens.data
        self._lengths = np.unique(lengths).tolist()
        self._hashes = hashes[order]
        self._places = np.column_stack(locations).astype(np.uint32)[order]
        prefix_bits = max(18, len(hashes).bit_length() + 3)
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def findings(self, tokens: TokenizedTexts) -> list[tuple]:
        """Return the word count, matched spans and matched item ids for each text."""
        spans = [[] for _ in tokens.counts]
        matched_ids = [set() for _ in tokens.counts]
        for length in self._lengths:
            for text_idx, start, item_ids in self._occurrences(tokens, length):
                last_span = spans[text_idx][-1] if spans[text_idx] else None
                if last_span and last_span["start"] <= start <= last_span["end"]:
                    last_span["end"] = max(last_span["end"], start + length)
                else:
                    spans[text_idx].append({"start": start, "end": start + length})
                matched_ids[text_idx] |= item_ids
        non_null_ids = (list(item_ids - {None}) for item_ids in matched_ids)
        return list(zip(tokens.counts.tolist(), spans, non_null_ids, strict=True))

    def _occurrences(
        self, tokens: TokenizedTexts, length: int
    ) -> Iterator[tuple[int, int, set]]:
        """Yield (text index, word offset, item ids) per verified ``length``-gram match, in text order."""
        starts = tokens.window_starts(length)
        hashes = tokens.hashes(starts, length)
        candidates = np.flatnonzero(self._occupied[hashes >> self._shift])
        lows = np.searchsorted(self._hashes, hashes[candidates], side="left")
        highs = np.searchsorted(self._hashes, hashes[candidates], side="right")
        starts = starts[candidates]
        text_indices = tokens.text_of(starts)
        byte_ranges = tokens.starts[starts], tokens.ends[starts + length - 1]
        hits = np.column_stack(
            [
                text_indices,
                starts - tokens.bounds[text_indices],
                *byte_ranges,
                lows,
                highs,
            ]
        )
        match_cache: dict[bytes, set] = {}
        for text_idx, word_offset, start, end, low, high in hits[lows < highs].tolist():
            ngram = tokens.data[start:end]
            if ngram not in match_cache:
                match_cache[ngram] = self._items_with(ngram.split(), low, high)
            if match_cache[ngram]:
                yield text_idx, word_offset, match_cache[ngram]

    def _items_with(self, ngram: list[bytes], low: int, high: int) -> set[str | None]:
        return {
            self._item_ids[item_idx]
            for item_idx, start, end in self._places[low:high].tolist()
            if self._data[start:end].split() == ngram
        }


def _make_scan_udf(broadcast_index: Broadcast) -> Callable[[Column], Column]:
    @arrow_udf(_SCAN_RESULT_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = cloudpickle.loads(broadcast_index.value)
        for texts in batches:
            rows = [
                row
                for tokens in tokenize_in_chunks(texts, _TRANSLATION_TABLE)
                for row in index.findings(tokens)
            ]
            yield pa.array(rows, _SCAN_RESULT_ARROW_TYPE)

    return scan
