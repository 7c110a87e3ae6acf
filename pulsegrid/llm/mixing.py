"""Mix sources to target weights with a low-discrepancy schedule, using only built-in functions.

Each source's documents are shuffled, concatenated, repeated if necessary and split into blocks with
a fixed word count. Van der Corput points, mapped through the cumulative weights, assign a source to
each slot of the schedule, and a source's n-th slot holds its n-th block. Any contiguous range of
the schedule therefore approximates the target proportions, not just the schedule as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    explode,
    expr,
    getbit,
    greatest,
    least,
    lit,
    lpad,
    nanvl,
    reverse,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pulsegrid.llm.columns import (
    pack_row,
    document_key,
    deduplicate_packed_rows,
    null_to_empty,
    unpack_row,
    split_words,
)
from pulsegrid.llm.groups import with_offsets
from pulsegrid.operators.skew import compute_group_sizes, salted_join
from pulsegrid.sources.scratch import materialize

# Points are bucketed by this many leading bits, which turns a range join into an equi-join.
_CELL_BITS = 12


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a weighted mixture of sources.

    ``targets`` has one row per source. ``pieces`` defines the training order: sorted by ``slot``
    and ``place``, each row selects ``n_words`` words of ``doc_id``, starting at ``first_word``.
    """

    docs: DataFrame
    layout: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Report how many words are sampled from each input row.

        Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        """
        return self._taken().select(
            "document.doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def documents(self) -> DataFrame:
        """Return each input row, whole and unchanged, once for each time it is sampled.

        A document truncated by its source's quota counts if at least half of it is sampled.
        """
        n_copies = F.round(try_divide("taken", "size")).cast("long")
        counts = (
            self._taken()
            .groupBy("document", "origin")
            .agg(F.sum(n_copies).alias("times"))
        )
        join_keys = {"document": document_key(), "origin": _source_join_key()}
        rows = deduplicate_packed_rows(pack_row(self.docs, **join_keys), *join_keys)
        sampled = rows.join(counts.filter("times > 0"), list(join_keys)).select(
            "times", "row"
        )
        return unpack_row(sampled.select("row", explode(sequence(lit(1), "times"))))

    def _taken(self) -> DataFrame:
        join_keys = ["origin", "offset", "size"]
        word_counts = self.pieces.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        return self.layout.join(word_counts, join_keys, "left").fillna(0, ["taken"])


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``docs`` (``doc_id``, ``text``, ``source``) by ``source`` and ``weight``.

    A total of ``budget`` times the corpus word count is allocated to the sources by weight. Each
    source is capped at ``max_epochs`` times its own word count, and the excess is redistributed to
    the others. Each contributes exactly its target, rounded to a whole word, so its last block may
    be partial. The result is deterministic for a given seed, regardless of partitioning.

    A null source is treated like any other. Sources without a positive weight contribute nothing,
    and multiple weights for a source are summed. Null and blank texts have size 0 and are never
    sampled; a long text spans several blocks. Every row is a document, even if its id is null or
    duplicated. Other columns are passed through only by ``Mixture.documents``.
    """
    if budget < 0 or min(max_epochs, block_words) < 1:
        raise ValueError(
            "budget must not be negative; max_epochs and block_words must be positive"
        )
    size = F.size(split_words(null_to_empty())).cast("long")
    doc_sizes = materialize(
        pack_row(
            docs, document=document_key(), origin=_source_join_key(), size=size
        ).drop("row")
    )
    source_sizes = compute_group_sizes(doc_sizes, "origin", source_size=F.sum("size"))
    targets = _with_targets(source_sizes, weights, budget, max_epochs)
    targets = materialize(_with_block_ranges(targets, block_words))

    sort_key = xxhash64(lit(seed), "document")
    shuffled = with_offsets(doc_sizes, ["origin"], col("size"), sort_key, ["document"])
    layout = materialize(
        salted_join(shuffled, targets, "origin", "document", sizes=targets)
    )
    pieces = _split_into_blocks(layout, block_words).join(
        schedule_slots(targets), ["low", "rank"]
    )
    return Mixture(docs, layout, targets, pieces.drop("low"))


def schedule_slots(ranges: DataFrame) -> DataFrame:
    """Assign slots to sources, given their contiguous block ranges ``[low, high)``.

    The point for slot ``i`` is the bit reversal of ``i``, and the slot is assigned to the range
    containing that point. Over a power of two the points form a permutation, so each source's slot
    count equals the length of its range; slots whose points fall outside all ranges are unused.
    Returns ``slot``, the source's ``low`` and the slot's ``rank`` within its source.
    """
    n_blocks = ranges.agg(F.max("high")).first()[0] or 0
    n_bits = max(n_blocks - 1, 1).bit_length()
    shift = max(n_bits - _CELL_BITS, 0)
    point = conv(reverse(lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("long")
    points = ranges.sparkSession.range(1 << n_bits).select(
        col("id").alias("slot"), point.alias("point")
    )
    cells = sequence(shiftright("low", shift), shiftright(col("high") - 1, shift))
    range_cells = ranges.filter("low < high").select(
        "low", "high", explode(cells).alias("cell")
    )
    candidates = points.withColumn("cell", shiftright("point", shift)).join(
        range_cells, "cell"
    )
    return candidates.filter("low <= point AND point < high").select(
        "slot", "low", _count_earlier_slots(n_bits).alias("rank")
    )


def _count_earlier_slots(n_bits: int) -> Column:
    """Count the earlier slots in the same range arithmetically, avoiding a window function.

    Each set bit of a slot number represents the earlier slots that first differ from it in that
    bit. Their points are evenly spaced, so those within a range can be counted by division.
    """

    def count_for_bit(bit: int) -> Column:
        spacing = 1 << (n_bits - bit)
        round_up = spacing - 1 - col("point") % (spacing // 2)
        high, low = (
            shiftright(col(end) + round_up, n_bits - bit) for end in ("high", "low")
        )
        return getbit("slot", lit(bit)) * (high - low)

    return sum(count_for_bit(bit) for bit in range(n_bits))


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").alias("source"))


def _with_targets(
    sources: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's target word count by water-filling. Expects one row per source.

    Sources saturate in order of capacity per unit weight. For each source, assuming that all
    earlier ones are saturated gives a level (words per unit weight) for the remaining sources. The
    maximum of these is the true level.
    """
    totals = weights.groupBy(_source_join_key().alias("origin")).agg(
        F.sum("weight").alias("weight")
    )
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    weighted = sources.join(totals, "origin", "left").withColumn("weight", weight)
    capacity = when(col("weight") > 0, max_epochs * col("source_size")).otherwise(0)

    window = Window.orderBy(try_divide(capacity, "weight"), "origin")
    preceding = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    global_window = Window.partitionBy()
    allocated = F.sum(capacity).over(preceding) - capacity
    remaining = budget * F.sum("source_size").over(global_window) - allocated
    levels = weighted.withColumn(
        "level", try_divide(remaining, F.sum("weight").over(following))
    )
    target = least(capacity, F.max("level").over(global_window) * col("weight"))
    return levels.withColumn("target", target).drop("level")


def _with_block_ranges(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota`` and cumulative block range ``[low, high)``."""
    n_blocks = expr(f"(quota + {block_words - 1}) div {block_words}")
    high = F.sum(n_blocks).over(Window.orderBy("origin"))
    quotas = targets.withColumn("quota", F.round("target").cast("long"))
    return quotas.withColumns({"low": high - n_blocks, "high": high})


def _split_into_blocks(layout: DataFrame, block_words: int) -> DataFrame:
    """Return one row per document, epoch and block, up to each source's word quota."""
    epochs = sequence(lit(0), expr("(quota - 1 - offset) div source_size"))
    by_epoch = layout.filter("size > 0 AND offset < quota").withColumn(
        "epoch", explode(epochs)
    )
    start = col("epoch") * col("source_size") + col("offset")
    spans = by_epoch.withColumns(
        {"start": start, "end": least(start + col("size"), "quota")}
    )
    ranks = expr(f"sequence(start div {block_words}, (`end` - 1) div {block_words})")
    block_start = col("rank") * block_words
    piece_start = greatest("start", block_start)
    return spans.withColumn("rank", explode(ranks)).select(
        "document.doc_id",
        "epoch",
        (piece_start - block_start).alias("place"),
        (piece_start - col("start")).alias("first_word"),
        (least("end", block_start + block_words) - piece_start).alias("n_words"),
        *("origin", "offset", "size", "low", "rank"),
    )
