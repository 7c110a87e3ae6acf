"""Sharding with fixed virtual slots and a versioned slot-to-shard map.

Records are hashed to slots, so any job can compute a record's slot. Shard assignments are stored
only in a small map. Rebalancing updates that map, so only records in reassigned slots have to move.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from pulsegrid.llm.columns import pack_row, null_to_empty, unpack_row
from pulsegrid.llm.groups import with_offsets
from pulsegrid.sources.files import Folder
from pulsegrid.sources.scratch import create_lookup_df, materialize

RECORD_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class ShardMap:
    """Slot-to-shard mapping. Records whose text hashes to a hot (``crowded``) slot are rehashed."""

    version: int
    n_shards: int
    shard_of: Sequence[int]
    crowded: Sequence[int]

    def moved_since(self, previous: ShardMap) -> list[int]:
        """Return the slots reassigned to a different shard since ``previous``."""
        return [
            slot
            for slot, shard in enumerate(self.shard_of)
            if shard != previous.shard_of[slot]
        ]


class ShardMapStore:
    """Store immutable versions of a shard map as files in a directory."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)

    def versions(self) -> list[int]:
        stems = (name.removesuffix(".json") for name in self._folder.names())
        return [int(stem) for stem in stems if stem.isdigit()]

    def load(self, version: int | None = None) -> ShardMap:
        """Load the given version, defaulting to the latest."""
        version = version or max(self.versions(), default=0)
        if version not in self.versions():
            raise FileNotFoundError(f"no such shard map in {self._folder.location}")
        return ShardMap(**json.loads(self._folder.read_text(f"{version:08d}.json")))

    def balance(
        self,
        docs: DataFrame,
        n_shards: int,
        n_slots: int = 4096,
        tolerance: float = 0.01,
    ) -> ShardMap:
        """Publish and return a new map version that balances ``docs`` across shards by byte size.

        The first version fixes ``n_slots``. Later versions only move slots off shards that were
        removed or exceed the target size by more than ``tolerance``. Identical texts share a slot
        unless that slot alone exceeds the target shard size, in which case its records are salted
        by ID across all slots.
        """
        previous = (
            self.load() if self.versions() else ShardMap(0, 0, [-1] * n_slots, [])
        )
        n_slots = len(previous.shard_of)
        if not 1 <= n_shards <= n_slots:
            raise ValueError(f"n_shards must be between 1 and the {n_slots} slots")
        records = materialize(_prepare_records(docs).drop("row"))
        slot_sizes = _collect_slot_sizes(records, n_slots, [])
        target_size = sum(slot_sizes) / n_shards
        hot_slots = sorted(
            {
                *previous.crowded,
                *(s for s, size in enumerate(slot_sizes) if size > target_size),
            }
        )
        if hot_slots:
            slot_sizes = _collect_slot_sizes(records, n_slots, hot_slots)
        slot_to_shard = _rebalance_slots(
            previous.shard_of, slot_sizes, n_shards, tolerance
        )
        new_map = ShardMap(previous.version + 1, n_shards, slot_to_shard, hot_slots)
        self._folder.publish_text(
            f"{new_map.version:08d}.json", json.dumps(asdict(new_map))
        )
        return new_map


def assign_shards(docs: DataFrame, shard_map: ShardMap) -> DataFrame:
    """Add ``size``, ``virtual_slot`` and ``shard`` columns without a shuffle.

    ``docs`` must contain ``doc_id`` and ``text``. The size is the text's UTF-8 byte length plus a
    fixed overhead. Null texts count as empty, and long texts are never split. Null IDs are hashed
    like any other value, and rows with the same ID and text are colocated. Input columns with the
    same names as the output columns are overwritten.
    """
    slot = _virtual_slot(len(shard_map.shard_of), shard_map.crowded)
    shard_lookup = create_lookup_df(
        docs.sparkSession, enumerate(shard_map.shard_of), "virtual_slot int, shard int"
    )
    assigned = _prepare_records(docs).withColumn("virtual_slot", slot)
    return unpack_row(
        assigned.join(broadcast(shard_lookup), "virtual_slot"),
        "size",
        "virtual_slot",
        "shard",
    )


def with_positions(sharded_docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add a zero-based ``position`` within each shard, in a deterministic pseudorandom order."""
    sort_key = xxhash64(lit(seed), "doc_id", "virtual_slot", "size")
    packed = pack_row(sharded_docs, shard=col("shard"), draw=sort_key)
    return unpack_row(
        with_offsets(packed, ["shard"], lit(1), col("draw")), position=col("offset")
    )


def write_shards(df: DataFrame, location: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with a sorted position range per file."""
    partitioned = df.repartitionByRange("shard", "position")
    partitioned.sortWithinPartitions("shard", "position").write.parquet(
        location, partitionBy="shard"
    )


def _prepare_records(docs: DataFrame) -> DataFrame:
    return pack_row(
        docs,
        size=octet_length(null_to_empty()).cast("long") + RECORD_OVERHEAD_BYTES,
        text_hash=xxhash64(null_to_empty()),
        id_hash=xxhash64("doc_id"),
    )


def _virtual_slot(n_slots: int, hot_slots: Sequence[int]) -> Column:
    base_slot = pmod("text_hash", lit(n_slots))
    salted_slot = pmod(xxhash64("text_hash", "id_hash"), lit(n_slots))
    return (
        when(base_slot.isin(list(hot_slots)), salted_slot)
        .otherwise(base_slot)
        .cast("int")
    )


def _collect_slot_sizes(
    records: DataFrame, n_slots: int, hot_slots: Sequence[int]
) -> list[int]:
    size_by_slot = dict(
        records.groupBy(_virtual_slot(n_slots, hot_slots)).sum("size").collect()
    )
    return [size_by_slot.get(slot, 0) for slot in range(n_slots)]


def _rebalance_slots(
    previous_shards: Sequence[int],
    slot_sizes: Sequence[int],
    n_shards: int,
    tolerance: float,
) -> list[int]:
    """Greedily reassign the slots that must move, largest first, to the least-loaded shard."""
    target_size = sum(slot_sizes) / n_shards
    shard_sizes = dict.fromkeys(range(n_shards), 0)
    for shard, size in zip(previous_shards, slot_sizes, strict=True):
        if shard in shard_sizes:
            shard_sizes[shard] += size
    overloaded = {
        shard
        for shard, total in shard_sizes.items()
        if total > target_size * (1 + tolerance)
    }

    unassigned_slots = []
    for slot in sorted(range(len(slot_sizes)), key=lambda slot: -slot_sizes[slot]):
        shard = previous_shards[slot]
        if shard not in shard_sizes:
            unassigned_slots.append(slot)
        elif shard in overloaded and 0 < slot_sizes[slot] < 2 * (
            shard_sizes[shard] - target_size
        ):
            shard_sizes[shard] -= slot_sizes[slot]
            unassigned_slots.append(slot)

    slot_to_shard = list(previous_shards)
    shard_heap = sorted((total, shard) for shard, total in shard_sizes.items())
    for slot in unassigned_slots:
        total, shard = shard_heap[0]
        heapq.heapreplace(shard_heap, (total + slot_sizes[slot], shard))
        # Assign empty slots round-robin so that future records are evenly distributed.
        slot_to_shard[slot] = shard if slot_sizes[slot] else slot % n_shards
    return slot_to_shard
