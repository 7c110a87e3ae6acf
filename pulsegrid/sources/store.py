"""Versioned storage for tables and models, with atomic commits.

Each write goes to a new version directory and becomes visible once its manifest is committed
there. Readers use the latest manifest, so an interrupted job leaves the previous version current
and is safe to rerun. Nothing is overwritten or deleted; ``superseded`` lists the directories a
retention job may remove. Each table or model supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pulsegrid.operators.joins import force_sort_merge_join, split_by_keys
from pulsegrid.session import map_concurrently
from pulsegrid.sources.files import Folder
from pulsegrid.sources.scratch import new_scratch_path

_MANIFEST_FILE = "_manifest.json"
_CHANGE_NO_COL = "_change_no"
_DELETED_COL = "_deleted"
_PARTITION_COL = "_part"
_UNPARTITIONED = ""

# Maps each partition directory name to its (version, compaction level) layers, oldest first.
# The level counts how many times the rows were merged, or is None if they were not upserted.
PartitionLayers = dict[str, list[tuple[str, int | None]]]


def _format_version(number: int) -> str:
    return f"{number:08d}"


class Versions:
    """The numbered versions of one table or model."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._last_seen = 0

    def _listed(self) -> list[str]:
        return [name for name in self.folder.names() if name.isdigit()]

    def _last_number(self) -> int:
        """Return the highest version number in use.

        Streams create many versions, so list the directory once and then probe for newer ones.
        """
        self._last_seen = self._last_seen or max(map(int, self._listed()), default=0)
        while self.folder.has(_format_version(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

    def _newest(self) -> str | None:
        versions_desc = map(_format_version, range(self._last_number(), 0, -1))
        return next(
            (v for v in versions_desc if self.folder.has(f"{v}/{_MANIFEST_FILE}")), None
        )

    def exists(self) -> bool:
        return self._newest() is not None

    def manifest(self) -> dict:
        """Return the latest committed manifest, including its ``version`` and ``id``."""
        version = self._newest()
        if version is None:
            raise FileNotFoundError(f"nothing is stored at {self.folder.location}")
        return json.loads(self.folder.read_text(f"{version}/{_MANIFEST_FILE}"))

    def stamp(self) -> str | None:
        return self.manifest().get("stamp") if self.exists() else None

    def publish(
        self, manifest: dict, write_files: Callable[[str], None] | None = None
    ) -> None:
        """Call ``write_files``, if given, on a new version directory, then commit the version."""
        version = self._next_version()
        if write_files:
            write_files(self.folder / version)
        self._commit(version, manifest)

    def _next_version(self) -> str:
        return _format_version(self._last_number() + 1)

    def _commit(self, version: str, manifest: dict) -> None:
        manifest_json = json.dumps(
            {**manifest, "version": version, "id": uuid.uuid4().hex}
        )
        self.folder.publish_text(f"{version}/{_MANIFEST_FILE}", manifest_json)


class StoredTable(Versions):
    """A versioned Parquet table that supports replace, append and upsert.

    A write may include a ``stamp`` identifying its input, such as a micro-batch or upstream table
    versions. A restarted job compares stamps to skip work that is already committed.
    """

    MAX_PENDING_CHANGES = 16

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows with all upserts applied.

        ``partitions`` enables partition pruning; unpartitioned data is always included.
        """
        return reduce(DataFrame.unionByName, self.read_in_parts(partitions))

    def read_in_parts(self, partitions: Iterable[int] | None = None) -> list[DataFrame]:
        """Return the rows of ``read`` as separate DataFrames: delta rows, if any, then base rows."""
        manifest = self.manifest()
        schema, layers = StructType.fromJson(manifest["schema"]), manifest["layers"]
        if partitions is not None:
            selected_dirs = {
                _UNPARTITIONED,
                *(f"{_PARTITION_COL}={number}" for number in partitions),
            }
            layers = {
                name: stack for name, stack in layers.items() if name in selected_dirs
            }
        if not manifest["keys"]:
            return [
                self.spark.read.schema(schema).parquet(
                    *self._paths(layers, slice(None))
                )
            ]
        not_deleted = ~col(_DELETED_COL).eqNullSafe(True)
        parts = self._newest_rows(manifest, layers)
        return [df.filter(not_deleted).select(schema.names) for df in parts]

    def replace(self, df: DataFrame, stamp: str | None = None) -> DataFrame:
        """Replace the table contents with ``df`` and return them as read back from storage."""
        self._add_layer(df, _build_table_metadata(df, [], stamp), {}, level=None)
        return self.read()

    def read_or_build(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, building and storing it first if it does not exist."""
        return self.read() if self.exists() else self.replace(build_fn())

    def append(self, df: DataFrame, stamp: str | None = None) -> None:
        """Append ``df`` to the table, compacting any pending upserts first."""
        self.compact()
        self._add_layer(
            df, _build_table_metadata(df, [], stamp), self._layers(), level=None
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        clear: DataFrame | None = None,
        stamp: str | None = None,
        partition: Column | None = None,
    ) -> None:
        """Upsert ``df``, replacing all stored rows that match on the non-null ``keys``.

        Stored rows whose keys appear in ``clear`` are deleted, even if ``df`` has no replacement.
        ``partition`` is an integer expression that is constant per key, such as a time bucket.

        Only the delta is written. Once a partition has ``MAX_PENDING_CHANGES`` deltas at one level,
        they are merged into one at the next level (tiered compaction). Each row is thus rewritten
        only O(log n) times; other partitions and the base rows from ``replace`` are untouched.
        """
        keys = list(keys)
        drops_partitioning = partition is None and set(self._layers()) - {
            _UNPARTITIONED
        }
        if self.exists() and (self.manifest()["keys"] != keys or drops_partitioning):
            self.compact()
        delta_df = df.withColumn(_DELETED_COL, lit(False))
        if clear is not None:
            tombstones = clear.select(*keys, lit(True).alias(_DELETED_COL))
            delta_df = delta_df.unionByName(tombstones, allowMissingColumns=True)
        if _UNPARTITIONED in self._layers():
            partition = None
        manifest = _build_table_metadata(df, keys, stamp)
        delta_df = delta_df.withColumn(_CHANGE_NO_COL, lit(int(self._next_version())))
        self._add_layer(delta_df, manifest, self._layers(), 0, partition)
        self._merge_pending(manifest, 0, partition)

    def compact(self) -> None:
        """Compact pending upserts into one plain Parquet directory with only the current rows."""
        if self.exists() and (manifest := self.manifest())["keys"]:
            self.replace(self.read(), manifest["stamp"])

    def superseded(self) -> list[str]:
        """List old or uncommitted version directories that the table no longer references."""
        active_versions = {
            version for stack in self._layers().values() for version, _ in stack
        }
        latest_version = self.manifest()["version"]
        return [
            self.folder / v
            for v in self._listed()
            if v < latest_version and v not in active_versions
        ]

    def _layers(self) -> PartitionLayers:
        return self.manifest()["layers"] if self.exists() else {}

    def _paths(self, layers: PartitionLayers, layer_slice: slice) -> list[str]:
        return [
            self.folder / f"{v}/{name}"
            for name in layers
            for v, _ in layers[name][layer_slice]
        ]

    def _newest_rows(self, manifest: dict, layers: PartitionLayers) -> list[DataFrame]:
        """Return each key's latest rows or tombstone, without aggregating the base layers."""
        schema = StructType.fromJson(manifest["schema"]).add(_DELETED_COL, "boolean")
        reader = self.spark.read.schema(schema.add(_CHANGE_NO_COL, "integer"))
        keys = manifest["keys"]
        base_df = reader.parquet(*self._paths(layers, slice(1)))
        max_depth = max(map(len, layers.values()), default=0)
        if max_depth <= 1:
            return [base_df]
        delta_df = reader.parquet(*self._paths(layers, slice(1, None)))
        latest_per_key = delta_df.groupBy(*keys).agg(
            F.max(_CHANGE_NO_COL).alias(_CHANGE_NO_COL)
        )
        if max_depth > 2:
            delta_df = delta_df.join(
                latest_per_key, [*keys, _CHANGE_NO_COL], "left_semi"
            )
        if all(level is not None for stack in layers.values() for _, level in stack):
            return [delta_df, base_df.join(latest_per_key, keys, "left_anti")]
        # Base rows from ``replace`` far outnumber the delta rows, and most can skip the join.
        candidate_df, unchanged_df = split_by_keys(base_df, latest_per_key, keys)
        unmatched_df = candidate_df.join(
            force_sort_merge_join(latest_per_key), keys, "left_anti"
        )
        return [delta_df, unchanged_df.unionByName(unmatched_df)]

    def _merge_pending(
        self, manifest: dict, level: int, partition: Column | None
    ) -> None:
        layers = self._layers()
        threshold = self.MAX_PENDING_CHANGES
        recent_layers = {name: stack[-threshold:] for name, stack in layers.items()}
        layers_to_merge = {
            name: stack
            for name, stack in recent_layers.items()
            if [lvl for _, lvl in stack] == [level] * threshold
        }
        if layers_to_merge:
            retained_layers = layers | {
                name: layers[name][:-threshold] for name in layers_to_merge
            }
            merged_df = reduce(
                DataFrame.unionByName, self._newest_rows(manifest, layers_to_merge)
            )
            self._add_layer(merged_df, manifest, retained_layers, level + 1, partition)
            self._merge_pending(manifest, level + 1, partition)

    def _add_layer(
        self,
        df: DataFrame,
        manifest: dict,
        retained_layers: PartitionLayers,
        level: int | None,
        partition: Column | None = None,
    ) -> None:
        version = self._next_version()
        if partition is None:
            df.write.parquet(self.folder / version)
            partition_dirs = [_UNPARTITIONED]
        else:
            rebalanced_df = df.withColumn(_PARTITION_COL, partition).hint(
                "rebalance", _PARTITION_COL
            )
            rebalanced_df.write.parquet(
                self.folder / version, partitionBy=_PARTITION_COL
            )
            entries = Folder(self.spark, self.folder / version).names()
            partition_dirs = [
                name for name in entries if name.startswith(f"{_PARTITION_COL}=")
            ]
        updated_layers = {
            name: [*retained_layers.get(name, []), (version, level)]
            for name in partition_dirs
        }
        self._commit(version, manifest | {"layers": retained_layers | updated_layers})


def _build_table_metadata(df: DataFrame, keys: list[str], stamp: str | None) -> dict:
    return {"schema": df.schema.jsonValue(), "keys": keys, "stamp": stamp}


class Store:
    """A directory of named tables and models. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = str(location or new_scratch_path(spark, "output")).rstrip("/")

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.location}/{name}")

    def model(self, name: str) -> Versions:
        return Versions(self.spark, f"{self.location}/models/{name}")

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables concurrently and return them as read back from storage."""
        stored_dfs = map_concurrently(
            self.spark, lambda name: self.table(name).replace(tables[name]), tables
        )
        return dict(zip(tables, stored_dfs, strict=True))

    def write_reports(
        self, prefix: str, reports: Mapping[str, Callable[[], DataFrame]]
    ) -> None:
        """Compute several reports concurrently and store each as ``<prefix>_<name>``."""
        map_concurrently(
            self.spark,
            lambda name: self.table(f"{prefix}_{name}").replace(reports[name]()),
            reports,
        )
