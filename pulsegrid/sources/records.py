"""Batch and streaming access to one hospital's raw tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from pulsegrid.sources.files import Folder
from pulsegrid.sources.schemas import SCHEMAS, to_ddl, validate_schema
from pulsegrid.sources.store import Store, StoredTable

# Stamp prefix for a table with merged corrections, followed by the source fingerprint.
CORRECTED_COPY_PREFIX = "corrected copy of "


class StaleTableError(RuntimeError):
    """Raised when a stored table's input has changed since the table was built."""


class RawTableCatalog:
    """Catalog of a directory's raw tables, stored as ``<name>.parquet`` or written by a load job.

    A copy with merged corrections, in that directory or in ``corrected_store``, takes precedence
    over the original. Each table's schema is validated on first access.
    """

    def __init__(
        self, spark: SparkSession, location: str, corrected_store: Store | None = None
    ):
        self.spark = spark
        self._folder = Folder(spark, location)
        self._corrected = corrected_store
        self._sources: dict[str, str | StoredTable] = {}

    def __contains__(self, table: str) -> bool:
        return self._folder.has(f"{table}.parquet") or self._stored(table).exists()

    def __getitem__(self, table: str) -> DataFrame:
        source = self._source(table)
        if isinstance(source, StoredTable):
            return source.read()
        return self.spark.read.schema(to_ddl(SCHEMAS[table])).parquet(source)

    def stream(self, table: str, bytes_per_batch: int) -> DataFrame:
        """Stream the files arriving in ``<name>.parquet`` in micro-batches of bounded size."""
        if self._folder.has(f"{table}.parquet"):
            self._check_files(table)
        reader = self.spark.readStream.schema(to_ddl(SCHEMAS[table]))
        # A glob can match a single file or a directory; a plain path must be a directory.
        pattern = self._folder / f"{{{table}.parquet}}"
        # By default, Spark skips files that are a week older than the newest one it has seen.
        options = {"maxBytesPerTrigger": bytes_per_batch, "maxFileAge": "36500d"}
        return reader.options(**options).parquet(pattern)

    def fingerprint(self, table: str) -> str:
        """Return an ID that changes when a file is added, removed or rewritten. Reads no rows."""
        source = self._source(table)
        return (
            source.manifest()["id"]
            if isinstance(source, StoredTable)
            else self._digest(source)
        )

    def _stored(self, table: str) -> StoredTable:
        if self._corrected and self._corrected.table(table).exists():
            return self._corrected.table(table)
        return StoredTable(self.spark, self._folder / table)

    def _source(self, table: str) -> str | StoredTable:
        if table not in self._sources:
            self._sources[table] = self._find_and_check(table)
        return self._sources[table]

    def _find_and_check(self, table: str) -> str | StoredTable:
        path = self._folder / f"{table}.parquet"
        stored_table = self._stored(table)
        if self._folder.has(f"{table}.parquet"):
            if not stored_table.exists():
                self._check_files(table)
                return path
            if stored_table.stamp() != CORRECTED_COPY_PREFIX + self._digest(path):
                raise StaleTableError(
                    f"{stored_table.folder.location} is not a copy of the present {path};"
                    " keep only one of them there"
                )
        validate_schema(stored_table.read(), table)
        return stored_table

    def _check_files(self, table: str) -> None:
        """Validate the Parquet schema, since a missing column would otherwise read as all null."""
        try:
            validate_schema(
                self.spark.read.parquet(self._folder / f"{table}.parquet"), table
            )
        except AnalysisException as error:
            no_files_yet = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
            if not no_files_yet:
                raise

    def _digest(self, path: str) -> str:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        return str(reader.load(path).agg(digest).first()[0])
