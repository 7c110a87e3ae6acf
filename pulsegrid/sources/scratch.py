"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsegrid.session import get_checkpoint_dir

_OWN_FOLDER = f"pulsegrid-{uuid.uuid4().hex}"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this process's scratch directory under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{_OWN_FOLDER}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under ``get_scratch_dir``."""
    return f"{get_scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def cleanup_scratch_dir(spark: SparkSession) -> None:
    """Delete this process's scratch directory. Call only after all results have been consumed."""
    scratch_path = spark._jvm.org.apache.hadoop.fs.Path(get_scratch_dir(spark))
    scratch_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        scratch_path, True
    )


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in the scratch directory and read it back.

    Unlike a cache, the copy survives executor loss, truncates the lineage and gives the optimizer
    accurate size statistics, so it is broadcast only when it really is small.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_lookup_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
