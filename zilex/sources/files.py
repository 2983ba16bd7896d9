"""JSON Lines folders: the format every job of the build exchanges.

A result is written by replacing its folder (static overwrite, so a slice that
became empty leaves no old files behind) and read back with a declared schema,
so that an empty result still has its columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps keep their microseconds in JSON text.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    single_file: bool = False,
    sort_within: Sequence[str | Column] = (),
    compression: str | None = None,
) -> None:
    """Replace the folder at ``path`` with ``df`` as JSON Lines.

    ``partition_by`` writes one sub-folder per value (``key=value``), all in one
    job. ``single_file`` funnels the rows into one part file; use it only for
    aggregated, bounded results. ``sort_within`` orders rows inside each file.
    ``compression`` (for example ``"gzip"``) compresses each file, for large tables.
    """
    out = df
    if single_file:
        out = out.repartition(1)
    if sort_within:
        keys = [*partition_by, *sort_within]
        out = out.sortWithinPartitions(*keys)
    writer = (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("timestampFormat", TIMESTAMP_FORMAT)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a JSON Lines folder (partitioned or not) with a declared schema."""
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines folder, inferring its schema from the data."""
    return spark.read.json(path)


def read_slice(spark: SparkSession, root: str, schema: T.StructType, fmt: str = "json", **keys: int) -> DataFrame:
    """Read only the requested slice of a partitioned folder (JSON or Parquet).

    The equality filters on partition columns prune every other sub-folder at
    planning time, so the job lists and reads just the one slice; an empty or
    missing slice reads as zero rows with the schema's columns.
    """
    df = read_json(spark, root, schema) if fmt == "json" else read_parquet(spark, root, schema)
    for column, value in keys.items():
        df = df.where(F.col(column) == F.lit(value).cast(schema[column].dataType))
    return df


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the folder at ``path`` with ``df`` as Parquet (for the build's own
    intermediate tables: columnar, compressed, and read back column by column)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder (partitioned or not) with a declared schema."""
    return spark.read.schema(schema).parquet(path)
