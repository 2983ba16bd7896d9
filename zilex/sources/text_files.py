"""Text files as tables of numbered lines, whatever their size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _decoded(path: Column) -> Column:
    """A file's path as written, not as a URI."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, line_no, value)`` for every line of every file below ``folder``.

    A line ends at a line feed, a carriage return, or both together; a last line may lack
    its end. A byte-order mark that starts a file is left out. Nothing else is trimmed.
    ``file_name`` is the file's full path.

    Large files are read in several splits. Each split's lines are counted first, which
    gives the number that each split starts with, so no file passes through one task.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(folder)
    lines = files.select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
    )
    splits = lines.groupBy("path", "split").agg(F.count(F.lit(1)).alias("lines"), F.min("place").alias("first"))
    before = F.sum("lines").over(Window.partitionBy("path").orderBy("split")) - F.col("lines")
    starts = splits.select("path", "split", (before - F.col("first") + 1).alias("shift"))
    return lines.join(starts, ["path", "split"]).select(
        _decoded(F.col("path")).alias("file_name"), (F.col("place") + F.col("shift")).alias("line_no"), "value"
    )
