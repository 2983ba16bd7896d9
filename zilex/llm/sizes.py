"""Bounds on what tasks hold: broadcast sides of a known size, and small batches of texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# About 20 MB of ids; a larger side is joined by a shuffle.
BROADCAST_ROWS = 500_000
# Whole texts that a Python worker gets at a time.
TEXTS_PER_BATCH = 1000


def small_side(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``rows``, computed once, and marked for broadcast if there are at most ``most``."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= most else rows


def limit_batches(spark: SparkSession, most: int = TEXTS_PER_BATCH) -> None:
    """Lowers the session's Arrow batches to ``most`` rows, as rows hold whole texts.

    The default of 10,000 suits short rows; with texts, both sides of the exchange would
    hold tens of megabytes for every task. A lower setting stays.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= most:
        spark.conf.set(setting, str(most))
