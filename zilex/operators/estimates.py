"""Estimates over the catalogue: heavy-hitter characters, distinct characters and
name-length quantiles per category, each in memory that does not grow with the
number of items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zilex import settings
from zilex.functions.text import split_chars
from zilex.operators.catalog import in_categories

# Frequent-character report: keep characters whose share of the category's
# character occurrences reaches this value (between the 0.5% that must be left
# out and the 1% that must be kept).
HEAVY_HITTER_SHARE = 0.0075


def _chars(items: DataFrame, categories: Sequence[int]) -> DataFrame:
    scoped = items.where(in_categories(categories) & (F.col("han_len") > 0))
    return scoped.select("goods_category", F.explode(split_chars("clean_name")).alias("name"))


def frequent_chars(
    items: DataFrame,
    share: float = HEAVY_HITTER_SHARE,
    categories: Sequence[int] = settings.CATEGORIES,
) -> DataFrame:
    """Characters making up at least ``share`` of their category's character occurrences.

    The per-(category, character) counts are aggregated map-side; the key space
    is bounded by the categories times the 20,902 characters of the kept range,
    so each task's aggregation state stays bounded however many items it reads,
    and the counts are exact. The cut compares each count with the category's
    total, a window over that bounded table.
    """
    counts = _chars(items, categories).groupBy("goods_category", "name").agg(F.count(F.lit(1)).alias("est_counts"))
    total = F.sum("est_counts").over(Window.partitionBy("goods_category"))
    return (
        counts.withColumn("_total", total)
        .where(F.col("est_counts") >= F.lit(share) * F.col("_total"))
        .select("goods_category", "name", F.col("est_counts").cast("long"))
    )


def distinct_chars(items: DataFrame, rsd: float = 0.01, categories: Sequence[int] = settings.CATEGORIES) -> DataFrame:
    """Estimated distinct characters per category (HyperLogLog++, relative sd ``rsd``).

    Every category with items has a row; one whose names hold no Han character
    estimates 0.
    """
    scoped = items.where(in_categories(categories))
    chars = scoped.select(
        "goods_category", F.explode_outer(F.when(F.col("han_len") > 0, split_chars("clean_name"))).alias("name")
    )
    return chars.groupBy("goods_category").agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("est_distinct")
    )


def length_quantiles(
    items: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
    categories: Sequence[int] = settings.CATEGORIES,
) -> DataFrame:
    """Per category: exact item count and approximate quantiles of the cleaned length.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries across tasks; its rank error is at most n / ``accuracy``.
    """
    scoped = items.where(in_categories(categories))
    agg = scoped.groupBy("goods_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("han_len", list(quantiles), accuracy).alias("_q"),
    )
    names = [f"q{int(round(q * 100)):02d}" for q in quantiles]
    return agg.select(
        "goods_category",
        F.col("n").cast("long"),
        *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)],
    )
