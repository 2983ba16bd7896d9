"""Estimates and learned models over the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zilex.operators import catalog, estimates, learn
from zilex.sources import tables


def _items(spark: SparkSession, sf_dir: str) -> DataFrame:
    return catalog.with_clean_name(catalog.catalog_items(tables.read_goods(spark, sf_dir)))


def approx_top_chars_by_category_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each category's frequent characters (at least 0.75% of its character occurrences)."""
    return estimates.frequent_chars(_items(spark, sf_dir))


def approx_distinct_chars_by_category_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated number of distinct Han characters per category."""
    return estimates.distinct_chars(_items(spark, sf_dir))


def approx_name_length_quantiles_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of cleaned name length per category."""
    return estimates.length_quantiles(_items(spark, sf_dir))


def category_from_name_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A category predicted from each item's name, beside its stored category.

    The model is trained on every item with a real category; items with a
    missing or out-of-range category are the ones the prediction fills.
    """
    goods = tables.read_goods(spark, sf_dir)
    items = catalog.with_clean_name(
        catalog.distinct_items(catalog.catalog_items(goods).select("goods_id", "goods_category", "item_name"))
    )
    return learn.predict_category(items, learn.train_category_model(items)).select(
        "goods_id", "goods_category", "predicted_category", "log_score"
    )


def char_embeddings_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A vector per Han character learned from item names."""
    goods = tables.read_goods(spark, sf_dir)
    items = catalog.with_clean_name(
        catalog.distinct_items(catalog.catalog_items(goods).select("goods_id", "goods_category", "item_name"))
    )
    return learn.char_vectors(items)
