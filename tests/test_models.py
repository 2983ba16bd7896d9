"""Estimates against exact values, and the learned models on held-out items."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from zilex.operators import catalog, estimates, frequency, learn
from zilex.plans import model_jobs
from zilex.sources import tables


def _items(spark, folder="sf0.01"):
    return catalog.with_clean_name(catalog.catalog_items(tables.read_goods(spark, data_dir(folder))))


def test_frequent_chars_meet_the_bounds(spark):
    items = _items(spark)
    exact = frequency.char_counts_by_category(items).where(F.col("name") != "")
    totals = {r["goods_category"]: r["n"] for r in exact.groupBy("goods_category").agg(F.sum("counts").alias("n")).collect()}
    est = {(r["goods_category"], r["name"]): r["est_counts"] for r in estimates.frequent_chars(items).collect()}
    for r in exact.collect():
        c, name, true = r["goods_category"], r["name"], r["counts"]
        n = totals[c]
        if true >= 0.01 * n:
            assert (c, name) in est
        if true < 0.005 * n:
            assert (c, name) not in est
        if (c, name) in est:
            assert abs(est[(c, name)] - true) <= 0.001 * n


def test_distinct_estimate_within_five_percent(spark):
    items = _items(spark, "odd")
    scoped = items.where(catalog.in_categories())
    exact = {
        r["goods_category"]: r["d"]
        for r in scoped.select("goods_category", F.explode(F.split("clean_name", "")).alias("ch"))
        .where("ch <> ''")
        .groupBy("goods_category")
        .agg(F.countDistinct("ch").alias("d"))
        .collect()
    }
    for r in estimates.distinct_chars(items).collect():
        true = exact.get(r["goods_category"], 0)
        assert abs(r["est_distinct"] - true) <= 0.05 * max(true, 1)


def test_length_quantiles_meet_rank_bounds(spark):
    items = _items(spark).where(catalog.in_categories())
    lengths = {}
    for r in items.select("goods_category", "han_len").collect():
        lengths.setdefault(r["goods_category"], []).append(r["han_len"])
    for r in estimates.length_quantiles(items).collect():
        vals = lengths[r["goods_category"]]
        n = len(vals)
        assert r["n"] == n
        for q, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            v = r[col]
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x >= v for x in vals) >= (1 - q - 0.01) * n


def test_category_prediction_on_held_out_items(spark):
    goods = tables.read_goods(spark, data_dir("sf0.01"))
    items = catalog.with_clean_name(
        catalog.distinct_items(catalog.catalog_items(goods).select("goods_id", "goods_category", "item_name"))
    ).where(catalog.in_categories() & (F.col("han_len") > 0))
    held = F.abs(F.hash("goods_id")) % 5 == 0
    pred = learn.predict_category(items.where(held), learn.train_category_model(items.where(~held)))
    accuracy = pred.select((F.col("predicted_category") == F.col("goods_category")).cast("double").alias("ok")).agg(
        F.avg("ok")
    ).first()[0]
    assert accuracy > 0.5, accuracy


def test_every_character_with_a_neighbour_has_a_vector(spark):
    items = _items(spark)
    got = {r["name"]: r["vector"] for r in learn.char_vectors(items, size=16).collect()}
    beside_others = items.where("han_len >= 2").select(F.explode(F.split("clean_name", "")).alias("name")).distinct()
    assert set(got) == {r["name"] for r in beside_others.collect()}
    assert all(len(v) == 16 for v in got.values())


def test_every_item_gets_a_category(spark):
    goods = tables.read_goods(spark, data_dir("sf0.001"))
    n_items = catalog.distinct_items(catalog.catalog_items(goods).select("goods_id", "goods_category", "item_name")).count()
    predicted = model_jobs.category_from_name_job(spark, data_dir("sf0.001"))
    assert predicted.where("predicted_category BETWEEN 1 AND 45").count() == n_items
    empty = _items(spark, "sf0.001").limit(0)
    assert learn.predict_category(empty, learn.train_category_model(empty)).count() == 0
