"""Physical plans: pushed filters, partial aggregation, no Cartesian products or
Python in the hot paths, and a word table spread over many tasks."""

from __future__ import annotations

from tests.conftest import data_dir
from zilex.operators import catalog, frequency, words
from zilex.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_item_filter_reaches_the_scan(spark):
    goods = tables.read_goods(spark, data_dir("sf0.001"))
    plan = _plan(catalog.snapshot(goods))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(dict_type,100203)" in pushed and "IsNotNull(item_name)" in pushed
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<item_name:string,goods_category:bigint,dict_type:string>"


def test_counts_aggregate_before_the_shuffle(spark):
    items = catalog.with_clean_name(catalog.catalog_items(tables.read_goods(spark, data_dir("sf0.001"))))
    counts = frequency.frequency_counts(items)
    counts.collect()
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_word_fanout_is_broadcast_and_spread(spark):
    items = catalog.with_clean_name(catalog.catalog_items(tables.read_goods(spark, data_dir("sf0.001"))))
    top = frequency.top_k(frequency.char_counts(items), ())
    w = words.global_words(top, partitions=6)
    plan = _plan(w)
    assert "CartesianProduct" not in plan
    # With a single scope the scope equality is constant, so Spark may loop over
    # the broadcast character list (at most k rows) instead of hashing it.
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin BuildRight" in plan
    sizes = w.rdd.glom().map(len).collect()
    assert sum(1 for s in sizes if s > 0) >= 4
