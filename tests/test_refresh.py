"""A refreshed lexicon equals one built anew."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from zilex.plans import catalog_jobs, lexicon_jobs, refresh_jobs
from zilex.sources import fs, search_index, tables


def documents(spark, build):
    return {r.name: r for r in lexicon_jobs.final_documents(spark, build, tables.read_readings(spark, data_dir("sf0.001"))).collect()}


def folder_with(spark, scratch, goods):
    """A folder of tables whose goods are the given rows."""
    root = f"{scratch}/tables"
    goods.write.parquet(f"{root}/goods.parquet")
    tables.read_readings(spark, data_dir("sf0.001")).write.parquet(f"{root}/readings.parquet")
    return root


def lists_of(spark, build):
    found = {}
    for r in lexicon_jobs.frequency_slice(spark, build).collect():
        if r.goods_category or not r.position:
            found.setdefault(r.goods_category, set()).add((r.position, r.name, r.counts))
    return found


@pytest.mark.parametrize("change", ["delivered", "one category", "nothing"])
def test_equals_a_full_build(spark, scratch, change):
    small = {"k": 9, "min_count": 2}
    last = lexicon_jobs.run_build(spark, data_dir("sf0.001"), **small)
    goods = tables.read_goods(spark, data_dir("sf0.001"))
    if change == "delivered":
        goods = catalog_jobs.catalog_apply_changes_job(spark, data_dir("sf0.001"))
    if change == "one category":
        # Category 45 loses its most usual characters, so other categories take over words.
        shuffled = F.when(F.col("goods_category") == 45, F.reverse("item_name")).otherwise(F.col("item_name"))
        goods = goods.withColumn("item_name", shuffled)
    full = lexicon_jobs.run_build(spark, folder_with(spark, scratch, goods), **small)
    readings = tables.read_readings(spark, data_dir("sf0.001"))
    new = refresh_jobs.refresh(spark, last, goods, readings, f"{scratch}/refreshed")
    published = {r.name: r for r in search_index.read_batch(spark, new.index, refresh_jobs.REFRESH_BATCH).collect()}
    before, after = documents(spark, last), documents(spark, full)

    old_lists, new_lists = lists_of(spark, last), lists_of(spark, full)
    changed = {c for c in old_lists.keys() | new_lists.keys() if old_lists.get(c) != new_lists.get(c)}
    assert published == {
        name: doc
        for name, doc in after.items()
        if doc.goodsCategory in changed or (name in before and before[name].goodsCategory in changed)
    }
    if change == "one category":
        assert changed == {45} and any(doc.goodsCategory != 45 for doc in published.values())
    merged = before | published
    assert {name: merged[name] for name in after} == after

    words = refresh_jobs.current_words(spark, [last, new])
    assert sorted(words.collect()) == sorted(lexicon_jobs.read_words(spark, full).collect())
    slices = {r[0] for r in lexicon_jobs.read_words(spark, new).select("goods_category").distinct().collect()}
    assert slices <= changed


def test_a_second_refresh_builds_on_the_first(spark, scratch):
    small = {"k": 7, "min_count": 2}
    last = lexicon_jobs.run_build(spark, data_dir("sf0.001"), **small)
    readings = tables.read_readings(spark, data_dir("sf0.001"))
    goods = tables.read_goods(spark, data_dir("sf0.001"))
    once = goods.where("goods_category != 7 OR goods_category IS NULL")
    builds = [last]
    for i, rows in enumerate([once, goods]):
        builds.append(refresh_jobs.refresh(spark, builds[-1], rows, readings, f"{scratch}/refresh-{i}"))
    index = documents(spark, last)
    for build in builds[1:]:
        index |= {r.name: r for r in search_index.read_batch(spark, build.index, refresh_jobs.REFRESH_BATCH).collect()}
    assert index.items() >= documents(spark, last).items()
    assert sorted(refresh_jobs.current_words(spark, builds).collect()) == sorted(lexicon_jobs.read_words(spark, last).collect())


def test_a_repeated_refresh_keeps_its_files(spark, scratch):
    small = {"k": 7, "min_count": 2}
    last = lexicon_jobs.run_build(spark, data_dir("sf0.001"), **small)
    goods = tables.read_goods(spark, data_dir("sf0.001")).where("goods_category != 7")
    readings = tables.read_readings(spark, data_dir("sf0.001"))
    before = fs.summary(spark, last.words)
    root = f"{scratch}/refreshed"
    refresh_jobs.refresh(spark, last, goods, readings, root)
    files = {name: os.stat(os.path.join(at, name)).st_mtime for at, _, names in os.walk(f"{root}/words") for name in names}
    refresh_jobs.refresh(spark, last, goods, readings, root)
    assert files == {name: os.stat(os.path.join(at, name)).st_mtime for at, _, names in os.walk(f"{root}/words") for name in names}
    assert fs.summary(spark, last.words) == before
