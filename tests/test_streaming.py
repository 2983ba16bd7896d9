"""Streaming jobs: arrival in several batches, restarts, late rows and redelivery."""

from __future__ import annotations

import os
import shutil

from tests.conftest import data_dir
from zilex.operators import catalog, frequency
from zilex.plans import catalog_jobs, stream_jobs
from zilex.sources import tables
from zilex.streaming import jobs


def _split_goods(spark, folder: str, parts: int) -> list[str]:
    """Write the small goods table into ``parts`` files, oldest change first."""
    goods = tables.read_goods(spark, data_dir("sf0.001"))
    ordered = goods.orderBy(catalog.change_time().desc())
    ordered.repartitionByRange(parts, catalog.change_time().desc()).write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _as_set(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_counts_survive_batches_and_restart(spark, scratch):
    staged = os.path.join(scratch, "staged")
    names = _split_goods(spark, staged, 4)
    assert len(names) == 4
    # Three files arrive, the stream runs and stops; the fourth arrives and the
    # stream restarts from its checkpoint.
    source = os.path.join(scratch, "goods")
    os.makedirs(source)
    for name in names[:-1]:
        shutil.copy(os.path.join(staged, name), os.path.join(source, name))
    ck, sink = os.path.join(scratch, "ck"), os.path.join(scratch, "sink")
    jobs.streaming_char_counts(spark, source, "*.parquet", ck, sink, files_per_batch=1)
    shutil.copy(os.path.join(staged, names[-1]), os.path.join(source, names[-1]))
    got = jobs.streaming_char_counts(spark, source, "*.parquet", ck, sink, files_per_batch=1)
    items = catalog.with_clean_name(catalog.catalog_items(tables.read_goods(spark, data_dir("sf0.001"))))
    want = frequency.char_counts(items)
    assert _as_set(got, "name", "counts") == _as_set(want, "name", "counts")
    # A rerun with nothing new changes nothing.
    again = jobs.streaming_char_counts(spark, source, "*.parquet", ck, sink, files_per_batch=1)
    assert _as_set(again, "name", "counts") == _as_set(want, "name", "counts")


def test_late_rows_count_in_their_own_day(spark, scratch):
    source = os.path.join(scratch, "goods")
    _split_goods(spark, source, 3)
    got = jobs.streaming_daily_char_counts(
        spark, source, "*.parquet", os.path.join(scratch, "ck"), os.path.join(scratch, "sink"), files_per_batch=1
    )
    goods = tables.read_goods(spark, data_dir("sf0.001"))
    items = catalog.with_clean_name(catalog.catalog_items(goods)).where("han_len > 0")
    from pyspark.sql import functions as F

    want = (
        items.select(F.to_date(catalog.change_time()).alias("day"), F.explode(F.split("clean_name", "")).alias("name"))
        .groupBy("day", "name")
        .count()
    )
    assert _as_set(got, "day", "name", "counts") == _as_set(want, "day", "name", "count")


def test_extract_appends_each_row_once(spark, scratch):
    source = os.path.join(scratch, "goods")
    _split_goods(spark, source, 3)
    ck, sink = os.path.join(scratch, "ck"), os.path.join(scratch, "sink")
    jobs.streaming_catalog_extract(spark, source, "*.parquet", ck, sink, files_per_batch=1)
    got = jobs.streaming_catalog_extract(spark, source, "*.parquet", ck, sink, files_per_batch=1)
    want = catalog.snapshot(tables.read_goods(spark, data_dir("sf0.001")))
    assert _as_set(got, "item_name", "goods_category") == _as_set(want, "item_name", "goods_category")


def test_job_reads_only_new_files(spark, scratch):
    """The table is a folder; a file that arrives later is added to the earlier counts."""
    staged, table = os.path.join(scratch, "staged"), os.path.join(scratch, "tables", "goods.parquet")
    names = _split_goods(spark, staged, 3)
    os.makedirs(table)
    for arrived in (names[1:], names[:1]):  # the newest changes come last
        for name in arrived:
            shutil.copy(os.path.join(staged, name), os.path.join(table, name))
        got = stream_jobs.streaming_char_counts_job(spark, os.path.dirname(table))
        want = catalog_jobs.char_counts_job(spark, os.path.dirname(table))
        assert _as_set(got, "name", "counts") == _as_set(want, "name", "counts")
        assert _as_set(catalog_jobs.incremental_extract_job(spark, os.path.dirname(table)), "goods_id") == _as_set(
            catalog_jobs.catalog.catalog_items(tables.read_goods(spark, os.path.dirname(table))).select("goods_id").distinct(), "goods_id"
        )
        top = catalog_jobs.top_chars_global_job(spark, os.path.dirname(table))
        assert {r["name"]: r["counts"] for r in top.collect()}.items() <= {r["name"]: r["counts"] for r in want.collect()}.items()
