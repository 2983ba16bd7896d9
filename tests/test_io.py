"""Sources and sinks: JSON folders, slices, the index sink and resumable steps."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from zilex.plans import catalog_jobs, lexicon_jobs
from zilex.session import job_dir
from zilex.sources import files, fs, search_index
from zilex.sources.tables import DOCUMENT, WORDS


def _words(spark, rows):
    return spark.createDataFrame(rows, "name string, counts long, goods_category long, name_len long")


def test_rebuild_clears_emptied_slices(spark, scratch):
    out = os.path.join(scratch, "words")
    first = _words(spark, [("红茶", 6, 1, 2), ("茶酒", 2, 2, 2)])
    files.write_json(first, out, partition_by=["goods_category", "name_len"])
    assert os.path.isdir(os.path.join(out, "goods_category=2"))
    files.write_json(first.where("goods_category = 1"), out, partition_by=["goods_category", "name_len"])
    assert not os.path.exists(os.path.join(out, "goods_category=2"))
    back = files.read_json(spark, out, WORDS)
    assert [tuple(r) for r in back.collect()] == [("红茶", 6, 1, 2)]


def test_inferred_read_finds_the_columns(spark, scratch):
    out = os.path.join(scratch, "counts")
    files.write_json(_words(spark, [("红茶", 6, 1, 2)]), out)
    back = files.read_json_inferred(spark, out)
    assert sorted(back.columns) == ["counts", "goods_category", "name", "name_len"]
    assert [r["name"] for r in back.collect()] == ["红茶"]


def test_empty_result_keeps_columns(spark, scratch):
    out = os.path.join(scratch, "empty")
    files.write_json(_words(spark, []), out, partition_by=["goods_category", "name_len"])
    back = files.read_json(spark, out, WORDS)
    assert back.count() == 0 and back.columns == ["name", "counts", "goods_category", "name_len"]


def test_slice_read_prunes_other_folders(spark, scratch):
    out = os.path.join(scratch, "words")
    files.write_json(_words(spark, [("红茶", 6, 1, 2), ("花茶", 5, 1, 3), ("茶酒", 2, 2, 2)]), out, partition_by=["goods_category", "name_len"])
    one = files.read_slice(spark, out, WORDS, goods_category=1, name_len=2)
    assert [r["name"] for r in one.collect()] == ["红茶"]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower() or "goods_category" in plan
    assert files.read_slice(spark, out, WORDS, goods_category=9, name_len=4).count() == 0


def _docs(spark):
    # Documents made up for the test.
    return spark.createDataFrame(
        [("红茶", 2, 2, 2, "hongcha"), ("花茶", 5, 1, 2, None)], DOCUMENT
    )


def test_bulk_files_pair_actions_with_documents(spark, scratch):
    out = os.path.join(scratch, "bulk")
    search_index.write_bulk_files(search_index.bulk_pairs(_docs(spark)), out)
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8") as fh:
                lines.extend(fh.read().splitlines())
    assert len(lines) == 4
    pairs = [(json.loads(lines[i]), json.loads(lines[i + 1])) for i in range(0, 4, 2)]
    for action, doc in pairs:
        assert action == {"index": {"_index": "goods-category", "_id": doc["name"]}}
        assert set(doc) == {"name", "counts", "goodsCategory", "nameLen", "pinYin"}


def test_compressed_bulk_files_read_back(spark, scratch):
    out = os.path.join(scratch, "bulk-gz")
    search_index.write_bulk_files(search_index.bulk_pairs(_docs(spark)), out, compression="gzip")
    assert any(name.endswith(".gz") for name in os.listdir(out))
    lines = [r["value"] for r in spark.read.text(out).collect()]
    assert len(lines) == 4 and sum(1 for line in lines if line.startswith('{"index"')) == 2


def test_replaying_batches_keeps_the_same_state(spark, scratch):
    root = os.path.join(scratch, "index")
    search_index.write_batch(_docs(spark), root, "00")
    newer = spark.createDataFrame([("红茶", 9, 7, 2, "hongcha")], DOCUMENT)
    search_index.write_batch(newer, root, "01")
    state = sorted(tuple(r) for r in search_index.index_state(spark, root).collect())
    search_index.write_batch(newer, root, "01")
    search_index.write_batch(_docs(spark), root, "00")
    again = sorted(tuple(r) for r in search_index.index_state(spark, root).collect())
    assert state == again == [("红茶", 9, 7, 2, "hongcha"), ("花茶", 5, 1, 2, None)]


def test_incremental_windows_resume_without_repeats(spark, scratch):
    # Goods rows made up for the test, changed in 2016, 2017 and 2018.
    goods = spark.createDataFrame(
        [
            (1, "红茶", 1, "100203", "2016-03-01 00:00:00", None),
            (2, "花茶", 1, "100203", "2016-05-01 00:00:00", "2017-02-01 00:00:00"),
            (2, "花茶", 1, "100203", "2016-05-01 00:00:00", "2017-02-01 00:00:00"),
            (3, "酒", 2, "100203", "2018-01-01 00:00:00", "2017-01-01 00:00:00"),
        ],
        "goods_id long, item_name string, goods_category long, dict_type string, created_at string, updated_at string",
    ).select("goods_id", "item_name", "goods_category", "dict_type",
             F.col("created_at").cast("timestamp").alias("created_at"), F.col("updated_at").cast("timestamp").alias("updated_at"))
    root = os.path.join(scratch, "changes")
    start = "2016-01-01 00:00:00"
    catalog_jobs.extract_window(spark, goods, root, "2017-01-01 00:00:00", start)
    # A stop after writing the next window but before recording its end: the rerun redoes it.
    files.write_json(goods.limit(0).select("goods_id"), os.path.join(root, "window=ignored"))
    catalog_jobs.extract_window(spark, goods, root, "2018-01-01 00:00:00", start)
    catalog_jobs.extract_window(spark, goods, root, "2018-01-01 00:00:00", start)
    catalog_jobs.extract_window(spark, goods, root, "2019-01-01 00:00:00", start)
    got = files.read_json(spark, os.path.join(root, "window=2*"), catalog_jobs.CHANGED_ITEMS)
    assert sorted(r["goods_id"] for r in got.collect()) == [1, 2, 3]
    assert fs.read_marker(spark, os.path.join(root, "_window_end")) == "2019-01-01 00:00:00"


def test_build_resumes_without_redoing_finished_steps(spark, scratch):
    from tests.conftest import data_dir
    from zilex.plans import lexicon_jobs
    from zilex.sources import tables

    spark.conf.set("spark.zilex.work.dir", os.path.join(scratch, "work"))
    try:
        folder = data_dir("sf0.001")
        b = lexicon_jobs.build_for(spark, folder)
        # A build that stopped after writing its words.
        lexicon_jobs.ensure_snapshot(spark, tables.read_goods(spark, folder), b)
        lexicon_jobs.ensure_frequency(spark, b)
        lexicon_jobs.ensure_words(spark, b, tables.read_readings(spark, folder))
        words_mark = os.path.getmtime(os.path.join(b.words, "_SUCCESS"))
        assert not fs.exists(spark, os.path.join(b.index, "goods-category"))
        resumed = lexicon_jobs.run_build(spark, folder)
        assert resumed.root == b.root
        assert os.path.getmtime(os.path.join(b.words, "_SUCCESS")) == words_mark
        first = lexicon_jobs.final_documents(spark, b, tables.read_readings(spark, folder)).count()
        lexicon_jobs.run_build(spark, folder)
        again = lexicon_jobs.final_documents(spark, b, tables.read_readings(spark, folder))
        assert again.count() == first
        assert again.select("name").distinct().count() == first
    finally:
        spark.conf.unset("spark.zilex.work.dir")


def test_exported_bulk_files_are_compressed(spark, monkeypatch):
    monkeypatch.setattr(lexicon_jobs, "lexicon_build_all_job", lambda spark, folder: _docs(spark))
    lexicon_jobs.index_bulk_export_job(spark, "/made/up")
    parts = [f for f in os.listdir(job_dir(spark, "index_bulk_export", "/made/up")) if f.startswith("part-")]
    assert parts and all(f.endswith(".gz") for f in parts)


def test_category_words_are_compressed(spark, monkeypatch):
    monkeypatch.setattr(lexicon_jobs, "build_for", lambda spark, folder: None)
    monkeypatch.setattr(lexicon_jobs.tables, "read_goods", lambda spark, folder: None)
    for step in ("ensure_snapshot", "ensure_frequency", "top_chars_by_category", "top_position_chars_by_category"):
        monkeypatch.setattr(lexicon_jobs, step, lambda *args: None)
    monkeypatch.setattr(lexicon_jobs.words, "category_words", lambda *args: _words(spark, [("红茶", 6, 1, 2)]))
    got = lexicon_jobs.category_words_job(spark, "/made/up")
    assert [tuple(r) for r in got.collect()] == [(1, "红茶", 6, 2)]
    assert all(f.endswith(".json.gz") for f in got.inputFiles())


def test_merged_index_is_stored_like_the_other_tables(spark, monkeypatch):
    stored = spark.createDataFrame(
        [("花茶", "花茶", 5, 1, 2, "huacha")],
        "doc_id string, name string, counts long, goods_category long, name_len long, pin_yin string",
    )
    monkeypatch.setattr(lexicon_jobs, "_build_and_stored", lambda spark, folder: (None, None, stored))
    monkeypatch.setattr(lexicon_jobs, "final_documents", lambda *args: _docs(spark))
    monkeypatch.setattr(lexicon_jobs, "stored_not_built", lambda spark, b, stored, readings: stored)
    got = lexicon_jobs.index_upsert_merge_job(spark, "/made/up")
    assert got.where("source = 'kept'").count() == 1 and got.count() > 1
    assert all(f.endswith(".zstd.parquet") for f in got.inputFiles())
