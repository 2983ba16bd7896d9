"""Bringing a built lexicon up to date after the catalogue changed.

Words depend on the catalogue only through the top-character lists, so only the categories
whose lists changed get new words. A refresh keeps, in a folder of its own, the new lists,
the new word slices and the documents to publish; the slices of all other categories stay
where the last build put them and are not even read.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zilex import settings
from zilex.operators import publish, words
from zilex.plans import catalog_jobs, lexicon_jobs
from zilex.plans.lexicon_jobs import Build
from zilex.session import input_key
from zilex.sources import files, fs, search_index, tables

REFRESH_BATCH = "02-refresh"


def changed_scopes(before: DataFrame, after: DataFrame) -> list[int]:
    """Categories whose lists (goods_category, position, name, counts) differ in any
    character or count. The global lexicon, category 0, has only a list for position 0."""
    used = (F.col("goods_category") > settings.GLOBAL_SCOPE) | (F.col("position") == 0)
    both = [lists.where(used).select("goods_category", "position", "name", "counts") for lists in (before, after)]
    differing = both[0].exceptAll(both[1]).unionByName(both[1].exceptAll(both[0]))
    return sorted(r[0] for r in differing.select("goods_category").distinct().collect())


def _scored(rows: DataFrame, first: DataFrame, steps: dict[int, DataFrame]) -> DataFrame:
    """Sets ``counts`` of each word to its score in the category of its row."""
    score = F.lit(0).cast("long")
    for place, chars in {1: first, **steps}.items():
        listed = F.broadcast(chars.select("goods_category", F.col("name").alias("ch"), F.col("counts").alias(f"at{place}")))
        rows = rows.withColumn("ch", F.col("name").substr(place, 1)).join(listed, ["goods_category", "ch"], "left").drop("ch")
        score = score + F.coalesce(f"at{place}", F.lit(0))
    return rows.withColumn("counts", score)


def _passed_on(spark: SparkSession, last: Build, new: Build, lookup: DataFrame, changed: list[int], readings: DataFrame) -> DataFrame:
    """Words whose document was one of a changed category and is now one of an unchanged
    category, with that category and its score. It is always a lower one, so documents of
    the global lexicon need no look."""
    had = lexicon_jobs.all_words(spark, last, readings, [c for c in changed if c > settings.GLOBAL_SCOPE]).where(publish.survives())
    still = publish.with_producers(had.select("name", "name_len"), lookup, max(new.lengths)).where("producers != 0")
    highest = F.length(F.bin("producers")) - 1
    moved = still.select("name", "name_len", highest.cast("long").alias("goods_category")).where(~F.col("goods_category").isin(changed))
    glob = words.global_word_lists(lexicon_jobs.top_chars_global(spark, new), new.lengths)
    cats = words.category_word_lists(
        lexicon_jobs.top_chars_by_category(spark, new), lexicon_jobs.top_position_chars_by_category(spark, new), new.lengths, new.min_count
    )
    steps = {n: glob[1][n].unionByName(cats[1][n]) for n in glob[1]}
    return _scored(moved, glob[0].unionByName(cats[0]), steps)


def refresh(spark: SparkSession, last: Build, goods: DataFrame, readings: DataFrame, root: str) -> Build:
    """Brings ``last`` up to date with ``goods``; returns the refreshed build at ``root``.

    Its batch of documents holds those of changed categories, and those whose word a
    changed category no longer has, now as the highest other category makes them.
    Published onto the last build's index, they give the index of a full build; documents
    of words that nothing makes any more stay. Finished steps are skipped when a stopped
    refresh runs again. A refreshed build can be the last one of the next refresh.

    Category codes above 62 are not supported here, as words don't record who makes them.
    """
    if not last.marks_producers:
        raise ValueError(f"categories above {publish.MAX_MASK_CATEGORY} need a full build")
    new = replace(last, root=root)
    lexicon_jobs.ensure_snapshot(spark, goods, new)
    lexicon_jobs.ensure_frequency(spark, new)
    lists = [lexicon_jobs.frequency_slice(spark, b) for b in (last, new)]
    changed = changed_scopes(*lists)
    fs.write_marker(spark, f"{root}/changed", ",".join(map(str, changed)))

    def rebuild_slices() -> None:
        rebuilt = lexicon_jobs.all_words(spark, new, readings, changed)
        columns = ["name", "counts", "goods_category", "name_len", "producers"]
        files.write_parquet(rebuilt.select(*columns), new.words, partition_by=["goods_category", "name_len"])

    def publish_changed() -> None:
        lookup = lexicon_jobs.word_lookup(spark, new, readings)
        rebuilt = files.read_parquet(spark, new.words, lexicon_jobs.WORDS_RESOLVED).where(publish.survives())
        passed_on = _passed_on(spark, last, new, lookup, changed, readings)
        columns = ["name", "counts", "goods_category"]
        documents = publish.documents_with_pinyin(rebuilt.select(*columns).unionByName(passed_on.select(*columns)), lookup, max(new.lengths))
        search_index.write_batch(documents, new.index, REFRESH_BATCH)

    if not fs.is_complete(spark, new.words):
        rebuild_slices()
    if not fs.is_complete(spark, search_index.batch_path(new.index, REFRESH_BATCH)):
        publish_changed()
    return new


def current_words(spark: SparkSession, builds: list[Build]) -> DataFrame:
    """The word table after a build and its refreshes, given in their order: each
    category's slices from the last of them that rebuilt it."""
    current = lexicon_jobs.read_words(spark, builds[0])
    for refreshed in builds[1:]:
        changed = [int(c) for c in (fs.read_marker(spark, f"{refreshed.root}/changed") or "").split(",") if c]
        kept = current.where(~F.col("goods_category").isin(changed))
        current = kept.unionByName(lexicon_jobs.read_words(spark, refreshed))
    return current


def lexicon_refresh_changed_categories_job(spark: SparkSession, sf_dir: str, **params) -> DataFrame:
    """Applies the delivered catalogue changes and refreshes the lexicon built before them;
    returns the documents published."""
    last = lexicon_jobs.run_build(spark, sf_dir, **params)
    goods = catalog_jobs.catalog_apply_changes_job(spark, sf_dir)
    root = f"{last.root}-refreshed-{input_key(spark, tables.table_path(sf_dir, 'goods_changes'))}"
    refreshed = refresh(spark, last, goods, tables.read_readings(spark, sf_dir), root)
    return search_index.read_batch(spark, refreshed.index, REFRESH_BATCH)
