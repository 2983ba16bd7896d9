"""Jobs over the catalogue: the extract, the frequency tables and the quality checks.

Each ``*_job`` function takes a session and the folder holding the input tables
(``goods.parquet`` and friends), runs the job end to end, writes what the job
writes, and returns the result read back from storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zilex import settings
from zilex.operators import catalog, frequency
from zilex.session import input_key, job_dir
from zilex.sources import files, fs, tables
from zilex.sources.tables import FREQUENCY, NAME_COUNTS, SNAPSHOT, extended


# ---------------------------------------------------------------- extract


def read_goods_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    partition_column: str = "goods_id",
    **options: str,
) -> DataFrame:
    """Read the goods table over JDBC, split into ``num_partitions`` ranges of the id.

    Connection settings (driver, user, password, fetch size) come from the
    caller; none is stored in code. Filters applied to the result reach the
    database as a WHERE clause of each range query.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def extract_snapshot(goods: DataFrame, out: str, dict_type: str = settings.DICT_TYPE) -> None:
    """Write the catalogue snapshot (item name, category) as JSON Lines, replacing ``out``."""
    snap = catalog.snapshot(goods, dict_type).select(
        "item_name", F.col("goods_category").cast("long").alias("goods_category")
    )
    snap.printSchema()
    files.write_json(snap, out)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return files.read_json(spark, path, SNAPSHOT)


def snapshot_items(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot rows with their cleaned names: the input of every frequency table."""
    return catalog.with_clean_name(read_snapshot(spark, path))


def catalog_extract_job(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Extract the catalogue snapshot from the goods table; returns the snapshot."""
    out = out or job_dir(spark, "catalog_extract", sf_dir)
    source = input_key(spark, tables.table_path(sf_dir, "goods"))
    extract_snapshot(tables.read_goods(spark, sf_dir), out)
    fs.write_marker(spark, f"{out}-source", source)
    return read_snapshot(spark, out)


def _current_snapshot(spark: SparkSession, sf_dir: str) -> str:
    """The snapshot that ``catalog_extract_job`` keeps, extracted anew if goods changed."""
    path, source = job_dir(spark, "catalog_extract", sf_dir), input_key(spark, tables.table_path(sf_dir, "goods"))
    if not fs.is_complete(spark, path) or fs.read_marker(spark, f"{path}-source") != source:
        catalog_extract_job(spark, sf_dir)
    return path


# ---------------------------------------------------------- top characters


def top_chars_global_job(spark: SparkSession, sf_dir: str, k: int = settings.TOP_K) -> DataFrame:
    """The k most frequent characters over all items; written to one folder."""
    run = job_dir(spark, "top_chars_global", sf_dir)
    items = snapshot_items(spark, _current_snapshot(spark, sf_dir))
    top = frequency.top_k(frequency.char_counts(items), (), k)
    out = f"{run}/category=all"
    files.write_json(top, out, single_file=True)
    return files.read_json(spark, out, NAME_COUNTS)


def top_chars_by_category_job(
    spark: SparkSession, sf_dir: str, k: int = settings.TOP_K, categories: Sequence[int] = settings.CATEGORIES
) -> DataFrame:
    """The k most frequent characters per category; one folder per category."""
    run = job_dir(spark, "top_chars_by_category", sf_dir)
    items = snapshot_items(spark, _current_snapshot(spark, sf_dir))
    top = frequency.top_k(frequency.char_counts_by_category(items, categories), ["goods_category"], k)
    out = f"{run}/by_category"
    files.write_json(top, out, partition_by=["goods_category"])
    schema = extended(NAME_COUNTS, goods_category="long")
    return files.read_json(spark, out, schema).select("goods_category", "name", "counts")


def top_position_chars_global_job(
    spark: SparkSession, sf_dir: str, k: int = settings.TOP_K, positions: Sequence[int] = settings.POSITIONS
) -> DataFrame:
    """The k most frequent characters at each position over all items; one folder per position."""
    run = job_dir(spark, "top_position_chars_global", sf_dir)
    items = snapshot_items(spark, _current_snapshot(spark, sf_dir))
    top = frequency.top_k(frequency.position_counts(items, positions), ["position"], k)
    out = f"{run}/by_position"
    files.write_json(top, out, partition_by=["position"])
    schema = extended(NAME_COUNTS, position="long")
    return files.read_json(spark, out, schema).select("position", "name", "counts")


def top_position_chars_by_category_job(
    spark: SparkSession,
    sf_dir: str,
    k: int = settings.TOP_K,
    positions: Sequence[int] = settings.POSITIONS,
    categories: Sequence[int] = settings.CATEGORIES,
) -> DataFrame:
    """The k most frequent characters per category and position; one folder per pair."""
    run = job_dir(spark, "top_position_chars_by_category", sf_dir)
    items = snapshot_items(spark, _current_snapshot(spark, sf_dir))
    counts = frequency.position_counts_by_category(items, positions, categories)
    top = frequency.top_k(counts, ["goods_category", "position"], k)
    out = f"{run}/by_category_position"
    files.write_json(top, out, partition_by=["goods_category", "position"])
    return files.read_json(spark, out, FREQUENCY).select("goods_category", "position", "name", "counts")


def write_frequency_tables(items: DataFrame, out: str, **kw) -> None:
    """All four top-character tables in one write, partitioned by category and position."""
    files.write_json(frequency.frequency_tables(items, **kw), out, partition_by=["goods_category", "position"])


def read_frequency_tables(spark: SparkSession, path: str) -> DataFrame:
    return files.read_json(spark, path, FREQUENCY).select("goods_category", "position", "name", "counts")


def frequency_tables_all_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All four top-character tables from one scan, in one partitioned folder."""
    run = job_dir(spark, "frequency_tables_all", sf_dir)
    items = snapshot_items(spark, _current_snapshot(spark, sf_dir))
    out = f"{run}/frequency"
    write_frequency_tables(items, out)
    return read_frequency_tables(spark, out)


# ----------------------------------------------------------- full counts


def _items(spark: SparkSession, sf_dir: str) -> DataFrame:
    return catalog.with_clean_name(catalog.catalog_items(tables.read_goods(spark, sf_dir)))


def char_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return frequency.char_counts(_items(spark, sf_dir))


def char_counts_by_category_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return frequency.char_counts_by_category(_items(spark, sf_dir)).select("goods_category", "name", "counts")


def position_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return frequency.position_counts(_items(spark, sf_dir)).select("position", "name", "counts")


def position_counts_by_category_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return frequency.position_counts_by_category(_items(spark, sf_dir)).select(
        "goods_category", "position", "name", "counts"
    )


def clean_item_names_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return catalog.clean_item_names(tables.read_goods(spark, sf_dir))


def item_name_chars_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return catalog.item_name_chars(tables.read_goods(spark, sf_dir))


def observed_bigram_counts(items: DataFrame, categories: Sequence[int] = settings.CATEGORIES) -> DataFrame:
    """Adjacent character pairs of cleaned names per category, overlaps included."""
    scoped = items.where(catalog.in_categories(categories) & (F.col("han_len") >= 2))
    starts = F.sequence(F.lit(1), F.col("han_len").cast("int") - 1)
    pairs = scoped.select(
        "goods_category",
        F.explode(F.transform(starts, lambda i: F.col("clean_name").substr(i, F.lit(2)))).alias("name"),
    )
    return pairs.groupBy("goods_category", "name").agg(F.count(F.lit(1)).alias("counts"))


def observed_bigram_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return observed_bigram_counts(_items(spark, sf_dir))


def category_profile_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return catalog.category_profile(tables.read_goods(spark, sf_dir))


def category_char_lift(items: DataFrame, k: int = settings.TOP_K) -> DataFrame:
    """Each category's top characters scored by their share in the category over
    their share in the whole catalogue (empty tokens excluded from both totals).

    The totals are window sums over the aggregated count tables, whose size is
    bounded by the number of distinct characters, never by the catalogue.
    """
    by_cat = frequency.char_counts_by_category(items)
    overall = frequency.char_counts(items)
    top = frequency.top_k(by_cat, ["goods_category"], k)
    cat_shares = by_cat.where(F.col("name") != "").select(
        "goods_category",
        "name",
        (F.col("counts") / F.sum("counts").over(Window.partitionBy("goods_category"))).alias("cat_share"),
    )
    all_shares = overall.where(F.col("name") != "").select(
        "name", (F.col("counts") / F.sum("counts").over(Window.partitionBy())).alias("all_share")
    )
    joined = top.join(cat_shares, ["goods_category", "name"]).join(all_shares, "name")
    return joined.select(
        "goods_category",
        "name",
        F.col("cat_share").cast("double"),
        F.col("all_share").cast("double"),
        (F.col("cat_share") / F.col("all_share")).cast("double").alias("lift"),
    )


def category_char_lift_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return category_char_lift(_items(spark, sf_dir))


# --------------------------------------------------------------- quality


def catalog_quarantine_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows the lexicon cannot use, with the first failing check; written to a folder."""
    run = job_dir(spark, "catalog_quarantine", sf_dir)
    out = f"{run}/quarantine"
    files.write_json(catalog.quarantine(tables.read_goods(spark, sf_dir)), out)
    return files.read_json(spark, out, "goods_id long, reason string")


def catalog_quality_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return catalog.quality_report(tables.read_goods(spark, sf_dir))


def duplicate_items_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return catalog.duplicate_items(tables.read_goods(spark, sf_dir))


# ------------------------------------------------------- incremental extract

CHANGED_ITEMS = "goods_id long, item_name string, goods_category long, change_time timestamp"


def extract_window(spark: SparkSession, goods: DataFrame, out_root: str, until: str, start: str) -> str | None:
    """Extract the items changed since the last recorded window end (or ``start``)
    up to ``until``, then record ``until`` as the new end.

    The window's folder is written before the end is recorded, so a run stopped
    in between redoes the same window (replacing its folder) and a later run
    starts where the last finished one ended: no item is lost or repeated.
    """
    marker = f"{out_root}/_window_end"
    since = fs.read_marker(spark, marker) or start
    if since >= until:
        return None
    folder = f"{out_root}/window={since.replace(' ', 'T').replace(':', '')}"
    files.write_json(catalog.changed_items(goods, since, until), folder)
    fs.write_marker(spark, marker, until)
    return folder


def incremental_extract_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Move the changed-items snapshot forward to the latest change in the goods table.

    The first run goes through the table one calendar year at a time; each window is
    one :func:`extract_window`. Later runs read only what changed since the recorded
    end, which is never later than the data read. The result is the latest row of every
    item in the windows so far.
    """
    goods = tables.read_goods(spark, sf_dir)
    out_root = job_dir(spark, "incremental_extract", sf_dir)
    bounds = catalog.catalog_items(goods).agg(
        F.min(catalog.change_time()).cast("string").alias("first"),
        (F.max(catalog.change_time()) + F.expr("INTERVAL 1 MICROSECOND")).cast("string").alias("end"),
    ).first()
    if bounds["first"] is not None:
        since = fs.read_marker(spark, f"{out_root}/_window_end") or bounds["first"]
        for year in range(int(since[:4]), int(bounds["end"][:4]) + 1):
            extract_window(spark, goods, out_root, min(f"{year + 1}-01-01 00:00:00", bounds["end"]), bounds["first"])
    if not fs.exists(spark, f"{out_root}/_window_end"):
        return spark.createDataFrame([], CHANGED_ITEMS)
    rows = files.read_json(spark, f"{out_root}/window=*", CHANGED_ITEMS)
    latest = rows.groupBy("goods_id").agg(F.max_by(F.struct("item_name", "goods_category", "change_time"), "change_time").alias("row"))
    return latest.select("goods_id", "row.*")


def catalog_apply_changes_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The goods table with all delivered changes, written as a table that later builds read.

    The table also keeps the number of the change that each row comes from. Where it is
    the goods table of a later run, a late change therefore never undoes a newer one."""
    out = job_dir(spark, "catalog_apply_changes", sf_dir)
    numbered = extended(tables.GOODS, change_no="long")  # null in a table without changes
    goods = files.read_parquet(spark, tables.table_path(sf_dir, "goods"), numbered)
    changes = tables.read_table(spark, sf_dir, "goods_changes")
    catalog.apply_changes(goods, changes).write.mode("overwrite").parquet(out)
    return spark.read.schema(tables.GOODS).parquet(out)
