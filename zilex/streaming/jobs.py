"""Structured Streaming versions of the catalogue jobs.

Each job reads its table as a stream of files (rows arrive in any order and in
any number of micro-batches), keeps its running aggregates in Spark's
checkpointed state store, and publishes through ``foreachBatch`` writes that
replace their target, so replaying a micro-batch after a failure writes the
same result again: restarts neither lose nor double-count rows. The jobs run
with an ``availableNow`` trigger (process what has arrived, then stop), which
suits scheduled runs; a long-running deployment uses a processing-time trigger
with the same query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zilex import settings
from zilex.operators import catalog, dictionary, frequency
from zilex.sources import files, fs
from zilex.sources.tables import DICT_LINES, DOCUMENT, GOODS, NAME_COUNTS


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str | None = None,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """A file stream over ``folder`` (only files matching ``pattern`` when given)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(folder)


def run_until_caught_up(df: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None], mode: str) -> None:
    """Process every file that has arrived, then stop."""
    query = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def replace_with(sink: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A batch writer that replaces ``sink`` with the batch (a complete result)."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        out = transform(batch) if transform else batch
        files.write_json(out, sink)

    return write


# ------------------------------------------------------------ aggregations


def char_counts_stream(goods: DataFrame, dict_type: str = settings.DICT_TYPE) -> DataFrame:
    """Running character counts over a stream of goods rows (late rows included)."""
    items = catalog.with_clean_name(catalog.catalog_items(goods, dict_type))
    return frequency.char_counts(items)


def top_chars_by_category_counts(goods: DataFrame, dict_type: str = settings.DICT_TYPE) -> DataFrame:
    """Running per-category character counts; ranking happens only on output."""
    items = catalog.with_clean_name(catalog.catalog_items(goods, dict_type))
    return frequency.char_counts_by_category(items)


def daily_char_counts_stream(goods: DataFrame, dict_type: str = settings.DICT_TYPE) -> DataFrame:
    """Running counts per day of change and character.

    Each row counts in the UTC day of its own change time, however late it arrives; there is no watermark, because no late row may be dropped.
    """
    items = catalog.with_clean_name(catalog.catalog_items(goods, dict_type)).where(F.col("han_len") > 0)
    chars = items.select(
        F.window(catalog.change_time(), "1 day").alias("w"),
        F.explode(F.split("clean_name", "")).alias("name"),
    )
    return chars.groupBy("w", "name").agg(F.count(F.lit(1)).alias("counts")).select(
        F.date_add(F.lit("1970-01-01").cast("date"), (F.unix_seconds("w.start") / 86400).cast("int")).alias("day"),
        "name",
        "counts",
    )


def dictionary_token_counts_stream(lines: DataFrame) -> DataFrame:
    return dictionary.token_counts(lines)


def streaming_char_counts(
    spark: SparkSession, source: str, pattern: str | None, checkpoint: str, sink: str, files_per_batch: int | None = None
) -> DataFrame:
    goods = read_stream(spark, source, GOODS, pattern, files_per_batch=files_per_batch)
    run_until_caught_up(char_counts_stream(goods), checkpoint, replace_with(sink), "complete")
    return files.read_json(spark, sink, NAME_COUNTS)


def streaming_top_chars_by_category(
    spark: SparkSession,
    source: str,
    pattern: str | None,
    checkpoint: str,
    sink: str,
    k: int = settings.TOP_K,
    files_per_batch: int | None = None,
) -> DataFrame:
    goods = read_stream(spark, source, GOODS, pattern, files_per_batch=files_per_batch)

    def rank(counts: DataFrame) -> DataFrame:
        return frequency.top_k(counts, ["goods_category"], k)

    run_until_caught_up(top_chars_by_category_counts(goods), checkpoint, replace_with(sink, rank), "complete")
    schema = T.StructType([*NAME_COUNTS.fields, T.StructField("goods_category", T.LongType())])
    return files.read_json(spark, sink, schema).select("goods_category", "name", "counts")


def streaming_daily_char_counts(
    spark: SparkSession, source: str, pattern: str | None, checkpoint: str, sink: str, files_per_batch: int | None = None
) -> DataFrame:
    goods = read_stream(spark, source, GOODS, pattern, files_per_batch=files_per_batch)
    run_until_caught_up(daily_char_counts_stream(goods), checkpoint, replace_with(sink), "complete")
    return files.read_json(spark, sink, "day date, name string, counts long")


def streaming_dictionary_token_counts(
    spark: SparkSession, source: str, pattern: str | None, checkpoint: str, sink: str, files_per_batch: int | None = None
) -> DataFrame:
    lines = read_stream(spark, source, DICT_LINES, pattern, files_per_batch=files_per_batch)
    run_until_caught_up(dictionary_token_counts_stream(lines), checkpoint, replace_with(sink), "complete")
    return files.read_json(spark, sink, NAME_COUNTS)


# ------------------------------------------------------------------ appends


def streaming_catalog_extract(
    spark: SparkSession,
    source: str,
    pattern: str | None,
    checkpoint: str,
    sink: str,
    dict_type: str = settings.DICT_TYPE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append catalogue items to the snapshot folder as goods rows arrive.

    The file sink records every committed batch in its own log, so a restart
    rewrites an unfinished batch without duplicating rows, and readers of the
    folder see committed batches only.
    """
    goods = read_stream(spark, source, GOODS, pattern, files_per_batch=files_per_batch)
    query = (
        catalog.snapshot(goods, dict_type)
        .writeStream.format("json")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("item_name string, goods_category long").json(sink)


# ------------------------------------------------------------------ upserts

STATE_COLUMNS = ("doc_id", "name", "counts", "goods_category", "name_len", "pin_yin", "source")


def _versions(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fsys = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fsys.exists(path):
        return []
    names = [s.getPath().getName() for s in fsys.listStatus(path) if s.isDirectory()]
    return sorted(n for n in names if n.startswith("v=") and fs.is_complete(spark, f"{root}/{n}"))


def index_state(spark: SparkSession, state_root: str, initial: DataFrame) -> DataFrame:
    """The latest committed version of the keyed index state, or the initial one."""
    versions = _versions(spark, state_root)
    if not versions:
        return initial
    return spark.read.parquet(f"{state_root}/{versions[-1]}")


def upsert_batch(spark: SparkSession, state_root: str, initial: DataFrame):
    """A batch writer that upserts documents into the state keyed by doc_id.

    Batch ``n`` writes version ``v=n`` from the latest version before it, so a
    replayed batch (after a failure) rewrites the same version, and a batch
    delivered twice applies the same documents again: the state is unchanged.
    Documents and state meet in one shuffle, which also drops repeated documents.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        versions = [v for v in _versions(spark, state_root) if int(v[2:]) < batch_id]
        current = spark.read.parquet(f"{state_root}/{versions[-1]}") if versions else initial
        docs = batch.select(
            F.col("name").alias("doc_id"),
            "name",
            "counts",
            F.col("goodsCategory").alias("goods_category"),
            F.col("nameLen").alias("name_len"),
            F.col("pinYin").alias("pin_yin"),
            F.lit("new").alias("source"),
        )
        both = docs.withColumn("_arrived", F.lit(True)).unionByName(
            current.select(*STATE_COLUMNS).withColumn("_arrived", F.lit(False))
        )
        arrived_first = Window.partitionBy("doc_id").orderBy(F.desc("_arrived"))
        placed = both.withColumns(
            {"_place": F.row_number().over(arrived_first), "_replaced": F.first("_arrived").over(arrived_first)}
        )
        merged = placed.where((F.col("_place") == 1) | ~F.col("_replaced")).select(*STATE_COLUMNS)
        files.write_parquet(merged, f"{state_root}/v={batch_id:012d}")

    return write


def initial_index_state(stored: DataFrame) -> DataFrame:
    """The stored documents as the starting state, each marked ``kept``."""
    return stored.select(
        "doc_id", "name", "counts", "goods_category", "name_len", "pin_yin", F.lit("kept").alias("source")
    )


def streaming_index_upsert(
    spark: SparkSession,
    docs_source: str,
    stored: DataFrame,
    checkpoint: str,
    state_root: str,
    files_per_batch: int | None = None,
    fmt: str = "json",
) -> DataFrame:
    """Apply documents arriving as files to the stored index, keyed by doc_id."""
    docs = read_stream(spark, docs_source, DOCUMENT, fmt=fmt, files_per_batch=files_per_batch)
    initial = initial_index_state(stored)
    run_until_caught_up(docs, checkpoint, upsert_batch(spark, state_root, initial), "append")
    return index_state(spark, state_root, initial)
