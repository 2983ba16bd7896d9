"""The streaming jobs run over a folder of tables, caught up once and stopped.

Checkpoints and sinks live under the shared work root in folders named after the job
and its tables, so a rerun reads only the files that have arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zilex.plans import lexicon_jobs
from zilex.session import input_key, job_dir
from zilex.sources import files, fs, tables
from zilex.streaming import jobs


# Raised when a query changes so that it can't continue from older state.
STATE_VERSION = 3


def _dirs(spark: SparkSession, sf_dir: str, name: str) -> tuple[str, str]:
    root = job_dir(spark, f"stream_{name}_v{STATE_VERSION}", sf_dir)
    return f"{root}/checkpoint", f"{root}/sink"


def _source(spark: SparkSession, sf_dir: str, table: str) -> tuple[str, str | None]:
    """The folder to watch, and the name of the table's file if it is a single one."""
    path = tables.table_path(sf_dir, table)
    return (path, None) if fs.is_folder(spark, path) else tuple(path.rsplit("/", 1))


def streaming_char_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    checkpoint, sink = _dirs(spark, sf_dir, "char_counts")
    return jobs.streaming_char_counts(spark, *_source(spark, sf_dir, "goods"), checkpoint, sink)


def streaming_top_chars_by_category_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    checkpoint, sink = _dirs(spark, sf_dir, "top_chars_by_category")
    return jobs.streaming_top_chars_by_category(spark, *_source(spark, sf_dir, "goods"), checkpoint, sink)


def streaming_daily_char_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    checkpoint, sink = _dirs(spark, sf_dir, "daily_char_counts")
    return jobs.streaming_daily_char_counts(spark, *_source(spark, sf_dir, "goods"), checkpoint, sink)


def streaming_dictionary_token_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    checkpoint, sink = _dirs(spark, sf_dir, "dictionary_token_counts")
    return jobs.streaming_dictionary_token_counts(spark, *_source(spark, sf_dir, "dict_lines"), checkpoint, sink)


def streaming_catalog_extract_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    checkpoint, sink = _dirs(spark, sf_dir, "catalog_extract")
    return jobs.streaming_catalog_extract(spark, *_source(spark, sf_dir, "goods"), checkpoint, sink)


def streaming_index_upsert_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the build's documents, as they land in a folder, to the stored index.

    The build's documents are first exported as Parquet files into a landing
    folder (the stream's source); the stream then upserts them batch by batch. A new
    build, of changed goods or readings, starts from the stored index again.
    """
    docs = lexicon_jobs.lexicon_build_all_job(spark, sf_dir)
    inputs = input_key(spark, *(tables.table_path(sf_dir, t) for t in ("goods", "readings", "lexicon_index")))
    checkpoint, state = _dirs(spark, sf_dir, f"index_upsert_{inputs}")
    landing = state + "-landing"
    if not fs.is_complete(spark, landing):
        files.write_parquet(docs, landing)
    stored = tables.read_lexicon_index(spark, sf_dir)
    return jobs.streaming_index_upsert(spark, landing, stored, checkpoint, state, fmt="parquet")
