"""Prepares a corpus for training: from raw documents to token ids.

Every stage takes ``(spark, docs, folder)`` and returns the documents it keeps; the
result is written as Parquet and read again for the next stage. ``folder`` holds the
tables documents, labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zilex.llm import bpe, decontaminate, exact_dedup, jobs, line_quality, near_duplicates
from zilex.session import fresh_dir


def _set_apart(docs: DataFrame) -> DataFrame:
    """The documents under names that no operator's result columns have."""
    return docs.toDF(*(f"own_{column}" for column in docs.columns))


def _put_back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*(F.col(f"`own_{column}`").alias(column) for column in docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality model, trained on the labelled ones, rejects."""
    scored = line_quality.score_quality(_set_apart(docs), jobs.train_quality(spark, folder), text_col="own_text")
    return _put_back(scored.where("predicted = 1"), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every text."""
    marked = exact_dedup.mark_duplicates(_set_apart(docs), "own_doc_id", "own_text")
    return _put_back(marked.where("kept"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontaminate.find_benchmark_text(_set_apart(docs), benchmark, text_col="own_text")
    return _put_back(found.where("NOT contaminated"), docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the token ids of every document."""
    return bpe.encode_texts(docs, jobs.word_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; every stage's result is kept in a
    new folder under the session's work folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, "corpus", name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
