"""The operators applied to the tables of a folder, as ``(spark, folder) -> DataFrame``.

Each job reads every row and whole text. Tables are Parquet: documents (doc_id, text,
...), labels (doc_id, quality), benchmark (item_id, text) and pages (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zilex.llm import (
    bpe,
    decontaminate,
    exact_dedup,
    language,
    likelihood,
    line_quality,
    main_text,
    near_duplicates,
    repeated_phrases,
    secrets,
    token_alignment,
    whitening,
)
from zilex.session import job_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column | str) -> Column:
    return F.sha2(text, 256)


def held_out(doc_id: str, parts: int, rest: int) -> Column:
    """Documents kept from training: crc32 of the id, as text, leaves ``rest``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == rest


def word_tokenizer(folder: str | None = None) -> str:
    """The JSON text of the lower-casing word-end BPE tokenizer in ``folder``, which
    defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def two_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """The byte-level BPE tokenizer's JSON text and the piece model in ``folder``, which
    defaults to the environment's TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with (
        open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as tokenizer,
        open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model,
    ):
        return tokenizer.read(), model.read()


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, word_tokenizer()).select(
        "doc_id",
        F.size("encoded.token_ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("encoded.token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256("encoded.decoded").alias("decoded_sha256"),
    )


def scan_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts of those written out, and all spans."""
    found = secrets.scan_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    plain = F.filter("secrets", lambda s: s["layer"] == 0)

    def spans(found_secrets: Column | str) -> Column:
        return F.array_join(
            F.transform(found_secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(kind) for kind in secrets.KINDS),
        _sha256(spans(plain)).alias("base_sha256"),
        spans("secrets").alias("spans"),
    )


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is, by word counts and by the bit mixture, both
    learnt from the documents outside the held-out seventh."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    training = docs.where(~held_out("doc_id", 7, 2))
    mixture = likelihood.score_mixture(docs, likelihood.train_mixture(training)).select(
        "doc_id", held_out("doc_id", 7, 2).alias("held_out"), "score", "bits_per_byte"
    )
    words = likelihood.score_words(docs, training).withColumnRenamed("id", "doc_id")
    return mixture.join(words, "doc_id").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def mark_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text is kept and how many there are."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return exact_dedup.mark_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat earlier text, and a digest of the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeated_phrases.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256")
    )


def group_near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group of near-duplicates it belongs to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.group_near_duplicates(docs).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id")
    )


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return decontaminate.find_benchmark_text(docs, _table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        "contaminated",
        "benchmark_spans",
    )


def train_quality(spark: SparkSession, folder: str) -> line_quality.LineCrf:
    """The quality model of the labelled documents outside the held-out fifth."""
    labels = _table(spark, folder, "labels").select("doc_id", "quality").where(~held_out("doc_id", 5, 0))
    return line_quality.train(_table(spark, folder, "documents"), labels)


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_quality.score_quality(docs, train_quality(spark, folder)).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", "predicted"
    )


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along the principal components, scaled to unit variance:
    one row per vector and component."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return spark.createDataFrame([], columns)
    explained = F.array(*(F.lit(float(share)) for share in model.explained))
    return whitening.whiten(vectors, model).select(
        "vec_id", F.expr("try_cast(deviation AS long)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(explained, F.col("at") + 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens match in every document, and how usual the matches are.

    The aligned documents are kept as Parquet, so that texts are encoded once."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    aligned = token_alignment.align_texts(docs, *two_tokenizers()).select(
        "doc_id",
        "aligned.n_a",
        "aligned.n_b",
        "aligned.n_groups",
        "aligned.n_links",
        F.when(F.col("aligned.groups") == "", "").otherwise(_sha256("aligned.groups")).alias("groups_sha256"),
        "aligned.pairs",
    )
    path = job_dir(spark, "aligned_tokens", folder)
    aligned.write.mode("overwrite").parquet(path)
    return token_alignment.score_links(spark.read.parquet(path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def identify_document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the documents outside the held-out
    quarter."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train_language(docs.where(~held_out("doc_id", 4, 2)))
    return language.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out("doc_id", 4, 2).alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
        F.col("language_reliable").alias("reliable"),
    )
