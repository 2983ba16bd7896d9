"""What a search box shows while someone types: the best index words for every prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zilex.functions.romanize import romanize

# Completions kept for each prefix.
SUGGESTIONS = 10


def _prefixes(text: Column | str) -> Column:
    """Every leading part of a text, the whole included; none of an empty or null text."""
    ends = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.when(F.length(text) > 0, F.transform(ends, lambda end: F.left(text, end))).otherwise(F.array())


def suggestions(documents: DataFrame, readings: DataFrame, most: int = SUGGESTIONS) -> DataFrame:
    """``(prefix, rank, doc_id, counts)``: for every prefix of a document's name or of its
    pinyin, the ``most`` documents with the highest counts, ties by doc_id.

    ``documents`` (doc_id, name, counts) has one row per doc_id. Stored pinyin is not
    used, as it may be out of date. Every task keeps only the best of its own documents
    for a prefix before any are exchanged, so that a prefix that many words share, such
    as a single letter, stays small.
    """
    spelled = romanize(documents.select("doc_id", "name"), "name", readings, key="doc_id", out="spelled")
    texts = documents.select("doc_id", "name", "counts").join(spelled, "doc_id")
    prefixes = texts.select(
        "doc_id", "counts", F.explode(F.array_distinct(F.concat(_prefixes(F.col("name")), _prefixes(F.col("spelled"))))).alias("prefix")
    )
    best = Window.partitionBy("prefix").orderBy(F.desc("counts"), "doc_id")
    return (
        prefixes.withColumn("rank", F.row_number().over(best).cast("long"))
        .where(F.col("rank") <= most)
        .select("prefix", "rank", "doc_id", "counts")
    )
