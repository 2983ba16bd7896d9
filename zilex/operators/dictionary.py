"""The common-character dictionary: text files of space-separated tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zilex import settings

from zilex.functions.text import dictionary_tokens, split_on_spaces


def tokens(lines: DataFrame, marked: bool = True) -> DataFrame:
    """One row per token occurrence: ``(file_name, line_no, name)``. Without ``marked``,
    the lines no longer hold the byte-order marks that started their files."""
    found = dictionary_tokens("value", "line_no") if marked else split_on_spaces("value")
    return lines.select("file_name", "line_no", F.explode(found).alias("name"))


def token_counts(lines: DataFrame, marked: bool = True) -> DataFrame:
    """Occurrences of every distinct token, the empty token included."""
    return tokens(lines, marked).groupBy("name").agg(F.count(F.lit(1)).alias("counts"))


def duplicate_tokens(lines: DataFrame) -> DataFrame:
    """Non-empty tokens occurring two or more times, with the number of files holding them."""
    per_file = (
        tokens(lines)
        .where(F.col("name") != "")
        .groupBy("name", "file_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grouped = per_file.groupBy("name").agg(
        F.sum("n").cast("long").alias("counts"), F.count(F.lit(1)).alias("files")
    )
    return grouped.where(F.col("counts") >= 2)


def file_profile(lines: DataFrame) -> DataFrame:
    """Per file: lines, tokens, empty tokens, distinct non-empty tokens, and whether
    its first line starts with a byte-order mark."""
    per_line = lines.select(
        "file_name",
        "line_no",
        F.col("value").startswith(settings.BOM).alias("bom"),
        dictionary_tokens("value", "line_no").alias("toks"),
    )
    base = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.size("toks")).cast("long").alias("tokens"),
        F.sum(F.size(F.filter("toks", lambda t: t == ""))).cast("long").alias("empty_tokens"),
        F.min_by("bom", "line_no").alias("bom"),
    )
    distinct = (
        tokens(lines)
        .where(F.col("name") != "")
        .groupBy("file_name", "name")
        .agg(F.lit(1).alias("one"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("distinct_tokens"))
    )
    return base.join(distinct, "file_name", "left").select(
        "file_name",
        F.col("lines").cast("long"),
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
        F.coalesce("empty_tokens", F.lit(0)).cast("long").alias("empty_tokens"),
        F.coalesce("distinct_tokens", F.lit(0)).cast("long").alias("distinct_tokens"),
        "bom",
    )


def coverage(char_counts: DataFrame, lines: DataFrame) -> DataFrame:
    """Catalogue characters no dictionary token equals, with their counts. Only tokens of one
    character can equal one, so longer tokens, however many, are never collected."""
    vocab = tokens(lines).where(F.length("name") == 1).select("name").distinct()
    return char_counts.where(F.col("name") != "").join(vocab, "name", "left_anti").select("name", "counts")
