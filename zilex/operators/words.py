"""Candidate words synthesized from frequent characters.

A word is built one character at a time: a first character, then at each step a
character from that step's candidate list that the word does not already hold.
Its score is the sum of its characters' counts, each taken from the list the
character came from. Words are synthesized, not observed in names.

Character lists are small by construction (at most ``k`` characters per scope and
step), so they are broadcast and every extension is a broadcast hash join on the
scope with a "not contained" condition; the growing word table is never shuffled
again after its first step. That first step range-partitions the two-character
words by (scope, word) into enough partitions for the output, so the fan-out (up
to k⁴ words per scope) is spread over all tasks while each task holds few scopes,
which keeps the number of files of a write partitioned by scope small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zilex import settings

# Target number of generated words per task.
WORDS_PER_PARTITION = 2_000_000


def _lists(chars: DataFrame, with_pinyin: bool) -> list[str]:
    cols = ["goods_category", "name", "counts"]
    extra = ["pin_yin", "producers"] if with_pinyin else []
    return cols + [c for c in extra if c in chars.columns]


def fanout_partitions(first: DataFrame, steps: dict[int, DataFrame], floor: int) -> int:
    """Partitions for the word table, from an upper bound on the number of words.

    The bound is the product of the list sizes per scope, computed from the
    character lists (at most ``k`` rows per scope and step), so this is a small
    aggregate, not a pass over the words.
    """
    sizes = first.groupBy("goods_category").agg(F.count(F.lit(1)).alias("n0"))
    bound = sizes
    for step, df in sorted(steps.items()):
        s = df.groupBy("goods_category").agg(F.count(F.lit(1)).alias(f"n{step}"))
        bound = bound.join(s, "goods_category", "left")
    n_cols = [F.coalesce(F.col(c), F.lit(0)).cast("double") for c in bound.columns if c != "goods_category"]
    total = F.lit(0.0)
    running = F.lit(1.0)
    for c in n_cols:
        running = running * c
        total = total + running
    estimate = bound.agg(F.sum(total).alias("words")).first()["words"] or 0.0
    return max(floor, int(math.ceil(estimate / WORDS_PER_PARTITION)))


def extend(words: DataFrame, chars: DataFrame, with_pinyin: bool = False) -> DataFrame:
    """Append each character of ``chars`` that a word of the same scope lacks.

    ``chars`` is a per-scope list bounded by ``k``; it is broadcast, so this is a
    map-side join that keeps the word table's partitioning. Each word meets only
    the (at most ``k``) characters of its own scope; when all words share one
    scope, Spark may plan the same lookup as a loop over the broadcast list.
    With ``with_pinyin``, the words' ``pin_yin`` grows by the character's and
    their ``producers`` mask (when present) is narrowed by the character's.
    """
    carried = [c for c in ("pin_yin", "producers") if with_pinyin and c in chars.columns and c in words.columns]
    c = chars.select(
        F.col("goods_category").alias("_scope"),
        F.col("name").alias("_ch"),
        F.col("counts").alias("_ch_counts"),
        *[F.col(x).alias(f"_ch_{x}") for x in carried],
    )
    joined = words.join(
        F.broadcast(c),
        (words["goods_category"] == c["_scope"]) & (F.instr(words["name"], c["_ch"]) == 0),
        "inner",
    )
    cols = [
        "goods_category",
        F.concat("name", "_ch").alias("name"),
        (F.col("counts") + F.col("_ch_counts")).alias("counts"),
        (F.col("name_len") + 1).alias("name_len"),
    ]
    if "prefix" in words.columns:
        cols.append("prefix")
    if "pin_yin" in carried:
        cols.append(F.concat("pin_yin", "_ch_pin_yin").alias("pin_yin"))
    if "producers" in carried:
        cols.append(F.col("producers").bitwiseAND(F.col("_ch_producers")).alias("producers"))
    return joined.select(*cols)


def build_words(
    first: DataFrame,
    steps: dict[int, DataFrame],
    with_pinyin: bool = False,
    partitions: int | None = None,
    lengths: Sequence[int] | None = None,
) -> DataFrame:
    """Words from ``first`` and the per-step lists in ``steps``; of all lengths, or of the
    given ``lengths`` only.

    ``steps`` has every step from the second character on. ``first`` and each ``steps[n]`` hold ``(goods_category, name, counts)`` (plus
    ``pin_yin`` and ``producers`` when ``with_pinyin``); ``steps[n]`` is the list
    for the n-th character. A scope whose stage is empty gets no longer words.
    Returns ``(goods_category, name, counts, name_len, prefix[, pin_yin,
    producers])`` for lengths 2 and up, where ``prefix`` is the word's first two
    characters.
    """
    spark = first.sparkSession
    if partitions is None:
        floor = spark.sparkContext.defaultParallelism
        partitions = fanout_partitions(first, steps, floor)
    base = first.select(*_lists(first, with_pinyin)).withColumn("name_len", F.lit(1).cast("long"))
    ordered = sorted(steps)
    # The first extension uses an explicit partition count, which adaptive
    # execution keeps, so the fan-out of later steps is spread over all tasks.
    two = extend(base, steps[ordered[0]], with_pinyin)
    two = two.withColumn("prefix", F.col("name")).repartitionByRange(partitions, "goods_category", "prefix")
    built = {ordered[0]: two}
    for n in ordered[1:]:
        built[n] = extend(built[n - 1], steps[n], with_pinyin)
    wanted = [built[n] for n in ordered if lengths is None or n in lengths]
    return reduce(DataFrame.unionByName, wanted)


def _steps(lengths: Sequence[int]) -> range:
    """A word of any length is built through all shorter ones."""
    return range(2, max(lengths) + 1)


def global_word_lists(top_chars: DataFrame, lengths: Sequence[int] = settings.LENGTHS):
    """First characters and per-step lists for the global scope: the top list each time."""
    chars = top_chars.withColumn("goods_category", F.lit(settings.GLOBAL_SCOPE).cast("long"))
    return chars, {n: chars for n in _steps(lengths)}


def category_word_lists(
    top_chars_by_category: DataFrame,
    top_position_chars_by_category: DataFrame,
    lengths: Sequence[int] = settings.LENGTHS,
    min_count: int = settings.MIN_COUNT,
):
    """First characters from each category's top list; the n-th character from the
    category's top list for position n, kept when its count is at least
    ``min_count``. The threshold applies to appended characters only."""
    pos = top_position_chars_by_category.where(F.col("counts") >= min_count)
    return top_chars_by_category, {n: pos.where(F.col("position") == n).drop("position") for n in _steps(lengths)}


def global_words(top_chars: DataFrame, lengths: Sequence[int] = settings.LENGTHS, **kw) -> DataFrame:
    """Every ordered sequence of 2 to 4 different top characters, scored by the sum."""
    first, steps = global_word_lists(top_chars, lengths)
    return build_words(first, steps, lengths=lengths, **kw)


def category_words(
    top_chars_by_category: DataFrame,
    top_position_chars_by_category: DataFrame,
    lengths: Sequence[int] = settings.LENGTHS,
    min_count: int = settings.MIN_COUNT,
    **kw,
) -> DataFrame:
    """Each category's words: first character from its top list, the n-th from its
    top list at position n (count at least ``min_count``)."""
    first, steps = category_word_lists(top_chars_by_category, top_position_chars_by_category, lengths, min_count)
    return build_words(first, steps, lengths=lengths, **kw)


def extend_dedup(words: DataFrame, chars: DataFrame, keys: Sequence[str] = ("goods_category",)) -> DataFrame:
    """General extension step over arbitrary words and characters of the same group.

    Appends each character to each word of its ``keys`` group, keeps one row per
    resulting word with its highest score, and drops words that repeat a
    character. Unlike :func:`extend`, the inputs may hold multi-character tokens
    that produce the same word in several ways. ``chars`` is a bounded
    top-k list per group and is broadcast.
    """
    keys = list(keys)
    w = words.select(*keys, F.col("name").alias("_w"), F.col("counts").alias("_wc"))
    c = chars.select(*keys, F.col("name").alias("_c"), F.col("counts").alias("_cc"))
    joined = w.join(F.broadcast(c), keys, "inner")
    cand = joined.select(
        *keys, F.concat("_w", "_c").alias("name"), (F.col("_wc") + F.col("_cc")).cast("long").alias("counts")
    )
    best = cand.groupBy(*keys, "name").agg(F.max("counts").alias("counts"))
    chars_of = F.split("name", "")
    return best.where(F.size(F.array_distinct(chars_of)) == F.size(chars_of))


def top_words(words: DataFrame, n: int = 20, by: Sequence[str] = ("goods_category", "name_len")) -> DataFrame:
    """The ``n`` best words per slice, ranked by score then name."""
    w = Window.partitionBy(*by).orderBy(F.col("counts").desc(), F.col("name").asc())
    return words.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= n)
