"""Turning word tables into index documents without shuffling the words.

Words are made only of characters from small lists (at most ``k`` per scope and
step), so everything a document needs per character can be looked up in one
small table keyed by the character and broadcast:

* its lower-case reading, for the word's pinyin (the romanization of a word of
  Han characters is the concatenation of its characters' readings);
* for each step i, the set of categories whose i-th list holds it, as a bit
  mask (bit c for category c).

A word of length L is produced by category c exactly when bit c is set in the
AND of its characters' step masks. The index keys documents by the word alone
and categories are written in ascending order, so the document that survives is
that of the highest producing category, or the global one when no category
produces the word. Each word row therefore decides locally whether its document
survives: ``producers >> (scope + 1) == 0``. Collisions are resolved before any
write and with no shuffle of the (up to k⁴ per scope) words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zilex import settings
from zilex.functions.romanize import char_readings
from zilex.operators.words import category_word_lists

# Categories must fit in the bits of a signed 64-bit mask (bit 0 is the global scope).
MAX_MASK_CATEGORY = 62


def category_masks(
    top_chars_by_category: DataFrame,
    top_position_chars_by_category: DataFrame,
    lengths: Sequence[int] = settings.LENGTHS,
    min_count: int = settings.MIN_COUNT,
    top_chars_global: DataFrame | None = None,
) -> DataFrame:
    """``(ch, m1, m2, ...)``: per character, the scopes whose i-th list holds it.

    Bit c stands for category c; bit 0 for the global scope, whose list is the
    global top list at every step (only when ``top_chars_global`` is given).
    """
    first, steps = category_word_lists(top_chars_by_category, top_position_chars_by_category, lengths, min_count)
    highest = first.agg(F.max("goods_category")).first()[0]
    if (highest or 0) > MAX_MASK_CATEGORY:
        raise ValueError(f"category {highest} is above {MAX_MASK_CATEGORY}, the highest that a word's scopes can record")
    parts = [first.select(F.lit(1).alias("step"), "name", "goods_category")]
    for n, df in steps.items():
        parts.append(df.select(F.lit(n).alias("step"), "name", "goods_category"))
    if top_chars_global is not None:
        for n in range(1, max(lengths) + 1):
            parts.append(
                top_chars_global.select(F.lit(n).alias("step"), "name", F.lit(settings.GLOBAL_SCOPE).cast("long").alias("goods_category"))
            )
    members = parts[0]
    for p in parts[1:]:
        members = members.unionByName(p)
    bits = members.where(F.col("goods_category").between(0, MAX_MASK_CATEGORY)).select(
        "step", F.col("name").alias("ch"), F.expr("shiftleft(1L, cast(goods_category AS INT))").alias("bit")
    )
    max_step = max(lengths)
    return bits.groupBy("ch").agg(
        *[
            F.coalesce(F.bit_or(F.when(F.col("step") == i, F.col("bit"))), F.lit(0).cast("long")).alias(f"m{i}")
            for i in range(1, max_step + 1)
        ]
    )


def char_lookup(
    chars: DataFrame,
    readings: DataFrame,
    masks: DataFrame | None = None,
    max_len: int = max(settings.LENGTHS),
) -> DataFrame:
    """``(ch, py, m1, ...)`` for every character in ``chars.name``: its lower-case
    reading (the character itself when it has none) and its category masks (0
    when ``masks`` is not given or lacks it). ``chars`` must hold every character
    the words use; it is de-duplicated here and is bounded by the list sizes."""
    distinct = chars.select(F.col("name").alias("ch")).distinct()
    table = char_readings(readings, "lower")
    out = distinct.join(F.broadcast(table), "ch", "left")
    mcols = [f"m{i}" for i in range(1, max_len + 1)]
    if masks is not None:
        out = out.join(masks, "ch", "left")
    else:
        out = out.select("*", *[F.lit(None).cast("long").alias(m) for m in mcols])
    return out.select(
        "ch",
        F.coalesce(F.col("reading"), F.col("ch")).alias("py"),
        *[F.coalesce(F.col(m), F.lit(0).cast("long")).alias(m) for m in mcols],
    )


def with_producers(words: DataFrame, lookup: DataFrame, max_len: int = max(settings.LENGTHS)) -> DataFrame:
    """Add ``producers`` (the scopes that make each word, as a bit mask) and
    ``pin_yin`` to ``words`` by one broadcast lookup per character position.

    The lookups are keyed by the character's code point, an integer: Spark
    builds a dense array for such keys, so each lookup is an array access
    rather than a string hash.
    """
    out = words
    mask = None
    pys = []
    for i in range(1, max_len + 1):
        lk = F.broadcast(
            lookup.select(
                F.ascii("ch").alias(f"_cp{i}"), F.col("py").alias(f"_py{i}"), F.col(f"m{i}").alias(f"_m{i}")
            )
        )
        ch = F.col("name").substr(F.lit(i), F.lit(1))
        out = out.join(lk, F.ascii(ch) == F.col(f"_cp{i}"), "left")
        present = F.length("name") >= i
        char_mask = F.coalesce(F.col(f"_m{i}"), F.lit(0).cast("long"))
        mask = char_mask if mask is None else F.when(present, mask.bitwiseAND(char_mask)).otherwise(mask)
        pys.append(F.when(present, F.coalesce(F.col(f"_py{i}"), ch)).otherwise(F.lit("")))
    keep = [c for c in words.columns]
    return out.select(*keep, mask.alias("producers"), F.concat(*pys).alias("pin_yin"))


def documents_with_pinyin(words: DataFrame, lookup: DataFrame, max_len: int = max(settings.LENGTHS)) -> DataFrame:
    """Documents for ``words`` (any scopes, no resolution), with pinyin from the lookup."""
    out = with_producers(words.drop("producers"), lookup, max_len)
    return out.select(
        F.col("name"),
        F.col("counts").cast("long").alias("counts"),
        F.col("goods_category").cast("long").alias("goodsCategory"),
        F.length("name").cast("long").alias("nameLen"),
        F.col("pin_yin").alias("pinYin"),
    )


def survives(scope: str = "goods_category") -> "F.Column":
    """The word's document survives: no scope above its own produces the word."""
    return F.expr(f"shiftright(producers, cast({scope} + 1 AS INT)) = 0")


def resolve_documents(words: DataFrame, lookup: DataFrame, max_len: int = max(settings.LENGTHS)) -> DataFrame:
    """Documents of the words that survive in the index, with their pinyin.

    ``words`` holds ``(goods_category, name, counts, name_len)`` of any scopes
    (0 for global). Each character position is one broadcast lookup; the rows
    stay where they are.
    """
    out = with_producers(words, lookup, max_len)
    return out.where(survives()).select(
        F.col("name"),
        F.col("counts").cast("long").alias("counts"),
        F.col("goods_category").cast("long").alias("goodsCategory"),
        F.length("name").cast("long").alias("nameLen"),
        F.col("pin_yin").alias("pinYin"),
    )


def is_built(name: str = "name", lengths=settings.LENGTHS) -> "F.Column":
    """The word in ``name`` is made by some scope: its length is one of
    ``lengths``, its characters are all different, and some scope's lists hold
    each of its characters at its position (use after :func:`with_producers`)."""
    chars = F.split(F.col(name), "")
    return (
        F.length(name).isin(list(lengths))
        & (F.size(F.array_distinct(chars)) == F.size(chars))
        & (F.col("producers") != 0)
    )
