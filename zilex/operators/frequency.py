"""Character frequency tables: counts and top-k per scope and position.

A name contributes one token per character of its cleaned form (an empty cleaned
name contributes one empty token ``''``), and one token per counted position
(``''`` when the name is too short). All tables come from one explode and one
aggregation keyed by (category, position, character); Spark combines the counts
map-side before the shuffle, so a hot category or character never reaches a
single reducer as raw rows. The global tables roll the per-category counts up,
or a grouping-sets aggregation produces both from one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zilex import settings
from zilex.functions.text import char_at, split_chars
from zilex.operators.catalog import in_categories

# Position value that stands for "anywhere in the name".
ANY_POSITION = 0


def tokens(items: DataFrame, positions: Sequence[int] = (ANY_POSITION,), clean: str = "clean_name") -> DataFrame:
    """Explode cleaned names into ``(goods_category, position, name)`` tokens.

    Position 0 yields every character of the name (or ``''`` for an empty
    name); a position p yields the p-th character, or ``''`` when the name is
    shorter. All requested positions come from one ``inline`` per row.
    """
    parts = []
    for p in positions:
        if p == ANY_POSITION:
            parts.append(
                F.transform(
                    split_chars(clean),
                    lambda ch: F.struct(F.lit(ANY_POSITION).cast("long").alias("position"), ch.alias("name")),
                )
            )
        else:
            parts.append(
                F.array(F.struct(F.lit(p).cast("long").alias("position"), char_at(clean, p).alias("name")))
            )
    combined = parts[0] if len(parts) == 1 else F.concat(*parts)
    return items.select("goods_category", F.inline(combined))


def count_tokens(toks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Occurrences of each token per ``keys``; ``counts`` is a long."""
    return toks.groupBy(*keys, "name").agg(F.count(F.lit(1)).alias("counts"))


def frequency_counts(items: DataFrame, positions: Sequence[int] = (ANY_POSITION, *settings.POSITIONS)) -> DataFrame:
    """Counts per stored category (null and out-of-range codes included) and position."""
    return count_tokens(tokens(items, positions), ["goods_category", "position"])


def by_category(freq: DataFrame, categories: Sequence[int] = settings.CATEGORIES) -> DataFrame:
    """The per-category slice of the counts: real categories only."""
    return freq.where(in_categories(categories))


def rolled_up(freq: DataFrame) -> DataFrame:
    """Global counts: the per-category counts summed over every stored category."""
    return freq.groupBy("position", "name").agg(F.sum("counts").cast("long").alias("counts"))


def top_k(
    counts: DataFrame,
    by: Sequence[str] = (),
    k: int = settings.TOP_K,
    empty_takes_slot: bool = True,
) -> DataFrame:
    """The ``k`` most frequent tokens per ``by`` group, then the empty token dropped.

    Ties are broken by name in code-point order. By default the empty token is
    ranked like any other and removed only after the cut, so it can take one of
    the ``k`` slots; ``empty_takes_slot=False`` removes it first. Without ``by``
    the cut is a single top-k over an already aggregated table; with ``by`` it is
    a ranking window, which Spark limits per group before the window's shuffle.
    """
    ranked = counts if empty_takes_slot else counts.where(F.col("name") != "")
    order = [F.col("counts").desc(), F.col("name").asc()]
    if not by:
        kept = ranked.orderBy(*order).limit(k)
    else:
        w = Window.partitionBy(*by).orderBy(*order)
        kept = ranked.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")
    return kept.where(F.col("name") != "")


def char_counts(items: DataFrame) -> DataFrame:
    """Every token over all items (every category), ``''`` included."""
    return count_tokens(tokens(items).drop("goods_category", "position"), [])


def char_counts_by_category(items: DataFrame, categories: Sequence[int] = settings.CATEGORIES) -> DataFrame:
    """Every token per real category, ``''`` included."""
    scoped = items.where(in_categories(categories))
    return count_tokens(tokens(scoped).drop("position"), ["goods_category"])


def position_counts(items: DataFrame, positions: Sequence[int] = settings.POSITIONS) -> DataFrame:
    """Token at each position over all items, ``''`` for names too short."""
    return count_tokens(tokens(items, positions).drop("goods_category"), ["position"])


def position_counts_by_category(
    items: DataFrame,
    positions: Sequence[int] = settings.POSITIONS,
    categories: Sequence[int] = settings.CATEGORIES,
) -> DataFrame:
    """Token at each position per real category."""
    scoped = items.where(in_categories(categories))
    return count_tokens(tokens(scoped, positions), ["goods_category", "position"])


def frequency_tables(
    items: DataFrame,
    k: int = settings.TOP_K,
    positions: Sequence[int] = settings.POSITIONS,
    categories: Sequence[int] = settings.CATEGORIES,
    empty_takes_slot: bool = True,
) -> DataFrame:
    """All four top-character tables as one ``(goods_category, position, name, counts)`` table.

    Category 0 is the global scope and position 0 any position. One grouping-sets
    aggregation counts per (category, position, character) and per (position,
    character) over every stored category, so the catalogue is scanned,
    exploded and shuffled once for all four tables.
    """
    toks = tokens(items, (ANY_POSITION, *positions))
    counted = toks.groupingSets(
        [["goods_category", "position", "name"], ["position", "name"]], "goods_category", "position", "name"
    ).agg(F.count(F.lit(1)).alias("counts"), F.grouping_id().alias("_gid"))
    is_global = F.col("_gid") != 0
    scoped = counted.where(is_global | in_categories(categories)).select(
        F.when(is_global, F.lit(settings.GLOBAL_SCOPE).cast("long")).otherwise(F.col("goods_category")).alias("goods_category"),
        "position",
        "name",
        "counts",
    )
    return top_k(scoped, ["goods_category", "position"], k, empty_takes_slot).select(
        "goods_category", "position", "name", "counts"
    )
