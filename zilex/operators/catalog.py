"""Catalogue rows: selecting the items the lexicon uses, cleaning their names, and
checking the quality of the raw goods table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zilex import settings
from zilex.functions.text import keep_han, split_chars


def is_item(dict_type: str = settings.DICT_TYPE) -> Column:
    """Rows of the given record type (exact match, spaces count) with a name."""
    return (F.col("dict_type") == F.lit(dict_type)) & F.col("item_name").isNotNull()


def in_categories(categories: Sequence[int] = settings.CATEGORIES, column: str = "goods_category") -> Column:
    """The row's category is one of ``categories`` (null never is)."""
    cats = sorted(set(int(c) for c in categories))
    if cats and cats == list(range(cats[0], cats[-1] + 1)):
        return F.col(column).between(cats[0], cats[-1])
    return F.col(column).isin(cats)


def catalog_items(goods: DataFrame, dict_type: str = settings.DICT_TYPE) -> DataFrame:
    """Catalogue items: goods rows of the lexicon's record type with a non-null name.

    Repeated rows stay (one row per occurrence) and names are not altered. The
    filter is a plain ``where`` so it reaches the scan (Parquet row-group
    statistics, or the database query for a JDBC read).
    """
    return goods.where(is_item(dict_type))


def snapshot(goods: DataFrame, dict_type: str = settings.DICT_TYPE) -> DataFrame:
    """The catalogue snapshot: ``item_name`` and ``goods_category`` of every item."""
    return catalog_items(goods, dict_type).select("item_name", "goods_category")


def with_clean_name(items: DataFrame, source: str = "item_name") -> DataFrame:
    """Add ``clean_name`` (Han characters of the kept range only) and ``han_len``."""
    return items.withColumn("clean_name", keep_han(source)).withColumn(
        "han_len", F.length("clean_name").cast("long")
    )


def distinct_items(items: DataFrame) -> DataFrame:
    """One row per goods_id; repeated rows of a goods_id are identical copies."""
    return items.dropDuplicates(["goods_id"])


def clean_item_names(goods: DataFrame, dict_type: str = settings.DICT_TYPE) -> DataFrame:
    """Every catalogue item once, with its cleaned name and the name's length."""
    items = distinct_items(catalog_items(goods, dict_type).select("goods_id", "goods_category", "item_name"))
    return with_clean_name(items).select("goods_id", "goods_category", "clean_name", "han_len")


def item_name_chars(goods: DataFrame, dict_type: str = settings.DICT_TYPE) -> DataFrame:
    """One row per item and character of its cleaned name, with the 1-based position."""
    cleaned = clean_item_names(goods, dict_type).where(F.col("han_len") > 0)
    return cleaned.select(
        "goods_id", "goods_category", F.posexplode(split_chars("clean_name")).alias("pos", "name")
    ).select(
        "goods_id", "goods_category", (F.col("pos") + 1).cast("long").alias("position"), "name"
    )


def change_time() -> Column:
    """The later of created_at and updated_at, or created_at when there is no update."""
    return F.greatest(F.col("created_at"), F.coalesce(F.col("updated_at"), F.col("created_at")))


def changed_items(goods: DataFrame, since, until, dict_type: str = settings.DICT_TYPE) -> DataFrame:
    """Items whose change time lies in ``[since, until)``, once per goods_id."""
    start, end = F.lit(since).cast("timestamp"), F.lit(until).cast("timestamp")
    # Plain comparisons of stored columns, which the scan can use to skip data.
    near = goods.where((F.col("created_at") < end) & ((F.col("created_at") >= start) | (F.col("updated_at") >= start)))
    items = catalog_items(near, dict_type).withColumn("change_time", change_time())
    window = items.where(
        (F.col("change_time") >= start) & (F.col("change_time") < end)
    )
    return distinct_items(window.select("goods_id", "item_name", "goods_category", "change_time"))


def quarantine(
    goods: DataFrame,
    dict_type: str = settings.DICT_TYPE,
    categories: Sequence[int] = settings.CATEGORIES,
) -> DataFrame:
    """Rows the lexicon cannot use, each with the first check it fails.

    Checks in order: record type, null name, no Han character, category.
    """
    clean = keep_han("item_name")
    reason = (
        F.when(F.col("dict_type").isNull() | (F.col("dict_type") != F.lit(dict_type)), F.lit("dict_type"))
        .when(F.col("item_name").isNull(), F.lit("null_name"))
        .when(clean == F.lit(""), F.lit("no_han"))
        .when(~F.coalesce(in_categories(categories), F.lit(False)), F.lit("category"))
    )
    return goods.select("goods_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def quality_report(goods: DataFrame, categories: Sequence[int] = settings.CATEGORIES) -> DataFrame:
    """Data quality per stored dict_type value (null is its own group).

    Repeats are counted as rows beyond the first of each goods_id; that needs
    the per-goods_id copy count, computed with one aggregation keyed by
    (dict_type, goods_id) that Spark combines map-side before the shuffle.
    """
    clean = keep_han("item_name")
    flagged = goods.select(
        "dict_type",
        "goods_id",
        F.col("item_name").isNull().cast("long").alias("null_name"),
        (F.col("item_name").isNotNull() & (clean == F.lit(""))).cast("long").alias("no_han"),
        F.col("goods_category").isNull().cast("long").alias("null_cat"),
        (F.col("goods_category").isNotNull() & ~in_categories(categories)).cast("long").alias("bad_cat"),
    )
    per_id = flagged.groupBy("dict_type", "goods_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum("null_name").alias("null_name"),
        F.sum("no_han").alias("no_han"),
        F.sum("null_cat").alias("null_cat"),
        F.sum("bad_cat").alias("bad_cat"),
    )
    return per_id.groupBy("dict_type").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.sum(F.col("copies") - 1).cast("long").alias("repeated_rows"),
        F.sum("null_name").cast("long").alias("null_names"),
        F.sum("no_han").cast("long").alias("no_han_names"),
        F.sum("null_cat").cast("long").alias("null_category"),
        F.sum("bad_cat").cast("long").alias("out_of_range_category"),
    )


def duplicate_items(goods: DataFrame) -> DataFrame:
    """goods_ids stored in two or more rows, with their number of copies."""
    return (
        goods.groupBy("goods_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def category_profile(
    goods: DataFrame,
    dict_type: str = settings.DICT_TYPE,
    categories: Sequence[int] = settings.CATEGORIES,
) -> DataFrame:
    """Per category: items, distinct items, items without Han, Han characters used
    and distinct characters.

    Item-level sums come from one aggregation; the distinct-character count comes
    from the exploded characters grouped by (category, character) first, so no
    single task ever holds a category's whole set of characters.
    """
    items = with_clean_name(catalog_items(goods, dict_type).where(in_categories(categories)))
    per_item = items.groupBy("goods_category").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("goods_id").alias("distinct_items"),
        F.sum((F.col("han_len") == 0).cast("long")).alias("no_han_items"),
        F.sum("han_len").cast("long").alias("han_chars"),
    )
    chars = (
        items.where(F.col("han_len") > 0)
        .select("goods_category", F.explode(split_chars("clean_name")).alias("name"))
        .groupBy("goods_category", "name")
        .agg(F.lit(1).alias("one"))
        .groupBy("goods_category")
        .agg(F.count(F.lit(1)).alias("distinct_chars"))
    )
    return per_item.join(chars, "goods_category", "left").select(
        "goods_category",
        F.col("items").cast("long"),
        F.col("distinct_items").cast("long"),
        F.col("no_han_items").cast("long"),
        F.col("han_chars").cast("long"),
        F.coalesce(F.col("distinct_chars"), F.lit(0)).cast("long").alias("distinct_chars"),
    )


def apply_changes(goods: DataFrame, changes: DataFrame) -> DataFrame:
    """``goods`` brought up to date: a changed item has one row with its latest values.

    The latest change of an item has the highest ``change_no``, whatever batch brought it.
    The result keeps that number (null for unchanged rows), so it can be passed as
    ``goods`` again: batches that come late, twice or in any order end in the same rows.
    Changes of unknown items add them; unchanged rows stay, once per occurrence.
    """
    if "change_no" not in goods.columns:
        goods = goods.withColumn("change_no", F.lit(None).cast("long"))
    applied = goods.where(F.col("change_no").isNotNull()).unionByName(changes.select(*goods.columns))
    latest = (
        applied.groupBy("goods_id")
        .agg(F.max_by(F.struct(*goods.columns), "change_no").alias("item"))
        .select("item.*")
    )
    untouched = goods.where(F.col("change_no").isNull()).join(latest.select("goods_id"), "goods_id", "left_anti")
    return untouched.select(*goods.columns).unionByName(latest)
