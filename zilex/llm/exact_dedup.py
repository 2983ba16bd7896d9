"""Exact de-duplication that survives a text copied into a large share of all rows.

Texts are compared by their SHA-256 digest. A frequent-items sketch (Misra-Gries
counters, kept per task and merged) names the digests that may be frequent; an exact
count confirms them. That short list is broadcast, so every copy but the one that
stays is settled where it is read. Only the remaining rows, whose groups are small,
are shuffled by digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zilex.session import checkpoint_root

# Counters a sketch keeps. Any digest that fills more than about this fraction's
# inverse of the rows is found, so an unlisted group stays that small.
TRACKED = 8192
# Frequent digests broadcast at most; each is one row of about 100 bytes.
FREQUENT = 2048
# Smaller groups gain nothing from the broadcast.
LEAST_COPIES = 64


def frequent_digests(digests: DataFrame, least_copies: int = LEAST_COPIES) -> DataFrame:
    """The confirmed frequent digests of ``digests`` (id, text_sha256), at most
    ``FREQUENT`` rows: text_sha256, frequent_keep_id (largest id), frequent_size."""
    sketch = digests.agg(F.expr(f"approx_top_k(xxhash64(text_sha256), {FREQUENT}, {TRACKED})").alias("top"))
    likely = (
        sketch.select(F.explode("top").alias("top"))
        .where(F.col("top.count") >= least_copies)
        .select(F.col("top.item").alias("short_digest"))
    )
    return (
        digests.withColumn("short_digest", F.xxhash64("text_sha256"))
        .join(F.broadcast(likely), "short_digest")
        .groupBy("text_sha256")
        .agg(F.max("id").alias("frequent_keep_id"), F.count("*").alias("frequent_size"))
        .where(F.col("frequent_size") >= least_copies)
    )


def mark_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_copies: int = LEAST_COPIES
) -> DataFrame:
    """Adds text_sha256, keep_id, group_size and kept to every row of ``docs``.

    Rows with identical texts form a group; the row with the largest id is kept, and
    keep_id names it throughout the group. A null text counts as an empty one. A null
    id ranks lowest, so such a row stays only when its whole group lacks ids. Of rows
    that also share the largest id, exactly one is kept. No rows give no rows.
    """
    hashed = docs.withColumn("text_sha256", F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    checkpoint_root(docs.sparkSession)
    digests = hashed.select(F.col(id_col).alias("id"), "text_sha256")
    frequent = frequent_digests(digests, least_copies).checkpoint()  # a short list, used twice below
    marked = hashed.join(F.broadcast(frequent), "text_sha256", "left")

    settled = F.col("frequent_keep_id").isNotNull() & ~F.col(id_col).eqNullSafe(F.col("frequent_keep_id"))
    losers = marked.where(settled).withColumns(
        {"keep_id": F.col("frequent_keep_id"), "group_size": F.col("frequent_size"), "kept": F.lit(False)}
    )
    group = Window.partitionBy("text_sha256").orderBy(F.col(id_col).desc_nulls_last())
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    others = marked.where(~settled).withColumns(
        {
            "keep_id": F.first(id_col).over(whole),
            "group_size": F.coalesce(F.col("frequent_size"), F.count(F.lit(1)).over(whole)),
            "kept": F.row_number().over(group) == 1,
        }
    )
    names = [c for c in docs.columns if c not in ("text_sha256", "keep_id", "group_size", "kept")]
    names += ["keep_id", "group_size", "kept", "text_sha256"]
    return others.select(*names).unionByName(losers.select(*names))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The kept rows of ``mark_duplicates`` with the columns of ``docs``."""
    return mark_duplicates(docs, id_col, text_col).where("kept").select(*docs.columns)
