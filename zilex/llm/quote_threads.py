"""Conversations from messages that quote each other.

Lines that start with ``>`` marks are quotes, one mark for every level. Each quoted
line is looked up by the hash of its normalised text among the lines that messages
wrote themselves; the message it was first written in is its origin. A message
replies to the origin of its least nested quotes. Following the replies up to their
first message gives the conversation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARKS = r"^(?:[\x20\t]*>)*"


def quote_lines(text: Column) -> Column:
    """The lines of a text as array of (level, content), without their quote marks."""
    lines = F.split(F.coalesce(text, F.lit("")), "\r?\n")
    return F.transform(
        lines,
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", "")).alias("level"),
            F.regexp_replace(line, _MARKS + r"\x20?", "").alias("quoted"),
            line.alias("line"),
        ),
    )


def _line_hash(content: Column) -> Column:
    return F.sha2(F.lower(F.trim(F.regexp_replace(content, r"\s+", " "))), 256)


def find_replies(
    messages: DataFrame, id_col: str, sent_col: str, text_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """One row per message that quotes an earlier one: id, reply_to.

    Quotes are only looked up among messages with equal ``within`` columns (say, of one
    mailing list). Of origins quoted at the same level, the one with the most quoted
    lines is answered, then the earliest."""
    scope = [F.col(c).alias(f"scope_{i}") for i, c in enumerate(within)]
    keys = [f"scope_{i}" for i in range(len(within))] + ["line_hash"]
    lines = (
        messages.select(
            *scope,
            F.col(id_col).alias("id"),
            F.struct(F.col(sent_col).alias("sent"), F.col(id_col).alias("id")).alias("place"),
            F.inline(quote_lines(F.col(text_col))),
        )
        .where(F.col("id").isNotNull() & (F.trim(F.regexp_replace("quoted", r"\s+", " ")) != ""))
        .withColumn("line_hash", _line_hash(F.col("quoted")))
    )
    origins = lines.where("level = 0").groupBy(*keys).agg(F.min("place").alias("origin"))
    return (
        lines.where("level > 0")
        .select(*keys, "id", "place", "level")
        .join(origins, keys)
        .where(F.col("origin") < F.col("place"))
        .groupBy("id", "origin")
        .agg(F.min("level").alias("level"), F.count("*").alias("n_lines"))
        .groupBy("id")
        .agg(F.min_by("origin.id", F.struct("level", -F.col("n_lines"), "origin")).alias("reply_to"))
    )


def _first_messages(replies: DataFrame) -> DataFrame:
    """Follows (id, reply_to) up to the first message: id, conversation, depth.

    Every step doubles the distance covered, so a chain of n replies takes log2(n)
    steps; a message that has reached its first one takes no further part. Each step is
    checkpointed, which also survives lost executors."""
    start = [F.col("reply_to").alias("conversation"), F.lit(1).alias("depth"), F.lit(True).alias("moved")]
    paths = replies.select("id", *start).checkpoint()
    while True:
        above = paths.select(
            F.col("id").alias("conversation"), F.col("conversation").alias("higher"), F.col("depth").alias("more")
        )
        longer = (
            paths.where("moved")
            .join(above, "conversation", "left")
            .select(
                "id",
                F.coalesce("higher", "conversation").alias("conversation"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.col("higher").isNotNull().alias("moved"),
            )
        )
        paths = longer.unionByName(paths.where("NOT moved")).checkpoint()
        if paths.where("moved").isEmpty():
            return paths.drop("moved")


def build_conversations(
    messages: DataFrame,
    id_col: str = "message_id",
    sent_col: str = "sent",
    text_col: str = "text",
    within: Sequence[str] = (),
) -> DataFrame:
    """All messages in conversation order, with conversation, depth, reply_to and own_text.

    conversation is the id of the first message, depth the number of replies above a
    message, own_text its text without quotes. Rows are sorted by conversation and
    ``sent_col``; a reply always comes after what it answers. A message that quotes
    nothing known starts a conversation. Null texts count as empty. A null id gets a
    null conversation. Rows that share an id are all returned, linked as one message.
    """
    one_each = messages.groupBy(id_col).agg(
        *(F.min_by(c, F.struct(sent_col, text_col)).alias(c) for c in dict.fromkeys([sent_col, text_col, *within]) if c != id_col)
    )
    replies = find_replies(one_each, id_col, sent_col, text_col, within).checkpoint()
    linked = replies.join(_first_messages(replies), "id").withColumnRenamed("id", "_linked_id")
    own = F.filter(quote_lines(F.col(text_col)), lambda line: line["level"] == 0)
    return (
        messages.drop("conversation", "depth", "reply_to", "own_text")
        .join(linked, F.col(id_col) == F.col("_linked_id"), "left")
        .withColumns(
            {
                "conversation": F.coalesce("conversation", F.col(id_col)),
                "depth": F.coalesce("depth", F.lit(0)),
                "own_text": F.regexp_replace(F.array_join(F.transform(own, lambda x: x["line"]), "\n"), r"^\s+|\s+$", ""),
            }
        )
        .drop("_linked_id")
        .orderBy("conversation", sent_col, id_col)
    )
