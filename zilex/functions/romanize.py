"""Romanization (toneless pinyin) of strings, as Spark jobs over a readings table.

Rules, for a string s, a style and a separator:

* null s, or s of only code points up to U+0020, gives ``''``;
* each code point up to U+0080, above U+FFFF, or without a usable reading (no
  row, a null list or an empty list) is copied unchanged, with no separator;
* any other code point becomes its first reading in the style (lower, upper,
  or capitalized), followed by the separator unless it is the last code point
  of s;
* leading and trailing code points up to U+0020 are then removed.

The table job (:func:`romanize`) converts each string within its row. The readings
table holds one row per code point, so it can never exceed the 1,114,112 code points
of Unicode; that bound is what makes broadcasting it safe. :func:`register_pinyin`
makes the same rules callable from SQL as a vectorized (Arrow) function.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zilex.functions.text import split_chars

STYLES = ("lower", "upper", "capitalized")

# Code points up to this value are copied through unchanged.
ASCII_LIMIT = 0x80
# Code points above this value (outside the Basic Multilingual Plane) are copied through.
BMP_LIMIT = 0xFFFF
# Leading and trailing code points up to U+0020 are trimmed from the result.
EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def styled(reading: Column, style: str) -> Column:
    if style == "lower":
        return F.lower(reading)
    if style == "upper":
        return F.upper(reading)
    if style == "capitalized":
        return F.concat(F.upper(reading.substr(1, 1)), reading.substr(F.lit(2), F.length(reading)))
    raise ValueError(f"unknown style {style!r}; use one of {STYLES}")


def char_readings(readings: DataFrame, style: str = "lower") -> DataFrame:
    """``(ch, reading)``: the styled first reading of every character that has one."""
    first = F.try_element_at(F.col("readings"), F.lit(1))
    return readings.where(
        (F.length("ch") == 1) & (F.size("readings") > 0) & first.isNotNull()
    ).select(F.col("ch"), styled(first, style).alias("reading"))


def convertible(ch: Column) -> Column:
    code = F.ascii(ch)
    return (code > ASCII_LIMIT) & (code <= BMP_LIMIT)


def romanize(
    df: DataFrame,
    column: str,
    readings: DataFrame,
    key: str,
    style: str = "lower",
    sep: str = "",
    out: str = "pin_yin",
) -> DataFrame:
    """``(key, out)``: the romanization of ``column`` for every row of ``df``.

    Each string is converted where its row is, in Arrow batches; no row moves.
    """
    styled_readings = char_readings(readings, style).where(convertible(F.col("ch")))
    last = {ord(r["ch"]): r["reading"] for r in styled_readings.toLocalIterator()}
    within = {code: reading + sep for code, reading in last.items()}
    shared = df.sparkSession.sparkContext.broadcast((within, last))
    edges = "".join(map(chr, range(0x21)))

    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        within, last = shared.value
        for batch in batches:
            texts = (s or "" for s in batch.to_pylist())
            yield pa.array([(s[:-1].translate(within) + s[-1:].translate(last)).strip(edges) for s in texts], pa.string())

    return df.select(F.col(key), F.arrow_udf(convert, "string")(column).alias(out))


def word_pinyin_pieces(chars: DataFrame, readings: DataFrame, column: str = "name", out: str = "pin_yin") -> DataFrame:
    """Add the lower-case romanization of single characters in ``column``.

    For a table of Han characters (each a single code point in the kept range),
    the romanization of a word made of them is the concatenation of these pieces;
    a character with no usable reading stays itself.
    """
    table = char_readings(readings, "lower").select(F.col("ch").alias("_ch"), F.col("reading").alias("_reading"))
    joined = chars.join(F.broadcast(table), chars[column] == table["_ch"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_reading"), F.col(column))).drop("_ch", "_reading")


def romanize_text(s: str | None, table: dict, style: str = "lower", sep: str = "") -> str:
    """Romanize one string in Python; ``table`` maps a character to its first reading."""
    if s is None:
        return ""
    out = []
    last = len(s) - 1
    for i, ch in enumerate(s):
        code = ord(ch)
        reading = table.get(ch) if ASCII_LIMIT < code <= BMP_LIMIT else None
        if reading is None:
            out.append(ch)
            continue
        if style == "lower":
            reading = reading.lower()
        elif style == "upper":
            reading = reading.upper()
        else:
            reading = reading[:1].upper() + reading[1:]
        out.append(reading + ("" if i == last else sep))
    return "".join(out).strip("".join(chr(c) for c in range(0x21)))


def register_pinyin(
    spark: SparkSession,
    readings: DataFrame,
    name: str = "pinYin",
    style: str = "lower",
    sep: str = "",
):
    """Register ``name(string) -> string`` in SQL with the romanization rules.

    The readings table (one row per code point, so bounded by Unicode) is sent
    once to each executor as a broadcast variable; strings are converted in
    Arrow batches by a vectorized function.
    """
    first = F.try_element_at(F.col("readings"), F.lit(1))
    pairs = readings.where((F.length("ch") == 1) & (F.size("readings") > 0) & first.isNotNull()).select(
        "ch", first.alias("reading")
    )
    table = {r["ch"]: r["reading"] for r in pairs.toLocalIterator()}
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf(T.StringType())
    def pinyin(values: pd.Series) -> pd.Series:
        lookup = shared.value
        return values.map(lambda s: romanize_text(s if isinstance(s, str) else None, lookup, style, sep))

    spark.udf.register(name, pinyin)
    return pinyin
