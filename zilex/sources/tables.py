"""Declared schemas and readers for the catalogue's tables and the job outputs.

Inputs are read with a declared schema so that an empty folder still has its
columns and no job pays for an inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GOODS = T.StructType(
    [
        T.StructField("goods_id", T.LongType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("goods_category", T.LongType()),
        T.StructField("dict_type", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Changed goods rows; a higher change_no is a later change.
GOODS_CHANGES = T.StructType(
    [T.StructField("change_no", T.LongType()), T.StructField("batch_no", T.LongType()), *GOODS.fields]
)

DICT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

READINGS = T.StructType(
    [
        T.StructField("ch", T.StringType()),
        T.StructField("readings", T.ArrayType(T.StringType())),
    ]
)

LEXICON_INDEX = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("counts", T.LongType()),
        T.StructField("goods_category", T.LongType()),
        T.StructField("name_len", T.LongType()),
        T.StructField("pin_yin", T.StringType()),
        T.StructField("indexed_at", T.TimestampType()),
    ]
)

# The catalogue snapshot every frequency job reads.
SNAPSHOT = T.StructType(
    [
        T.StructField("item_name", T.StringType()),
        T.StructField("goods_category", T.LongType()),
    ]
)

# A counted token (character or word) and its score.
NAME_COUNTS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("counts", T.LongType()),
    ]
)

# Frequency tables of every scope in one partitioned folder: category 0 and
# position 0 stand for "any".
FREQUENCY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("counts", T.LongType()),
        T.StructField("goods_category", T.LongType()),
        T.StructField("position", T.LongType()),
    ]
)

# Word tables, partitioned by category (0 = global) and length.
WORDS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("counts", T.LongType()),
        T.StructField("goods_category", T.LongType()),
        T.StructField("name_len", T.LongType()),
    ]
)

# A search document, with the field names the index uses.
DOCUMENT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("counts", T.LongType()),
        T.StructField("goodsCategory", T.LongType()),
        T.StructField("nameLen", T.LongType()),
        T.StructField("pinYin", T.StringType()),
    ]
)

def extended(schema: T.StructType, **columns: str) -> T.StructType:
    """A copy of ``schema`` with extra long/string columns appended (by type name)."""
    kinds = {"long": T.LongType(), "string": T.StringType()}
    return T.StructType(list(schema.fields) + [T.StructField(n, kinds[t]) for n, t in columns.items()])


TABLE_SCHEMAS = {
    "goods": GOODS,
    "goods_changes": GOODS_CHANGES,
    "dict_lines": DICT_LINES,
    "readings": READINGS,
    "lexicon_index": LEXICON_INDEX,
}


def table_path(root: str, name: str) -> str:
    """Path of a named table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the catalogue's Parquet tables with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_goods(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "goods")


def read_dict_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dict_lines")


def read_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")


def read_lexicon_index(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lexicon_index")
