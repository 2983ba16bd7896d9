"""The word index sink: documents keyed by id.

Three ways to deliver documents:

* a folder index: each publish step writes one batch of documents
  (``<root>/<index>/batch=<name>``, Parquet); a batch is replaced when its step
  reruns, so replaying a step leaves the same keyed state, and documents are
  never deleted. :func:`index_state` replays the batches in name order and keeps
  the last document per id;
* bulk request files: NDJSON pairs, an action line then the document line, the
  body a search index's bulk endpoint takes (:func:`write_bulk_files`);
* a live index: see :mod:`zilex.sources.live_index`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zilex import settings
from zilex.sources import files
from zilex.sources.tables import DOCUMENT

DOC_FIELDS = ("name", "counts", "goodsCategory", "nameLen", "pinYin")


def bulk_pairs(
    docs: DataFrame, index: str = settings.INDEX_NAME, id_field: str = settings.ID_FIELD, keep: tuple[str, ...] = ()
) -> DataFrame:
    """``(doc_id, action, document)``: the bulk request lines for each document, and the
    columns in ``keep``."""
    action = F.to_json(
        F.struct(F.struct(F.lit(index).alias("_index"), F.col(id_field).alias("_id")).alias("index"))
    )
    document = F.to_json(F.struct(*[F.col(c) for c in DOC_FIELDS]), {"ignoreNullFields": "false"})
    return docs.select(F.col(id_field).alias("doc_id"), action.alias("action"), document.alias("document"), *keep)


def write_bulk_files(pairs: DataFrame, path: str, compression: str | None = None) -> None:
    """Replace ``path`` with NDJSON files: each action line directly before its document line.

    ``compression`` (for example ``"gzip"``) compresses each file, which keeps a
    full export of a large lexicon small on disk.
    """
    writer = pairs.select(F.concat_ws("\n", "action", "document").alias("value")).write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def batch_path(root: str, batch: str, index: str = settings.INDEX_NAME) -> str:
    return f"{root.rstrip('/')}/{index}/batch={batch}"


def write_batch(docs: DataFrame, root: str, batch: str, index: str = settings.INDEX_NAME) -> None:
    """Index ``docs`` as one batch of the folder index (Parquet documents keyed by
    ``name``). The caller resolves ids first, so that no id occurs twice within a
    batch and task order cannot decide the outcome. Rewriting a batch replaces it."""
    files.write_parquet(docs.select(*DOC_FIELDS), batch_path(root, batch, index))


def read_batch(spark: SparkSession, root: str, batch: str, index: str = settings.INDEX_NAME) -> DataFrame:
    return spark.read.schema(DOCUMENT).parquet(batch_path(root, batch, index))


def index_state(spark: SparkSession, root: str, index: str = settings.INDEX_NAME) -> DataFrame:
    """The documents the index holds after replaying every batch in name order."""
    schema = T.StructType([*DOCUMENT.fields, T.StructField("batch", T.StringType())])
    docs = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{index}")
    doc = F.struct(*[F.col(c) for c in DOC_FIELDS])
    latest = docs.groupBy("name").agg(F.max_by(doc, F.col("batch")).alias("d"))
    return latest.select(*[F.col(f"d.{c}").alias(c) for c in DOC_FIELDS])
