"""Models learned from item names: category prediction and character vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zilex import settings
from zilex.functions.text import split_chars
from zilex.operators.catalog import in_categories


@dataclass(frozen=True)
class CategoryModel:
    """A multinomial naive Bayes model over characters; its classes are ``categories``."""

    categories: list[int]
    stages: PipelineModel | None


def _with_chars(items: DataFrame) -> DataFrame:
    return items.withColumn("chars", F.filter(split_chars("clean_name"), lambda ch: ch != ""))


def train_category_model(
    items: DataFrame, alpha: float = 1.0, categories: Sequence[int] = settings.CATEGORIES
) -> CategoryModel:
    """Learns from every item in one of ``categories``.

    ``items`` holds ``goods_category`` and ``clean_name``, one row per item. Names
    without characters still count towards how frequent their category is."""
    train = items.where(in_categories(categories))
    present = sorted(r[0] for r in train.select("goods_category").distinct().collect())
    named = _with_chars(train).where(F.size("chars") > 0)
    if not present or named.isEmpty():
        return CategoryModel(present, None)
    label = F.array_position(F.lit(present), F.col("goods_category").cast("int")) - 1
    stages = [
        CountVectorizer(inputCol="chars", outputCol="char_counts", minDF=1),
        NaiveBayes(smoothing=alpha, featuresCol="char_counts", labelCol="label", rawPredictionCol="scores"),
    ]
    return CategoryModel(present, Pipeline(stages=stages).fit(_with_chars(train).withColumn("label", label.cast("double"))))


def predict_category(items: DataFrame, model: CategoryModel) -> DataFrame:
    """Adds ``predicted_category`` and ``log_score`` to every item, row by row.

    All categories are scored. A name without characters gets the most frequent
    category; a model that saw no names predicts null."""
    if model.stages is None:
        return items.withColumns({"predicted_category": F.lit(None).cast("long"), "log_score": F.lit(None).cast("double")})
    scored = model.stages.transform(_with_chars(items))
    return scored.withColumns(
        {
            "predicted_category": F.element_at(F.lit(model.categories), F.col("prediction").cast("int") + 1).cast("long"),
            "log_score": F.array_max(vector_to_array("scores")),
        }
    ).select(*items.columns, "predicted_category", "log_score")


def char_vectors(items: DataFrame, size: int = 32, window: int = 3, seed: int = 42) -> DataFrame:
    """``(name, vector)``: a Word2Vec (skip-gram) vector for every character that has a
    neighbour in some cleaned name. Training is as parallel as the items are split."""
    sentences = items.where(F.length("clean_name") >= 2).select(split_chars("clean_name").alias("chars"))
    model = Word2Vec(
        vectorSize=size,
        windowSize=window,
        minCount=1,
        seed=seed,
        numPartitions=max(sentences.rdd.getNumPartitions(), 1),
        inputCol="chars",
        outputCol="vec",
    ).fit(sentences)
    return model.getVectors().select(F.col("word").alias("name"), vector_to_array("vector").alias("vector"))
