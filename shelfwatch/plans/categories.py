"""Catalog categories of listings, learned from the linked ones.

A complement naive Bayes model counts, in one pass, how often each column value and each
word of a listing stands in each category.  Models are kept in a folder with a
log of how well each did on linked listings that it had not seen, so that
new listings can be given a category without learning again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ratio

DESCRIBED_BY = ["name", "vendor", "product_type", "category", "brand", "unit"]
# Places in the table of counts; its size is this times the number of categories.
CLUES = 1 << 16
LOG = "learned_at timestamp, model string, listings long, predicted_right long, share_right double"


def _clues(column: str) -> Column:
    """The whole value of a column and its single words, ignoring case."""
    value = F.lower(column)
    words = F.array_distinct(F.regexp_extract_all(F.coalesce(value, F.lit("")), F.lit(r"([\p{L}\p{N}]+)")))
    whole = F.coalesce(F.concat(F.lit(f"{column} is "), value), F.lit(f"{column} is missing"))
    return F.concat(F.array(whole), F.transform(words, lambda w: F.concat(F.lit(f"{column} has "), w)))


def described(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Each listing once: its clues, the category of its product if linked, and whether it is held out from learning."""
    actual = products.select("product_id", F.col("category").alias("actual_category"))
    return (
        listings.select("imported_product_id", "product_id", F.concat(*[_clues(c) for c in DESCRIBED_BY]).alias("clues"))
        .dropDuplicates(["imported_product_id"]).join(actual, "product_id", "left")
        .select("imported_product_id", "clues", "actual_category", (F.col("imported_product_id") % 7 == 0).alias("held_out"))
    )


def learn(rows: DataFrame) -> PipelineModel:
    """A model of the rows of :func:`described` that have a category and are not held out."""
    known = rows.where("actual_category is not null and not held_out")
    if known.isEmpty():
        raise ValueError("no linked listing to learn categories from")
    numbered = StringIndexer(inputCol="actual_category", outputCol="label", stringOrderType="alphabetAsc").fit(known)
    counted = HashingTF(inputCol="clues", outputCol="features", numFeatures=CLUES, binary=True)
    model = NaiveBayes(modelType="complement").fit(counted.transform(numbered.transform(known)))
    named = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=numbered.labels)
    return PipelineModel([counted, model, named])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The predicted category of each row of :func:`described`, beside the actual one."""
    return model.transform(rows).select("imported_product_id", "predicted_category", "actual_category", "held_out")


def accuracy(predictions: DataFrame) -> DataFrame:
    """Held-out linked listings per category, and the share of them predicted right; the row without a category has them all."""
    right = F.count_if(F.col("predicted_category") == F.col("actual_category"))
    counts = predictions.where("held_out and actual_category is not null").rollup("actual_category").agg(
        F.count(F.lit(1)).alias("listings"), right.alias("predicted_right"))
    return counts.withColumn("share_right", ratio("predicted_right", "listings"))


def learned_models(spark: SparkSession, folder: str) -> DataFrame:
    """The log of models kept in ``folder``: when each was learned and how it did on held-out listings."""
    try:
        return spark.read.schema(LOG).parquet(f"{folder}/log")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], LOG)
        raise


def keep(model: PipelineModel, predictions: DataFrame, folder: str) -> None:
    """Store a model.  It counts from the moment its line stands in the log, so a stopped run leaves the last one in use."""
    name = uuid.uuid4().hex
    model.save(f"{folder}/models/{name}")
    line = accuracy(predictions).where("actual_category is null").select(
        F.current_timestamp().alias("learned_at"), F.lit(name).alias("model"), "listings", "predicted_right", "share_right")
    line.coalesce(1).write.mode("append").parquet(f"{folder}/log")


def newest_model(spark: SparkSession, folder: str) -> PipelineModel | None:
    """The model learned last, or None before the first."""
    last = learned_models(spark, folder).orderBy(F.desc("learned_at"), "model").first()
    return PipelineModel.load(f"{folder}/models/{last.model}") if last else None
