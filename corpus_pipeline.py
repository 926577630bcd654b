"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, folder) and returns what the next one reads; all
but the last keep the columns of ``documents``.  :func:`run` writes each stage's
result as Parquet to the shared folder and reads it back, so that a lost executor
costs no more than the stage it worked on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.llm import decontamination, packing, secrets, shingle_join, toxicity
from shelfwatch.llm.queries import table, tokenizer_file
from shelfwatch.session import shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that a model trained on the folder's labels rejects."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs.where(~toxicity.held_out()), table(spark, folder, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group whose texts share four fifths of their runs of five words."""
    return shingle_join.drop_near_copies(docs, size=5, percent=80)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of the benchmark out of the texts."""
    return decontamination.remove_passages(docs, table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts by a mark."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places every document's tokens in training sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json", None))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn, from the folder's ``documents``."""
    docs, out = table(spark, folder, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
