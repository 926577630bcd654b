"""The corpus operators applied to the whole tables of a folder: ``query(spark, folder)``.

A folder holds ``documents.parquet`` (doc_id, text, ...), ``labels.parquet``
(doc_id, toxic) and ``benchmark.parquet`` (item_id, text).  Tokenizer files come
from ``tokenizers``, by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, shared_folder
from . import (
    decontamination, hard_negatives, licenses, mixing, packing, repeated_bytes, secrets, shingle_join, spot_signatures, token_counts, toxicity, whitening,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents").select("doc_id", "text")


def tokenizer_file(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: words hit and items found."""
    found = decontamination.find_passages(_texts(spark, folder), table(spark, folder, "benchmark"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.col("found.words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document, each distinct content scanned once.

    With the path of a ``ledger`` kept from earlier runs, contents that it knows are not scanned again; it goes by
    content, so it serves any folder.  By default a new ledger is begun in the shared folder, and everything is scanned.
    """
    docs = _texts(spark, folder)
    path = ledger or f"{shared_folder(spark)}/secret-ledger-{uuid.uuid4().hex}"
    found = secrets.by_document(docs, secrets.update_ledger(docs, path))

    def joined(findings):
        return F.concat_ws(",", F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])))

    def count(kind):
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    base = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents cut and packed into sequences of 1024 tokens."""
    return packing.pack(_texts(spark, folder), tokenizer_file("byte_bpe_50k.json", tokenizers))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out third."""
    docs = _texts(spark, folder)
    model = toxicity.fit(docs.where(~toxicity.held_out()), table(spark, folder, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id",
        toxicity.held_out().alias("held_out"),
        "score",
        F.when(F.col("score") >= toxicity.TOXIC_FROM, 1).otherwise(0).alias("predicted"),
    )


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings of 100 that occur earlier."""
    return repeated_bytes.remove_repeats(_texts(spark, folder)).drop("kept")


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, with their likeness."""
    return spot_signatures.fingerprints(_texts(spark, folder))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.scan_licenses(_texts(spark, folder))
    text, base = F.coalesce("text", F.lit("")), F.col("base")
    starts = F.transform(base, lambda b: b["start"])

    def word(at):
        return F.when(F.size(base) > 0, licenses.words_before(text, at))

    def joined(labels):
        return F.concat_ws(",", F.array_sort(F.array_distinct(labels)))

    labels = F.transform(base, lambda b: b["label"])
    certainty = F.coalesce(F.array_max(F.transform("hits", lambda h: h["certainty"])), F.lit(0.0))
    return found.select(
        "doc_id",
        F.col("words").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        word(F.array_min(starts)).alias("first_word"),
        word(F.array_max(starts)).alias("last_word"),
        joined(labels).alias("base_labels"),
        joined(F.concat(labels, F.transform("hits", lambda h: h["label"]))).alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(certainty).alias("score"),
    )


def token_totals(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4096."""
    counted = token_counts.count_tokens(_texts(spark, folder), tokenizer_file("piece_bpe_32k.model", tokenizers))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return shingle_join.near_copies(_texts(spark, folder))


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 8) -> DataFrame:
    """The first whitened coordinates of every embedding, whose entries are first rounded down to 1/1024."""
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100000)
    rows = table(spark, folder, "embeddings").where(whitening.usable("embedding")).select("vec_id", grid.alias("x"))
    model = whitening.fit(rows, "x", components)
    rows = rows.where(F.size("x") == len(model.sums)).withColumn("whitened", whitening.whitened("x", model))
    components = len(model.directions)
    error = whitening.identity_error(rows, "whitened", components)
    count, total = F.lit(model.rows).cast("long"), model.variances.sum()
    sums = F.array(*[F.lit(int(s)).cast("long") for s in model.sums])
    shares = F.array(*[F.lit(float(v / total) if total else None).cast("double") for v in model.variances[:components]])

    def added(total: Column, offset: Column) -> Column:
        # Null where the sum exceeds what a long can hold.
        return F.try_add(total, F.try_multiply(offset, offset))

    offsets = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(count, x), s))
    return rows.select("vec_id", F.aggregate(offsets, F.lit(0).cast("long"), added).alias("deviation"), F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        "whitened",
        shares[F.col("i")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix half as large again as the corpus takes of every document; sources weigh 3, 1 and 2 in turn."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    docs = materialize(table(spark, folder, "documents").select("doc_id", "source", words.alias("size")))
    turn = F.col("number") % 3
    weights = mixing.numbered(docs.select("source").distinct(), F.asc_nulls_last("source")).select(
        "source", F.when(turn == 0, 3).when(turn == 1, 1).otherwise(2).alias("weight"))
    return mixing.mix(docs, weights, share=1.5, most=2.0).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, whose entries are first rounded down to 1/256.

    Every seventh row is taken to bear the next of the ten labels, as rows labelled by mistake would.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256).cast("double"))
    rows = table(spark, folder, "embeddings").select("vec_id", label.alias("label"), grid.alias("vector"))
    scores = [F.col(c).cast("long").alias(c) for c in ("positive_score", "negative_score")]
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % 50 == 0).select("anchor_id", "positive_id", "rank", "negative_id", *scores)
