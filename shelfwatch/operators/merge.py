"""Stored tables maintained by merging batches instead of rescanning history.

A table is kept in parts: buckets of its key, or days.  A merge reads the parts that the
batch touches, brings stored and new rows together, and writes these parts to a folder of
its own; all other files stay as they are.  One small file added to the table's log then
tells readers where each part lies now.  Until that file is there readers see the table as
it was, so a merge that stops half-way leaves nothing behind but an unused folder, and
can be run again.

Rows are brought together in ways that don't depend on order and that a second merge of
the same batch doesn't change (earliest, latest, distinct), so batches may arrive late or
twice.  One merge may run at a time.  Replaced parts stay on disk for readers that still
use them; :func:`unused_folders` lists what whoever owns the table may remove.
"""

from __future__ import annotations

import uuid
from typing import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize

# Parts of a table kept by key.  The number must not change while a table lives.
BUCKETS = 64
LOG = "version long, kind string, part string, folder string"

Combine = Callable[[DataFrame], DataFrame]


def bucket(*keys: str) -> Column:
    """The part that a key belongs to in a table kept by key."""
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("string")


def _log(spark: SparkSession, store_path: str) -> list:
    """Where each part of the newest version lies; empty before the first batch."""
    try:
        log = spark.read.schema(LOG).parquet(f"{store_path}/log")
        newest = log.agg(F.max("version")).first()[0]
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return log.where(F.col("version") == F.lit(newest)).collect()


def _folder(store_path: str, folder: str, kind: str, part: str) -> str:
    return f"{store_path}/parts/{folder}/{kind}/_part={part}"


def _read(spark: SparkSession, store_path: str, places: Sequence, schema: "str | T.StructType") -> DataFrame:
    folders = [_folder(store_path, p.folder, p.kind, p.part) for p in places]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _write(rows: DataFrame, part: Column, folder: str) -> None:
    # Rebalancing gives small parts to one task and splits large ones over several.
    rows.withColumn("_part", part).hint("rebalance", "_part").write.partitionBy("_part").parquet(folder)


def merge_batch(batch: DataFrame, store_path: str, part: Column, combined: Combine, summary: Combine | None = None) -> None:
    """Merge ``batch`` into the table; an empty batch changes nothing.

    ``part`` names the part that a row belongs to, computed from columns that all rows of a key share.
    ``combined`` brings the rows of each key together.  ``summary`` derives rows from the merged ones, part by
    part, which are stored and published with them; readers ask for these as kind 'summary'.
    """
    spark = batch.sparkSession
    batch = materialize(batch)
    touched = {row[0] for row in batch.select(part).distinct().collect()}
    if not touched:
        return
    places = _log(spark, store_path)
    folder, stored = uuid.uuid4().hex, [p for p in places if p.kind == "rows" and p.part in touched]
    rows = combined(_read(spark, store_path, stored, batch.schema).unionByName(batch))
    _write(rows, part, f"{store_path}/parts/{folder}/rows")
    kinds = ["rows"]
    if summary:
        merged = spark.read.schema(rows.schema).parquet(*[_folder(store_path, folder, "rows", p) for p in sorted(touched)])
        _write(summary(merged), part, f"{store_path}/parts/{folder}/summary")
        kinds.append("summary")
    version = max((p.version for p in places), default=0) + 1
    log = [(version, p.kind, p.part, p.folder) for p in places if p.part not in touched]
    log += [(version, kind, p, folder) for kind in kinds for p in sorted(touched)]
    # A single file appears at once or not at all.
    spark.createDataFrame(log, LOG).coalesce(1).write.mode("append").parquet(f"{store_path}/log")


def read_stored(
    spark: SparkSession, store_path: str, schema: "str | T.StructType", kind: str = "rows", wanted: Callable[[str], bool] | None = None
) -> DataFrame:
    """The table as of its last finished merge, without rows before the first; only ``wanted`` parts, if given."""
    places = [p for p in _log(spark, store_path) if p.kind == kind and (wanted is None or wanted(p.part))]
    return _read(spark, store_path, places, schema)


def unused_folders(spark: SparkSession, store_path: str) -> list[str]:
    """Folders of earlier merges, no part of which belongs to the table any more."""
    places = _log(spark, store_path)
    if not places:
        return []
    written = spark.read.schema(LOG).parquet(f"{store_path}/log").select("folder").distinct().collect()
    return sorted(f"{store_path}/parts/{row.folder}" for row in written if row.folder not in {p.folder for p in places})


def by_key(keys: Sequence[str], combine: Callable[[], Sequence[Column]]) -> Combine:
    return lambda rows: rows.groupBy(*keys).agg(*combine())


def earliest(column: str) -> Callable[[], Sequence[Column]]:
    return lambda: [F.min(column).alias(column)]


def span(first: str, last: str) -> Callable[[], Sequence[Column]]:
    return lambda: [F.min(first).alias(first), F.max(last).alias(last)]


def latest_by(order: Sequence[str], value_columns: Sequence[str]) -> Callable[[], Sequence[Column]]:
    """Keep the values of the row with the greatest ``order`` tuple."""

    def combine() -> Sequence[Column]:
        best = F.max_by(F.struct(*value_columns), F.struct(*order))
        return [best.alias("_best")]

    return combine


def unpack(df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]) -> DataFrame:
    return df.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in value_columns])
