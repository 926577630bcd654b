"""Report export as CSV, and manifests of what was exported.

A report is written as CSV with a header row into the folder of its run
date, so rerunning a date replaces only that date's files.  The dialect matches the files
reviewers already open: comma separated, fields with commas, quotes or
line breaks enclosed in double quotes with inner quotes doubled, NULL
as an empty field, booleans as ``True``/``False`` and timestamps as
``yyyy-MM-dd HH:mm:ss`` with fractional seconds kept when present.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def _as_text(column: str, dtype: T.DataType) -> Column:
    c = F.col(column)
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False")).alias(column)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        fraction = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        has_fraction = F.date_format(c, "SSSSSS") != F.lit("000000")
        return F.when(has_fraction, fraction).otherwise(whole).alias(column)
    return c.alias(column)


def csv_ready(df: DataFrame) -> DataFrame:
    """Render booleans and timestamps as text in the export dialect."""
    return df.select(*[_as_text(f.name, f.dataType) for f in df.schema.fields])


def report_path(folder: str, run_date: dt.date) -> str:
    """The export folder of one run date: ``<folder>/run_date=<D>``."""
    return f"{folder.rstrip('/')}/run_date={run_date.isoformat()}"


def write_report_csv(
    df: DataFrame,
    folder: str,
    run_date: dt.date,
    order_by: Sequence[Column] = (),
    single_file: bool = False,
) -> None:
    """Write ``df`` as CSV with a header into ``folder/run_date=<D>/``, in the order of ``order_by``.

    The run date's folder belongs to that run's export: writing it again
    replaces its files, and other dates are untouched.  An empty report
    still gets its header.  A small report is one file; a large one is
    sorted and written by many tasks, whose files follow each other in name
    order, each with the header.  ``single_file`` has one task write it all.
    """
    if single_file:
        rows = df.repartition(1).sortWithinPartitions(*order_by) if order_by else df.repartition(1)
    else:
        rows = df.orderBy(*order_by) if order_by else df.hint("rebalance")
    csv_ready(rows).write.mode("overwrite").options(**CSV_OPTIONS).csv(report_path(folder, run_date))


def read_report_csv(spark: SparkSession, folder: str, run_date: dt.date, schema: T.StructType) -> DataFrame:
    """Read an exported report back with the report's column types."""
    path = report_path(folder, run_date)
    text_schema = T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.BooleanType) else f.dataType, True)
            for f in schema.fields
        ]
    )
    raw = spark.read.options(**READ_OPTIONS).schema(text_schema).csv(path)
    columns = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))
        columns.append(c.alias(f.name))
    return raw.select(*columns)


def exported_row_count(spark: SparkSession, folder: str, run_date: dt.date) -> int:
    """Rows in an exported report file, counted from the file itself."""
    path = report_path(folder, run_date)
    return spark.read.options(**READ_OPTIONS).csv(path).count()


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("has_rows", T.BooleanType(), False),
    ]
)


def manifest(spark: SparkSession, counts: Iterable[tuple[str, int]]) -> DataFrame:
    """A manifest frame from (report, row count) pairs already counted by Spark jobs."""
    rows = [(name, int(n), int(n) > 0) for name, n in counts]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def count_manifest(reports: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """A lazy manifest: one row per report with its row count and whether it has rows."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("report"), "row_count", (F.col("row_count") > 0).alias("has_rows")
        )
        for name, df in reports
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_partitioned(df: DataFrame, path: str, partition: str, fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition``, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .format(fmt)
        .save(path)
    )


def write_partitions(df: DataFrame, path: str, column: str, values: Sequence) -> None:
    """Replace the partitions ``column=<value>`` of ``path`` for every given value.

    Unlike a dynamic overwrite, a value with no rows still replaces its
    partition (with an empty file), so rerunning a date whose result became
    empty leaves no stale rows.  ``df`` is checkpointed once so that each
    partition is written from the same rows without recomputing them.
    """
    from ..session import materialize

    stored = materialize(df) if len(values) > 1 else df
    for value in values:
        part = stored.where(F.col(column) == F.lit(value)).drop(column)
        part.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={_partition_text(value)}")


def _partition_text(value) -> str:
    return value.isoformat() if isinstance(value, dt.date) else str(value)
