"""Reading the source tables with their declared schemas.

A *source* is either a folder holding one Parquet dataset per table
(``<folder>/<name>.parquet``) or ``catalog:<database>`` for tables
registered in the session catalog.  Tables are presented with exactly
their declared columns and types.  A missing column fails at once,
naming the table; a value that cannot take its declared type fails the
job when it is read, again naming the table and column.  Columns that
already have the declared type are passed through untouched, so the
Parquet scan keeps column pruning and filter pushdown.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.periods import Period
from .schemas import FACT_TIME_COLUMNS, SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A source table lacks a declared column."""


@dataclass(frozen=True)
class Source:
    """Where the tables live: a folder of Parquet datasets or a catalog database."""

    folder: str | None = None
    database: str | None = None
    pattern: str = "{name}.parquet"

    @classmethod
    def parse(cls, location: "str | Source") -> "Source":
        if isinstance(location, Source):
            return location
        text = str(location)
        if text.startswith("catalog:"):
            return cls(database=text[len("catalog:"):])
        return cls(folder=text.rstrip("/"))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        if self.database is not None:
            qualified = f"{self.database}.{name}" if self.database else name
            return spark.read.table(qualified)
        return spark.read.parquet(f"{self.folder}/{self.pattern.format(name=name)}")


def _checked_cast(column: Column, target: T.DataType, where: str) -> Column:
    converted = column.try_cast(target)
    return F.when(
        column.isNotNull() & converted.isNull(),
        F.raise_error(F.lit(f"{where}: value does not fit {target.simpleString()}")),
    ).otherwise(converted)


def conform(df: DataFrame, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Select the declared columns of table ``name`` with their declared types."""
    schema = schema or SCHEMAS[name]
    if [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]:
        return df
    present = {f.name.lower(): f for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise SchemaMismatch(f"table {name}: missing declared column(s) {', '.join(missing)}")
    columns = []
    for field in schema.fields:
        found = present[field.name.lower()]
        column = F.col(f"`{found.name}`")
        if found.dataType != field.dataType:
            column = _checked_cast(column, field.dataType, f"table {name}, column {field.name}")
        columns.append(column.alias(field.name))
    return df.select(*columns)


def read_table(spark: SparkSession, source: "str | Source", name: str) -> DataFrame:
    """Read one declared table from ``source`` and conform it to its schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name}")
    return conform(Source.parse(source).read(spark, name), name)


class Tables:
    """Lazily loaded, schema-conformed source tables: ``Tables(spark, src).listings``.

    With ``known_through`` set to a date, the fact tables (receipt lines,
    daily product sales, link events) show only rows up to the end of that
    day, which replays what a run on that date saw.  Current-state tables
    such as listings cannot be rewound this way; replay them from the
    dated listing snapshots.
    """

    def __init__(self, spark: SparkSession, source: "str | Source", known_through: dt.date | None = None):
        self.spark = spark
        self.source = Source.parse(source)
        self.known_through = known_through
        self._loaded: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._loaded:
            df = read_table(self.spark, self.source, name)
            column = FACT_TIME_COLUMNS.get(name)
            if self.known_through is not None and column is not None:
                end = self.known_through + dt.timedelta(days=1)
                kind = "date" if isinstance(SCHEMAS[name][column].dataType, T.DateType) else "timestamp"
                df = df.where(Period(None, end).contains(column, kind))
            self._loaded[name] = df
        return self._loaded[name]


def declared_table_counts(
    spark: SparkSession, source: "str | Source", tables: tuple[str, ...] = TABLE_NAMES
) -> DataFrame:
    """One row per table: its name, row count and declared column count.

    Every converted column is evaluated, so a value that does not fit its
    declared type fails the job with the table named.
    """
    parts = []
    for name in tables:
        try:
            df = read_table(spark, source, name)
        except SchemaMismatch:
            raise
        except Exception as exc:
            raise SchemaMismatch(f"table {name}: {exc}") from exc
        raw = Source.parse(source).read(spark, name)
        raw_types = {f.name.lower(): f.dataType for f in raw.schema.fields}
        converted = [
            f.name for f in SCHEMAS[name].fields if raw_types[f.name.lower()] != f.dataType
        ]
        # The returned count depends on every converted column, so none of the casts can be optimised away.
        rows = F.greatest(F.count(F.lit(1)), *[F.count(c) for c in converted]) if converted else F.count(F.lit(1))
        parts.append(
            df.agg(rows.alias("row_count")).select(
                F.lit(name).alias("table"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.lit(len(SCHEMAS[name].fields)).cast("int").alias("column_count"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
