"""Import a source table from a SQL warehouse over JDBC, in parallel.

The read is split into ``num_partitions`` range scans on a numeric key
column (by default the table's first of an integer type); each executor task
opens its own connection and fetches one range, so no single task or the
driver carries the table.  Only the bounds query returns to the driver:
one row with the key's minimum and maximum.  The result is conformed to
the table's declared schema like any other source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from .schemas import SCHEMAS
from .tables import Source, conform


def jdbc_reader(spark: SparkSession, options: dict):
    reader = spark.read.format("jdbc")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader


def key_bounds(spark: SparkSession, options: dict, table: str, column: str) -> tuple[int, int]:
    """Minimum and maximum of ``column``, computed by the database."""
    probe = dict(options)
    probe.pop("dbtable", None)
    probe["query"] = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    row = jdbc_reader(spark, probe).load().first()
    lo, hi = row["lo"], row["hi"]
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def first_integer_column(table: str) -> str:
    """The column to split a table's read by: its first of an integer type."""
    return next(f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, IntegralType))


def import_table(
    spark: SparkSession,
    table: str,
    jdbc: dict | None = None,
    fallback_source: "str | Source | None" = None,
    num_partitions: int = 64,
    partition_column: str | None = None,
    remote_name: str | None = None,
) -> DataFrame:
    """Read declared table ``table`` from the warehouse described by ``jdbc`` options.

    ``jdbc`` holds at least ``url`` (plus ``user``, ``password``, ``driver``
    as the database needs).  Without it the table is read from
    ``fallback_source`` instead, which lets the same job run against a
    Parquet copy.
    """
    if not jdbc:
        if fallback_source is None:
            raise ValueError("remote import needs jdbc options or a fallback source")
        return conform(Source.parse(fallback_source).read(spark, table), table)
    name = remote_name or table
    column = partition_column or first_integer_column(table)
    lo, hi = key_bounds(spark, jdbc, name, column)
    options = dict(jdbc)
    options.update(
        {
            "dbtable": name,
            "partitionColumn": column,
            "lowerBound": str(lo),
            "upperBound": str(hi + 1),
            "numPartitions": str(num_partitions),
            "fetchsize": options.get("fetchsize", "10000"),
        }
    )
    return conform(jdbc_reader(spark, options).load(), table)
