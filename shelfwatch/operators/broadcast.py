"""Broadcast a derived join side only after measuring it.

Spark sizes a join side from file statistics before running anything.  A
side derived from a large aggregate (the products of this week's alerted
brands, say) is estimated at the size of its input, so the plan shuffles
the large fact table on the join keys; adaptive execution learns the true
size only once both shuffles have been written.  For such sides the rows
are stored once in the shared checkpoint folder and measured; below the
session's broadcast threshold they are marked for broadcast, so the fact
table is joined where it is read and never shuffled.  Above it nothing is
hinted and the join shuffles both sides as usual.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize

_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def parse_bytes(text: str) -> int:
    """A Spark byte setting ('10485760', '10MB', '32m', '-1') as a number of bytes."""
    match = re.fullmatch(r"\s*(-?\d+)\s*([a-zA-Z]*)\s*", text)
    if not match or match.group(2).lower() not in _UNITS:
        raise ValueError(f"not a byte size: {text!r}")
    return int(match.group(1)) * _UNITS[match.group(2).lower()]


def broadcast_threshold(df: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes (-1: never broadcast)."""
    return parse_bytes(df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB"))


def measured_bytes(df: DataFrame) -> int:
    """Size of ``df`` as Spark holds its rows, counted in one aggregate pass.

    Each row takes a null bitmap word, one 8-byte slot per column, and the
    bytes of its strings and binaries rounded up to whole words; only the
    two totals come back to the driver.
    """
    fields = df.schema.fields
    variable = [
        F.coalesce(F.ceil(F.octet_length(F.col(f"`{f.name}`")) / F.lit(8)) * F.lit(8), F.lit(0))
        for f in fields
        if isinstance(f.dataType, (T.StringType, T.BinaryType))
    ]
    per_row = F.lit(8 + 8 * len(fields))
    for size in variable:
        per_row = per_row + size
    total = df.agg(F.coalesce(F.sum(per_row.cast("bigint")), F.lit(0)).alias("bytes")).first()
    return int(total["bytes"])


def checked_broadcast(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """``df`` stored in the shared folder, hinted for broadcast when it measures under ``max_bytes``.

    ``max_bytes`` defaults to the session's broadcast threshold.  The stored
    copy is returned either way, so ``df`` is computed once and survives the
    loss of the executors that computed it.
    """
    stored = materialize(df)
    limit = broadcast_threshold(stored) if max_bytes is None else int(max_bytes)
    if limit >= 0 and measured_bytes(stored) <= limit:
        return F.broadcast(stored)
    return stored


def merged(df: DataFrame, other: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """``df.join(other, on, how)`` by sorting both sides, for narrow sides whose sizes Spark can't tell beforehand.

    Both are shuffled anyway before their sizes are known.  A broadcast after that spares
    only a sort, and takes one more job and a hash table in the driver's memory; where one
    query follows another many times, these add up.
    """
    return df.join(other.hint("merge"), on, how)
