"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize_measured
from .broadcast import merged


def _stored(edges: DataFrame) -> tuple[DataFrame, dict]:
    """The edges in the shared folder, with what tells whether a round has changed them."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    return materialize_measured(edges.distinct(), edges=F.count(F.lit(1)), digest=digest)


def components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``links`` (a, b) but the smallest of each.

    ``known`` is an earlier result, to which ``links`` are added; its own links need not be followed again.
    Alternates two steps that tie each node's larger, then its smaller
    neighbours to the smallest one; long chains shrink by half or more each time.
    Every round is stored in the shared folder.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if known is not None:
        edges = edges.union(known.select("id", "component"))
    (edges, state), before = _stored(edges), None
    while state["edges"] and state != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = merged(both, least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = merged(large, least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges, state = _stored(small.union(least))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
