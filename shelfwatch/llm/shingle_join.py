"""Documents whose sets of word shingles are nearly equal, by a grouped prefix join.

Sets that overlap enough must share a shingle among each one's first few, if all
are sorted alike.  The order puts shingles last that many documents hold, so
common passages don't bring strangers together.  The join avoids the pairs within
large groups of near copies in two ways: equal sets are one member, and every
member is first compared with the head of its shingle's bucket only.  Members
with the same size, place and head then form one group; only pairs of groups under
different heads that could still be similar are expanded and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, materialize_measured
from ..operators.broadcast import merged
from ..operators.components import components
from .id_filter import maybe_in
from .text import encode, slices

SIZE = 3
PERCENT = 90
CELL_BITS = 21
CELL_SLICES = 32
SHAPE = 256
BLOCK_BYTES = 1 << 19

_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(30))) * _MIX
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def shingles(texts: list[str | None], size: int = SIZE) -> list[np.ndarray]:
    """The distinct hashed shingles of each text, sorted; with fewer words, all of them are one shingle.

    Words end at ASCII white space, and only A-Z are lower-cased.
    """
    lowered = [encode(t).lower() for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(lowered) + b"\n", np.uint8)
    edge = np.diff(_BLANK[data].astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1) + 1, np.flatnonzero(edge == 1) + 1
    begins = np.cumsum([1, *(len(x) + 1 for x in lowered)])
    # Prefix sums of byte * base**position give each word's polynomial hash at once.
    power = np.full(len(data), _BASE, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_mixed(data.astype(np.uint64) + np.uint64(1)) * power)])
    inverse = np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    word = _mixed((sums[ends] - sums[starts]) * np.multiply.accumulate(inverse)[starts] + (ends - starts).astype(np.uint64))
    bounds = np.searchsorted(starts, begins)
    joined = np.zeros(max(len(word) - size + 1, 0), np.uint64)
    for i in range(size):
        joined = _mixed(joined * np.uint64(3) + word[i : i + len(joined)])
    out = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= size:
            out.append(np.unique(joined[first : last - size + 1]))
        elif last > first:
            short = np.frombuffer(hashlib.blake2b(word[first:last].tobytes(), digest_size=8).digest(), np.uint64)
            out.append(short)
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _cells(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame, size: int = SIZE) -> np.ndarray:
    """In how many documents each cell of hashed shingles occurs; the table's size is fixed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        for batch in slices(batches, "text", BLOCK_BYTES):
            found = np.concatenate(shingles(batch.column("text").to_pylist(), size))
            total += np.bincount(_cells(found), minlength=len(total))
        parts = [x.astype(np.int32).tobytes() for x in np.split(total, CELL_SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(CELL_SLICES), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                total[part] = total.get(part, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        values = [x.tobytes() for x in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array(values, pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition(CELL_SLICES, "part").mapInArrow(add, schema).collect()
    table = np.zeros((CELL_SLICES, (1 << CELL_BITS) // CELL_SLICES), np.int64)
    for row in rows:
        table[row.part] = np.frombuffer(row.counts, np.int64)
    return np.minimum(table.ravel(), np.iinfo(np.int32).max).astype(np.int32)


def _sketch(docs: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """Per document: size of its set, a digest of the set, its first shingles, rare ones first, and how many fall in each bin."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES):
            sizes, digests, firsts, shapes = [], [], [], []
            for own in shingles(batch.column("text").to_pylist(), size):
                n = len(own)
                keep = n - -(-percent * n // 100) + 1 if n else 0
                sizes.append(n)
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                shapes.append(np.minimum(np.bincount((own & np.uint64(SHAPE - 1)).astype(np.int64), minlength=SHAPE), 255).astype(np.uint8).tobytes())
                firsts.append(own[np.lexsort((own, counts[_cells(own)]))[:keep]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(firsts, pa.list_(pa.int64())),
                 pa.array(shapes, pa.binary())],
                ["doc_id", "n", "digest", "first", "shape"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n long, digest binary, first array<long>, shape binary")


def _counted(df: DataFrame) -> tuple[DataFrame, int]:
    stored, seen = materialize_measured(df, rows=F.count(F.lit(1)))
    return stored, seen["rows"]


def _possible(percent: int, n: str, i: str, m: str, j: str) -> Column:
    """Whether sets of sizes n and m can be similar when the first shingle they share stands at places i and j."""
    shared = F.least(F.col(n) - F.col(i), F.col(m) - F.col(j))
    return shared * (100 + percent) >= (F.col(n) + F.col(m)) * percent


def _similar(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, int]:
    """Those of ``pairs`` (a, b) whose whole sets are similar, and how many they are.

    Sets differ in at least as many shingles as their numbers per bin do, which rules out
    most pairs before any text is moved; then only texts of the pairs left are moved.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shape_a", BLOCK_BYTES):
            own, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SHAPE).astype(np.int16) for c in ("shape_a", "shape_b"))
            apart = np.abs(own - other).sum(axis=1, dtype=np.int64)
            both = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            keep = pa.array(apart * (100 + percent) <= both * (100 - percent))
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(keep), batch.column("b").filter(keep)], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a", BLOCK_BYTES):
            own, other = (shingles(batch.column(c).to_pylist(), size) for c in ("text_a", "text_b"))
            keep = []
            for x, y in zip(own, other):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(pa.array(keep)), batch.column("b").filter(pa.array(keep))], ["a", "b"])

    own, other = (sketches.select(F.col("doc_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("shape").alias(f"shape_{c}")) for c in "ab")
    close, found = _counted(merged(merged(pairs, own, "a"), other, "b").mapInArrow(fit, "a long, b long").distinct())
    if not found:
        return close, 0
    wanted = close.select(F.explode(F.array("a", "b")).alias("doc_id"))
    texts = docs.where(maybe_in(wanted, "doc_id")).dropDuplicates(["doc_id"])
    own, other = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return _counted(close.join(own, "a").join(other, "b").mapInArrow(compare, "a long, b long"))


def near_copies(docs: DataFrame, percent: int = PERCENT, size: int = SIZE) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (doc_id, text).

    Documents link when at least ``percent`` of the union of their sets of
    shingles, ``size`` words each, is shared; a component's id is the smallest doc_id reachable by links.  A text
    without words has an empty set and links with nothing.  Rows that repeat a
    doc_id get its component, and a row without doc_id has none.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(_sketch(docs, shingle_counts(docs, size), size, percent))
    filled = sketches.where("n > 0 and doc_id is not null")
    heads = filled.groupBy("digest").agg(F.min("doc_id").alias("head"))
    copies = merged(filled.select("doc_id", "digest"), heads, "digest").where("doc_id != head").select(
        F.col("doc_id").alias("a"), F.col("head").alias("b"))
    members = materialize(merged(filled, heads.select(F.col("head").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi").drop("digest"))
    places = members.select("doc_id", "n", F.posexplode("first").alias("i", "shingle")).repartition("shingle")
    buckets = places.groupBy("shingle").agg(F.min(F.struct("i", "doc_id", "n")).alias("top"), F.count(F.lit(1)).alias("size"))
    shared = materialize(
        merged(places, buckets.where("size > 1"), "shingle").select(
            "shingle", "doc_id", "n", "i", "size", F.col("top.doc_id").alias("top"), F.col("top.n").alias("m"), F.col("top.i").alias("j")))

    # Each member against one head: that of its first shared shingle.
    likely = shared.where((F.col("doc_id") != F.col("top")) & _possible(percent, "n", "i", "m", "j"))
    with_head = likely.groupBy(F.col("doc_id").alias("a")).agg(F.min_by("top", F.struct("i", "shingle")).alias("b"))
    first, _ = _similar(with_head, members, docs, size, percent)

    # The rest as groups: same shingle, size, place and component so far, whose smallest member is their head.
    # Buckets of two hold no other pair than a member and its head.
    keys = ["shingle", "n", "i", "head"]
    places = shared.where("size > 2").select("shingle", "doc_id", "n", "i")
    known = components(first.union(copies))

    def apart() -> tuple[DataFrame, DataFrame]:
        """The members of each group, and pairs of groups from different components that could still be similar."""
        heads = known.select(F.col("id").alias("doc_id"), F.col("component").alias("head"))
        member = materialize(merged(places, heads, "doc_id", "left").withColumn("head", F.coalesce("head", "doc_id")))
        groups = member.groupBy(*keys).agg(F.min("doc_id").alias("a"))
        pairs = merged(groups, groups.toDF("shingle", "m", "j", "other", "b"), "shingle")
        return member, pairs.where((F.col("head") < F.col("other")) & _possible(percent, "n", "i", "m", "j"))

    # One pair of members first: where it is similar, both components become one and no more pairs are needed.
    member, pairs = apart()
    links, found = _similar(pairs.select("a", "b").distinct(), members, docs, size, percent)
    if found:
        known = components(links, known)
        member, pairs = apart()
    pairs = merged(pairs.drop("a", "b"), member.withColumnRenamed("doc_id", "a"), keys)
    pairs = merged(pairs, member.toDF("b", "shingle", "m", "j", "other"), ["shingle", "m", "j", "other"]).select("a", "b")
    other_heads = merged(likely.where("size = 2").select(F.col("doc_id").alias("a"), F.col("top").alias("b")), with_head, ["a", "b"], "left_anti")
    pairs = pairs.union(other_heads).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links, found = _similar(pairs, members, docs, size, percent)
    if found:
        known = components(links, known)
    return merged(sketches.select("doc_id", F.col("n").alias("n_shingles")), known.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, percent: int = PERCENT, size: int = SIZE) -> DataFrame:
    """The documents without all but the first (by doc_id) of each component; their columns stay as they were.

    Of rows that repeat a doc_id with the same text one stays; rows without doc_id all stay.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    found = near_copies(docs, percent, size)
    copies = found.where("component_id != doc_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(*columns)
    repeated, several = _counted(found.where("component_id = doc_id").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    # Where every doc_id is unique, as it mostly is, the texts need not move again.
    if not several:
        return kept
    return kept.join(repeated, "doc_id", "left_anti").select(*columns).unionByName(
        kept.join(repeated, "doc_id", "left_semi").select(*columns).dropDuplicates(["doc_id", "text"]))
