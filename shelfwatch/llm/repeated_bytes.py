"""Removal of byte strings that occur earlier in the corpus, from a sampled suffix order.

A string of 100 bytes is judged by its windows.  Each window has one anchor, the
place in it whose next 32 bytes hash lowest, so equal windows have equal anchors and
neighbouring windows share one.  Only the suffixes at anchors are sorted, by Spark's
external sort, and the order of all other suffixes that matter follows from
theirs: windows around equal anchors are compared where they meet, earliest first.
Anchors that occur once are left out before any text is moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import encode, slices

LENGTH = 100
GRAM = 32
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position, put together from powers of two."""
    part, size = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93), 1
    out, done = None, 0
    while True:
        if length & size:
            # What is hashed so far stands before this part.
            part_after = part[done:]
            factor = np.uint64(pow(_BASE, size, 1 << 64))
            out = part if out is None else out[: len(part_after)] * factor + part_after[: len(out)]
            done += size
        if done == length:
            break
        part = part[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + part[size:]
        size *= 2
    out = (out ^ (out >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))


def anchored_runs(text: bytes, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the anchor's hash, and the first and last window's start."""
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    value = _hashes(np.frombuffer(text, np.uint8), gram)
    view = np.lib.stride_tricks.sliding_window_view(value, length - gram + 1)
    anchor = view.argmin(axis=1) + np.arange(len(view))
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(anchor)) - 1
    return value[anchor[first]].view(np.int64), first, last


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", BLOCK_BYTES):
        found = [np.unique(anchored_runs(encode(t))[0], return_counts=True) for t in batch.column("text").to_pylist()]
        owner = np.repeat(batch.column("doc_id").to_numpy(), [len(a) for a, _ in found])
        anchor, count = (np.concatenate(x) for x in zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(anchor), pa.array(np.minimum(count, 2), pa.int32())], ["doc_id", "anchor", "n"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each repeated anchor that its windows cover."""
    for batch in slices(batches, "text", BLOCK_BYTES):
        columns: tuple[list, list, list, list] = ([], [], [], [])
        for doc_id, text, repeated in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "anchors"))):
            data = encode(text)
            anchor, first, last = anchored_runs(data)
            keep = np.isin(anchor, np.array(repeated, np.int64))
            starts = first[keep].tolist()
            for column, values in zip(columns, (
                [doc_id] * len(starts), anchor[keep].tolist(), starts,
                [data[a : b + LENGTH] for a, b in zip(starts, last[keep].tolist())],
            )):
                column.extend(values)
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "anchor", "start", "context"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of windows seen before, from contexts in order of anchor and place."""
    open_anchor, seen, past = None, np.zeros(0, np.uint64), np.full((3, 1), -1)
    for batch in slices(batches, "context", BLOCK_BYTES):
        # Rows that repeat a document bring the same place again.
        place = np.stack([batch.column(c).to_numpy() for c in ("anchor", "start", "doc_id")])
        new = (np.diff(place, prepend=past) != 0).any(axis=0)
        past, batch = place[:, -1:], batch.filter(pa.array(new))
        if not batch.num_rows:
            continue
        anchor, start, doc_id = place[:, new]
        contexts = batch.column("context").to_pylist()
        sizes = np.array([len(c) for c in contexts])
        windows = sizes - LENGTH + 1
        row = np.repeat(np.arange(len(sizes)), windows)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        value = _hashes(np.frombuffer(b"".join(contexts), np.uint8), LENGTH)[(np.cumsum(sizes) - sizes)[row] + inside]
        value = value ^ anchor[row].view(np.uint64)
        repeated = np.ones(len(value), bool)
        repeated[np.unique(value, return_index=True)[1]] = False
        if open_anchor == anchor[0]:
            same = np.flatnonzero(anchor[row] == open_anchor)
            repeated[same] |= np.isin(value[same], seen)
        else:
            seen = seen[:0]
        if open_anchor != anchor[-1]:
            seen = seen[:0]
        open_anchor = anchor[-1]
        seen = np.union1d(seen, value[anchor[row] == open_anchor])
        at = np.flatnonzero(repeated)
        begins = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(row[at], prepend=-1) != 0))
        ends = np.append(begins[1:], len(at)) - 1
        if len(at):
            low, high = at[begins], at[ends]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id[row[low]]), pa.array(start[row[low]] + inside[low]), pa.array(start[row[low]] + inside[high] + LENGTH)],
                ["doc_id", "start", "end"])


def without_spans(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """What is left of ``data``, how many bytes went, and in how many runs."""
    kept, end, runs = [], 0, 0
    for start, stop in sorted(spans):
        if start > end or not runs:
            kept.append(data[end:start])
            runs += 1
        end = max(end, stop)
    left = b"".join([*kept, data[end:]])
    return left, len(data) - len(left), runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (bytes) of every row of ``docs`` (doc_id, text).

    A byte goes if a 100-byte string over it also starts earlier: in a smaller
    doc_id, or before it in the same text.  A null text is empty; rows without
    doc_id come after all others.  Rows that repeat a document are judged as one.
    """
    highest = (1 << 63) - 1
    docs = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(highest)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    anchors = docs.select("doc_id", "text").mapInArrow(_anchors, "doc_id long, anchor long, n int")
    often = anchors.withColumn("all", F.sum("n").over(Window.partitionBy("anchor"))).where("all > 1")
    lists = often.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    # Both joins below read the same shuffled texts.
    texts = docs.repartition("doc_id")
    contexts = texts.join(lists, "doc_id").select("doc_id", "text", "anchors").mapInArrow(
        _contexts, "doc_id long, anchor long, start long, context binary")
    spans = (
        contexts.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(_repeats, "doc_id long, start long, end long")
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES):
            rows = []
            for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                data = encode(text)
                left, removed, runs = without_spans(data, [(s["start"], s["end"]) for s in spans or ()])
                rows.append((None if doc_id == highest else doc_id, len(data), removed, runs, hashlib.sha256(left).hexdigest(), left))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
