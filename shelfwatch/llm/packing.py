"""Best-fit packing of tokenised documents into training sequences of fixed length.

How many sequences are needed depends only on how many pieces there are of each
length, so the packing is planned on that histogram: at most two pieces longer
than a third of a sequence share one, and these are matched greedily, longest
first; shorter pieces then go where they leave the smallest gap.  The plan has a
size bound by the sequence length alone, and every piece finds its place from
its length and its number among the pieces of that length.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .text import slices

CAPACITY = 1024
END = 2
BLOCK_BYTES = 1 << 20


# How byte-level tokenizers cut a text before joining bytes to tokens.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class IdEncoder:
    """Token ids of texts as little-endian 32-bit numbers, by a byte-level tokenizer's file.

    The file's vocabulary is loaded as tiktoken's ranks, which gives the same
    ids in a fraction of the time.  Special tokens that stand in a text keep
    their own ids, as with the tokenizers library.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        # Such files write printable Latin-1 bytes as themselves, the others as the characters from 256 on.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = [byte for byte in range(256) if byte not in printable]
        alphabet = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(alphabet.get, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        return [np.array(self.encoding.encode(t or "", allowed_special="all"), dtype="<u4").tobytes() for t in texts]


@lru_cache(maxsize=2)
def encoder(path: str) -> IdEncoder:
    """The process's encoder for a tokenizer file."""
    return IdEncoder(path)


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: all full but the first, which takes what is left over."""
    first = tokens % capacity or min(tokens, capacity)
    return [first] + [capacity] * ((tokens - first) // capacity)


PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each whole text, numbered by length within their task."""
    closing = np.array([end], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(tokenizer).encode, TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in slices(batches, "text", BLOCK_BYTES):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text").to_pylist())):
                data, start = memoryview(ids + closing), 0
                for number, length in enumerate(piece_lengths(len(data) // 4, capacity)):
                    crc = zlib.crc32(data[4 * start : 4 * (start + length)])
                    rows.append((doc_id, number, start, length, crc, task, seen[length]))
                    seen[length] += 1
                    start += length
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE)


Group = tuple[tuple[tuple[int, int], ...], int]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Group]:
    """Groups of equal sequences for ``counts`` pieces of each length: ((length, times), ...) and how many sequences.

    Each step uses up a length or a group, so the number of groups depends on
    the number of lengths, not of pieces.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    gaps: list[tuple[int, int, tuple[tuple[int, int], ...]]] = []  # gap, sequences, content; in order

    def put(content: tuple[tuple[int, int], ...], n: int) -> None:
        insort(gaps, (capacity - sum(length * times for length, times in content), n, content))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        partner = next((p for p in reversed(large) if p + length <= capacity and (p != length or left[p] > 1)), None)
        if partner is None:
            n = left[length]
            put(((length, 1),), n)
        elif partner == length:
            n = left[length] // 2 * 2
            put(((length, 2),), n // 2)
        else:
            n = min(left[length], left[partner])
            put(((length, 1), (partner, 1)), n)
            left[partner] -= n
        left[length] -= n
        large = [x for x in large if left[x]]
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        n = left[length]
        while n:
            at = bisect_left(gaps, (length,))
            gap, there, content = gaps.pop(at) if at < len(gaps) else (capacity, n, ())
            times = min(gap // length, n)
            used = min(there, n // times)
            put((*content, (length, times)), used)
            if content and there > used:
                insort(gaps, (gap, there - used, content))
            n -= used * times
    return [(content, n) for _, n, content in gaps]


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset in that sequence.

    ``docs`` has doc_id and text; a null or empty text is the end token alone,
    a repeated row is packed again, and other columns are not used.
    """
    pieces = materialize(cut_pieces(docs, tokenizer, capacity, end))
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    rows, taken, first = [], dict.fromkeys(counts, 0), 0
    for content, sequences in plan_sequences(counts, capacity):
        offset = 0
        for length, times in content:
            until = taken[length] + sequences * times
            rows.append((length, taken[length], until, first, times, offset))
            taken[length], offset = until, offset + length * times
        first += sequences
    names = ["length", "from_number", "to_number", "first_sequence", "times", "first_offset"]
    slots = pa.table({name: pa.array([row[i] for row in rows], pa.int64()) for i, name in enumerate(names)})
    slots = docs.sparkSession.createDataFrame(slots)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    numbered = pieces.join(starts, ["length", "task"]).withColumn("number", F.col("earlier") + F.col("place"))
    # The slots are bounded by the capacity, whatever the number of documents.
    placed = numbered.join(
        F.broadcast(slots.withColumnRenamed("length", "slot_length")),
        (F.col("length") == F.col("slot_length")) & (F.col("number") >= F.col("from_number")) & (F.col("number") < F.col("to_number")),
    )
    within = F.col("number") - F.col("from_number")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(within / F.col("times"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + within % F.col("times") * F.col("length")).alias("offset"),
    )
