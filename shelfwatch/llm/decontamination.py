"""Benchmark passages in documents, found through an FM-index of each shard of texts.

A benchmark item is contamination where ten of its words in a row (or all of a
shorter item's) stand in a document.  Only stretches of benchmark words can hold
such a window, so a shard's index covers these stretches alone; the index is
searched backwards for all windows at once, occurrences are located through
sampled suffix positions, and overlapping ones merge into spans to remove.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .fm_index import FMIndex
from .text import WORD_BYTES, encode, slices, words

WINDOW = 10
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 16 << 20
SPAN = T.StructType().add("start", "integer").add("end", "integer")
FOUND = T.StructType().add("words", "long").add("items", T.ArrayType(T.StringType())).add("spans", T.ArrayType(SPAN))
_ARROW = pa.struct([
    ("words", pa.int64()),
    ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])


@dataclass(frozen=True)
class Passages:
    """A block of benchmark items: their words' numbers, and distinct windows by length with the items they come from."""

    numbers: dict[bytes, int]
    windows: list[tuple[np.ndarray, list[list[str]]]]

    @classmethod
    def of(cls, items: Iterable[tuple[str, str | None]], window: int = WINDOW) -> "Passages":
        numbers: dict[bytes, int] = {}
        found: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            own = [numbers.setdefault(w, len(numbers) + 1) for w in words(text)]
            size = min(window, len(own))
            for start in range(len(own) - size + 1 if own else 0):
                found[size][tuple(own[start : start + size])].add(item)
        return cls(numbers, [(np.array(list(w)), [sorted(i) for i in w.values()]) for w in found.values()])

    def search(self, texts: list[str | None]) -> list[tuple[int, set[str], list[tuple[int, int]]]]:
        """For each text: its number of words, the items found, and merged spans of hit words."""
        each = [words(t) for t in texts]
        sizes = np.array([len(w) for w in each], np.int64)
        empty = [(len(w), set(), []) for w in each]
        if not self.windows or not sizes.sum():
            return empty
        # One 0 after each text keeps windows within it.
        numbered = chain.from_iterable(chain(map(self.numbers.get, w, repeat(0)), (0,)) for w in each)
        stream = np.fromiter(numbered, np.int32, int(sizes.sum()) + len(each))
        begins = np.concatenate([[0], np.cumsum(sizes + 1)])
        edge = np.diff(np.concatenate([[0], (stream > 0).astype(np.int8), [0]]))
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        long = ends - starts >= min(w.shape[1] for w, _ in self.windows)
        starts, lengths = starts[long], (ends - starts)[long] + 1
        if not len(starts):
            return empty
        at = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        index = FMIndex(stream[at])
        covered = np.zeros(len(stream) + 1, np.int64)
        items: dict[int, set[str]] = defaultdict(set)
        for patterns, sources in self.windows:
            which, position = index.locate(*index.search(patterns))
            position = at[position]
            np.add.at(covered, position, 1)
            np.add.at(covered, position + patterns.shape[1], -1)
            text = np.searchsorted(begins, position, "right") - 1
            for pair in np.unique(text * len(patterns) + which).tolist():
                items[pair // len(patterns)].update(sources[pair % len(patterns)])
        edge = np.diff(np.concatenate([[0], (np.cumsum(covered) > 0).astype(np.int8)]))
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        owner = np.searchsorted(begins, starts, "right") - 1
        spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for text, start, end in zip(owner.tolist(), (starts - begins[owner]).tolist(), (ends - begins[owner]).tolist()):
            spans[text].append((start, end))
        return [(n, items.get(i, set()), spans.get(i, [])) for i, (n, _, _) in enumerate(empty)]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").where(F.col("text").isNotNull())
    for row in rows.toLocalIterator():
        if block and size + len(row[1]) > block_bytes:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1])
    yield block


Batches = Iterator[pa.RecordBatch]


def _last_search(
    docs: DataFrame, benchmark: DataFrame, window: int, name: str, block_bytes: int
) -> tuple[DataFrame, Callable[[Batches], Batches], T.StructType]:
    """Documents searched for all blocks of the benchmark but the last, the search for that one, and its result's schema."""
    docs = docs.drop(name)
    kept = len(docs.columns)
    schema = T.StructType([*docs.schema.fields, T.StructField(name, FOUND)])
    search = None
    for block in _blocks(benchmark, block_bytes):
        if search:
            docs = materialize(docs.mapInArrow(search, schema))
        passages = Passages.of(block, window)

        def search(batches: Iterator[pa.RecordBatch], passages=passages) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text", SHARD_BYTES):
                found = passages.search(batch.column("text").to_pylist())
                if batch.num_columns > kept:
                    past = batch.column(name).to_pylist()
                    found = [
                        (n, items | set(p["items"]), merged(spans + [(s["start"], s["end"]) for s in p["spans"]]))
                        for (n, items, spans), p in zip(found, past)
                    ]
                rows = [
                    {"words": n, "items": sorted(items), "spans": [{"start": s, "end": e} for s, e in spans]}
                    for n, items, spans in found
                ]
                columns = [*batch.columns[:kept], pa.array(rows, _ARROW)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs, search, schema


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, name: str = "found", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` with a struct ``name``: words in the text, ids of benchmark items found, spans of their words.

    ``benchmark`` (item_id, text) is searched for in blocks of at most
    ``block_bytes``, each in one pass over the documents, so that neither the
    driver nor a task ever holds more than a block.  A null text has no words,
    an item without words is never found, and a null item_id reads as ''.
    Other columns pass through; one already called ``name`` is replaced.
    """
    docs, search, schema = _last_search(docs, benchmark, window, name, block_bytes)
    return docs.mapInArrow(search, schema)


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans`` and what stands between them."""
    data = encode(text)
    at = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(WORD_BYTES))]
    for start, end in reversed(spans):
        data = data[: at[start][0]] + data[at[end - 1][1] :]
    return data.decode("utf-8")


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with benchmark passages cut out of ``text``; ``n_chars``, if there, follows."""
    searched, search, _ = _last_search(docs, benchmark, window, "passages found", BLOCK_BYTES)
    place = {name: i for i, name in enumerate(docs.columns)}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # In the same task as the search, so that no second Python process is needed.
        for batch in search(batches):
            spans = pc.struct_field(batch.column("passages found"), "spans").to_pylist()
            columns = list(batch.columns[:-1])
            if any(spans):
                texts = batch.column("text").to_pylist()
                texts = [without_words(t, [(x["start"], x["end"]) for x in s]) if s else t for t, s in zip(texts, spans)]
                columns[place["text"]] = pa.array(texts, batch.column("text").type)
                if "n_chars" in place:
                    chars = batch.column("n_chars").to_pylist()
                    chars = [len(t) if s else n for t, s, n in zip(texts, spans, chars)]
                    columns[place["n_chars"]] = pa.array(chars, batch.column("n_chars").type)
            yield pa.RecordBatch.from_arrays(columns, list(place))

    return searched.mapInArrow(cut, docs.schema)
