"""Fingerprints of texts from chains of content words that follow common words.

Common words of four languages are anchors.  After each anchor the next two
content words (not anchors) form a signature with it, and a text's fingerprint is its
set of signatures.  Navigation, lists and other fragments have few anchors and add
little.  Fingerprints compare by the shared part of their union; sets whose sizes
alone rule out the asked likeness are not compared.
"""

from __future__ import annotations

import base64
import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import encode, slices, words

BLOCK_BYTES = 1 << 20
ANCHORS = frozenset(
    word.encode()
    for word in (
        "the a an is was to that it "  # English
        "der die das und ist ein eine nicht "  # German
        "le les un une et est qui dans "  # French
        "el los las una y es por con"  # Spanish
    ).split()
)
CHAIN = 2


def signatures(text: str | None) -> np.ndarray:
    """The text's signatures as sorted 32-bit numbers.

    A text without a full chain is read as pairs of neighbouring words, one of a
    single word or none as groups of three characters; an empty text has none.
    """
    own = words(text)
    content, anchors = [], []
    for word in own:
        if word in ANCHORS:
            anchors.append((word, len(content)))
        else:
            content.append(word)
    last = len(content) - CHAIN
    found = {zlib.crc32(b" ".join((word, *content[at : at + CHAIN]))) for word, at in anchors if at <= last}
    if not found:
        found = {zlib.crc32(b"%b  %b" % pair) for pair in zip(own, own[1:])}
    if not found:
        data = text or ""
        found = {zlib.crc32(encode(data[i : i + 3])) for i in range(max(len(data) - 2, min(len(data), 1)))}
    return np.array(sorted(found), np.uint32)


def fingerprint(found: np.ndarray) -> str:
    return base64.b64encode(found.astype("<u4").tobytes()).decode()


def length_partition(size: int, least: float = 0.8) -> int:
    """The partition of sets of this size: likeness of ``least`` or more spans at most two neighbouring ones."""
    return int(math.log(max(size, 1)) / -math.log(least) + 1e-9)


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Shared part of the union of two signature sets, 0 where it is under ``least``; two empty sets are alike."""
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < least * large:
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    found = shared / (small + large - shared)
    return found if found >= least else 0.0


def _range_starts(docs: DataFrame, parts: int) -> np.ndarray:
    """Ids that cut all ids into ranges of about equal number, the smallest id first."""
    at = [i / parts for i in range(1, parts)]
    row = docs.agg(F.min("key"), F.percentile_approx("key", at or [0.5], 10 * parts)).first()
    return np.unique([row[0], *(row[1] if at else [])]) if row[0] is not None else np.zeros(0, np.int64)


def fingerprints(docs: DataFrame) -> DataFrame:
    """Each text's fingerprint, beside that of an edit whose last quarter comes from the next document.

    Documents follow one another by ascending doc_id, equal ids by text, rows
    without id first; after the last comes the first.  Ranges of ids are dealt
    to tasks with the first document of the next range, so texts move once.
    A null text is empty.
    """
    lowest = -(1 << 63)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.coalesce("doc_id", F.lit(lowest)))
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    starts = _range_starts(docs, parts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("key").to_numpy()
            part = np.searchsorted(starts, key, "right") - 1
            yield batch.append_column("part", pa.array(part, pa.int32())).append_column("lent", pa.array(np.zeros(len(key), np.int32)))
            heads = np.flatnonzero(starts[part] == key)
            if len(heads):
                lent = batch.take(pa.array(heads))
                before = (part[heads] - 1) % len(starts)
                yield lent.append_column("part", pa.array(before, pa.int32())).append_column("lent", pa.array(np.ones(len(heads), np.int32)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        past = None
        for batch in slices(batches, "text", BLOCK_BYTES):
            rows = []
            for part, lent, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("part", "lent", "doc_id", "text"))):
                own = signatures(text)
                if past and past[0] == part and not past[1]:
                    _, _, before, old, found = past
                    cut = len(old) // 4
                    edited = old[: len(old) - cut] + text[:cut]
                    changed = signatures(edited)
                    rows.append((before, len(old), hashlib.sha256(encode(edited)).hexdigest(), fingerprint(found), fingerprint(changed),
                                 likeness(found, changed), likeness(found, own), length_partition(len(found))))
                past = (part, lent, doc_id, text, own)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "length_partition"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int32()]
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double, length_partition int")
    dealt = docs.mapInArrow(deal, "doc_id long, text string, key long, part int, lent int")
    ordered = dealt.repartition(parts, "part").sortWithinPartitions("part", "lent", "key", "text")
    return ordered.mapInArrow(compare, schema)
