"""Toxicity scores from subword embeddings averaged into a linear softmax.

Every word is read as its overlapping character groups of three to five bytes,
with the word's edges as marks.  Each group has an embedding (groups share a
fixed number of hashed slots), a text is the average of its groups' embeddings,
with another one for each group that it keeps coming back to,
and a softmax over that average tells the two labels apart.  Embeddings and
softmax are trained together.  A misspelling never seen in training still
shares most groups with the word it stands for.

Training uses a bounded sample of labelled texts; scoring reads every whole
text where it lies, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import WORD_BYTES, encode, release_memory, slices

GROUP_SIZES = (3, 4, 5)
SLOTS = 1 << 18
BLOCK_BYTES = 1 << 18
TOXIC_FROM = 0.7


def groups(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of all character groups of ``texts`` in order, and how many groups and words each text has."""
    split = [encode(t).translate(WORD_BYTES).split() for t in texts]
    marked = [b" " + b" ".join(w) + b" " if w else b"" for w in split]
    words = np.array([len(w) for w in split], np.int64)
    data = np.frombuffer(b"".join(marked), dtype=np.uint8)
    owner = np.repeat(np.arange(len(texts)), [len(m) for m in marked])
    blank = np.concatenate([[0], np.cumsum(data == 0x20)])
    slots, owners = [], []
    for size in GROUP_SIZES:
        starts = len(data) - size + 1
        if starts <= 0:
            continue
        # Blanks may only be the first or last byte, and both ends lie in one text.
        inside = blank[size - 1 : size - 1 + starts] - blank[1 : 1 + starts]
        ok = np.flatnonzero((inside == 0) & (owner[:starts] == owner[size - 1 :]))
        value = np.full(len(ok), size, dtype=np.uint64)
        for i in range(size):
            value = value * np.uint64(0x100000001B3) + data[ok + i]
        value ^= value >> np.uint64(29)
        value *= np.uint64(0xBF58476D1CE4E5B9)
        slots.append((value >> np.uint64(40)).astype(np.int64) % SLOTS)
        owners.append(owner[ok])
    if not slots:
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64), words
    slots, owners = np.concatenate(slots), np.concatenate(owners)
    return slots[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(texts)), words


def _repeated(slots: np.ndarray) -> np.ndarray:
    """The slots of the embeddings that groups have where a text keeps coming back to them."""
    return (slots * 0x9E3779B1 + 1) % SLOTS


def distinct_groups(texts: list[str | None], known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The number of its text and the slot of each distinct group, in order; only ``known`` slots, if given.

    A group that a text holds at least twice, and once in a hundred words, has a second slot.  One chance
    syllable in a long text then differs from a word that the text uses throughout.
    """
    slots, sizes, words = groups(texts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    if known is not None:
        keep = known[slots] | known[_repeated(slots)]
        owner, slots = owner[keep], slots[keep]
    each, count = np.unique(owner * SLOTS + slots, return_counts=True)
    owner, slots = each // SLOTS, each % SLOTS
    often = (count >= 2) & (count * 100 >= words[owner])
    each = np.unique(np.concatenate([each, owner[often] * SLOTS + _repeated(slots[often])]))
    owner, slots = each // SLOTS, each % SLOTS
    return (owner, slots) if known is None else (owner[known[slots]], slots[known[slots]])


def bags(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct slots of each text."""
    owner, slots = distinct_groups(texts)
    return np.split(slots, np.searchsorted(owner, np.arange(1, len(texts))))


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs: each slot's embedding seen through the softmax, which slots are known, and the bias.

    A text's average also counts ``neutral`` groups that say nothing, so that
    one chance group in a long text doesn't decide alone.
    """

    weights: np.ndarray
    known: np.ndarray
    bias: float
    neutral: int = 4

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of the toxic label for each text; a text without known groups gets the bias alone."""
        owner, slots = distinct_groups(texts, self.known)
        count = np.bincount(owner, minlength=len(texts))
        total = np.bincount(owner, weights=self.weights[slots], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total / (count + self.neutral) + self.bias, -50, 50)))


def telling_slots(found: list[np.ndarray], label: np.ndarray, lift: float, deviations: float) -> np.ndarray:
    """Slots whose texts' odds of being toxic are ``lift`` times higher or lower than all texts', beyond chance.

    ``deviations`` is how many standard deviations the count of toxic texts must be from its expected value.
    """
    toxic = np.bincount(np.concatenate([b for b, y in zip(found, label) if y]), minlength=SLOTS)
    every = np.bincount(np.concatenate(found), minlength=SLOTS)
    base = label.mean()
    expected = np.maximum(every * base, 1e-9)
    far = np.abs(toxic - expected) >= deviations * np.sqrt(expected * (1 - base))
    odds = (toxic + 0.5) / (every - toxic + 0.5) * (1 - base) / base
    return far & ((odds >= lift) | (odds <= 1 / lift)) & (every > 0)


def train(
    found: list[np.ndarray], toxic: list[int], dimensions: int = 8, steps: int = 400, batch: int = 256,
    rate: float = 0.2, lift: float = 10.0, deviations: float = 6.0, neutral: int = 4, seed: int = 7,
) -> ToxicityModel:
    """Fit embeddings and softmax together with AdaGrad to the :func:`bags` of labelled texts.

    Only groups whose texts differ clearly in their labels get embeddings, so
    that rare groups can't learn single texts by heart; the average runs over
    these.  Equal bags count once, as toxic if any copy is.  Without both
    labels there is nothing to tell apart, and every text scores about 0.
    """
    distinct: dict[bytes, int] = {}
    for bag, y in zip(found, toxic):
        key = bag.astype(np.int32).tobytes()
        distinct[key] = max(distinct.get(key, 0), int(y))
    label = np.array(list(distinct.values()), dtype=np.int64)
    if len(label) == 0 or label.min() == label.max():
        return ToxicityModel(np.zeros(SLOTS, np.float32), np.zeros(SLOTS, bool), -50.0, neutral)
    found = [np.frombuffer(key, np.int32) for key in distinct]
    known = telling_slots(found, label, lift, deviations)
    found = [f[known[f]] for f in found]
    draw = np.random.default_rng(seed)
    embedding = draw.normal(0, 0.1, (SLOTS, dimensions))
    softmax = draw.normal(0, 0.1, (dimensions, 2))
    bias = np.zeros(2)
    past = [np.full(x.shape, 1e-6) for x in (embedding, softmax, bias)]
    for _ in range(steps):
        rows = draw.integers(0, len(label), batch)
        size = np.array([len(found[r]) for r in rows])
        slots, owner = np.concatenate([found[r] for r in rows]), np.repeat(np.arange(batch), size)
        share = (1 / (size + neutral))[owner]
        mean = np.stack([np.bincount(owner, share * embedding[slots, d], batch) for d in range(dimensions)], 1)
        out = mean @ softmax + bias
        out = np.exp(out - out.max(1, keepdims=True))
        error = out / out.sum(1, keepdims=True)
        error[np.arange(batch), label[rows]] -= 1
        error /= batch
        back = error @ softmax.T
        touched, at = np.unique(slots, return_inverse=True)
        slope = np.stack([np.bincount(at, share * back[owner, d], len(touched)) for d in range(dimensions)], 1)
        past[0][touched] += slope**2
        embedding[touched] -= rate * slope / np.sqrt(past[0][touched])
        for value, seen, down in ((softmax, past[1], mean.T @ error), (bias, past[2], error.sum(0))):
            seen += down**2
            value -= rate * down / np.sqrt(seen)
    return ToxicityModel((embedding @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), known, float(bias[1] - bias[0]), neutral)


def _with_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", BLOCK_BYTES):
        found = [bag.astype(np.int32).tobytes() for bag in bags(batch.column("text").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.binary())], ["toxic", "bag"])


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = 6000) -> ToxicityModel:
    """A model trained on ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    At most ``max_texts`` labelled documents are used, chosen by a hash of
    their ids; this bounds the sample's size on the driver and the list of
    ids that is broadcast.  Null ids and null labels are left out; a document
    with several labels is toxic if one says so.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_texts)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("toxic", "text")
        .mapInArrow(_with_bags, "toxic int, bag binary")
        .toArrow()
    )
    toxic, found = rows.column("toxic").to_pylist(), [np.frombuffer(bag.as_buffer(), np.int32) for bag in rows.column("bag")]
    del rows
    model = train(found, toxic)
    del found
    release_memory()
    return model


def score(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name``: each whole ``text``'s probability of being toxic (null: as empty).

    All other columns pass through; one already called ``name`` is replaced.
    """
    docs = docs.drop(name)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES):
            yield batch.append_column(name, pa.array(model.score(batch.column("text").to_pylist()), pa.float64()))

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def held_out(doc_id: str = "doc_id"):
    """Whether a row is kept from training: a third of all ids, by their CRC-32."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_FROM) -> DataFrame:
    """The documents that score below ``threshold``, with their columns as they were."""
    scored = score(docs, model, "toxicity score")
    return scored.where(F.col("toxicity score") < threshold).drop("toxicity score")
