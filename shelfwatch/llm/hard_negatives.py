"""Hard negatives: rows of another label that score just below an anchor's best rows of its own.

Scores are inner products.  Every batch of rows is turned into columns, and an anchor
reads them in the order of its own largest entries.  What the columns left out can still
add lies between bounds that follow from each column's smallest and largest value, so rows
that can't be among the best, or can't fall into any window, are dropped column by
column; only the few that stay get a whole score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .whitening import usable

# Anchors that all tasks compare with their rows at a time; their vectors are sent to every executor.
BLOCK_ANCHORS = 8192
STEP = 8


class Columns:
    """The vectors of a batch by column, rows of one label beside each other."""

    def __init__(self, batch: pa.RecordBatch):
        labels = batch.column("label").to_numpy()
        order = np.argsort(labels, kind="stable")
        self.labels, self.ids = labels[order], batch.column("vec_id").to_numpy()[order]
        vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(order), -1)
        self.values = np.ascontiguousarray(vectors[order].T)
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)

    def scores(self, anchor: np.ndarray, rows: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and scores of those ``rows`` that ``keep`` never drops, given the least and most each can score."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor * self.low, anchor * self.high
        # What the columns from each place of the order on can add at least and at most.
        least, most = (np.append(np.cumsum(x[order][::-1])[::-1], 0.0) for x in (np.minimum(*ends), np.maximum(*ends)))
        total = np.zeros(len(rows))
        for start in range(0, len(order), STEP):
            if not len(rows):
                break
            dims = order[start : start + STEP]
            total += anchor[dims] @ self.values[dims][:, rows]
            after = min(start + STEP, len(order))
            stay = keep(total + least[after], total + most[after])
            rows, total = rows[stay], total[stay]
        return rows, total


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids; equal ones by the smaller id."""
    first = np.lexsort((ids, -scores))[:k]
    return ids[first], scores[first]


def _positives(rows: DataFrame, anchors: list, k: int) -> DataFrame:
    """Each task's ``k`` best rows of the same label for every anchor (vec_id, label, vector)."""
    sent = rows.sparkSession.sparkContext.broadcast([(a.vec_id, a.label, np.array(a.vector)) for a in anchors])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0))] * len(sent.value)
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = Columns(batch)
            for i, (own, label, vector) in enumerate(sent.value):
                ids, scores = found[i]
                same = np.arange(*np.searchsorted(columns.labels, [label, label + 1]))
                same = same[columns.ids[same] != own]

                def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
                    known = np.concatenate([scores, least])
                    return most >= np.partition(known, -k)[-k] if len(known) > k else np.ones(len(most), bool)

                chosen, new = columns.scores(vector, same, keep)
                found[i] = _best(np.append(ids, columns.ids[chosen]), np.append(scores, new), k)
        yield _table([(a[0], *pair) for a, f in zip(sent.value, found) for pair in zip(*f)], ["anchor_id", "vec_id", "score"])

    return rows.mapInArrow(search, "anchor_id long, vec_id long, score double")


def _table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.float64() if n.endswith("score") else pa.int64()) for c, n in zip(columns, names)], names)


def _negatives(rows: DataFrame, anchors: list, positives: dict[int, list], k: int, least: int, most: int) -> DataFrame:
    """Each task's ``k`` best rows of other labels in the window below every positive (vec_id, score) of an anchor."""
    sent = rows.sparkSession.sparkContext.broadcast(
        [(a.vec_id, a.label, np.array(a.vector), positives[a.vec_id]) for a in anchors if a.vec_id in positives])
    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = Columns(batch)
            every = np.arange(batch.num_rows)
            for i, (_, label, vector, own) in enumerate(sent.value):
                start, end = np.searchsorted(columns.labels, [label, label + 1])
                low, high = least * min(p.score for p in own), most * max(p.score for p in own)
                chosen, scores = columns.scores(
                    vector, np.concatenate([every[:start], every[end:]]), lambda down, up: (100 * up >= low) & (100 * down <= high))
                for j, positive in enumerate(own):
                    inside = (100 * scores >= least * positive.score) & (100 * scores <= most * positive.score)
                    if inside.any():
                        ids, known = found.get((i, j), (np.zeros(0, np.int64), np.zeros(0)))
                        found[i, j] = _best(np.append(ids, columns.ids[chosen[inside]]), np.append(known, scores[inside]), k)
        out = []
        for (i, j), best in found.items():
            positive = sent.value[i][3][j]
            out += [(sent.value[i][0], positive.vec_id, positive.score, *pair) for pair in zip(*best)]
        yield _table(out, names)

    return rows.mapInArrow(search, "anchor_id long, positive_id long, positive_score double, vec_id long, score double")


def _first(rows: DataFrame, k: int, *keys: str) -> DataFrame:
    """The ``k`` best of the tasks' rows for each key, with their ``rank`` from 1."""
    ranked = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` within a window of scores.

    ``rows`` has vec_id, an integer label and vector; anchors are those where ``is_anchor`` holds, and all rows are
    searched.  Positives are other rows with the anchor's label; negatives have another label and score
    from ``least`` to ``most`` percent of the positive, so a positive that scores below 0 has none.  Equal scores
    go by the smaller vec_id.  Scores are exact where the entries are integers and sums stay below 2**53.

    Rows with a null vec_id or label, or a vector that is null, empty, shorter than the longest or not finite
    throughout, take no part.  Of rows that repeat a vec_id the one with the smallest label, then vector, counts.
    Anchors pass through the Spark driver in blocks of ``block_anchors``.
    """
    given = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("vector")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector")).alias("r"))
    rows = materialize(given.groupBy("vec_id").agg(F.min("r").alias("r")).select("vec_id", "r.*"))
    length = rows.agg(F.max(F.size("vector"))).first()[0]
    rows = rows.where(F.size("vector") == F.lit(length))
    waiting, found = rows.where(is_anchor).toLocalIterator(), []
    while anchors := list(islice(waiting, block_anchors)):
        best: dict[int, list] = {}
        for row in _first(_positives(rows, anchors, positives), positives, "anchor_id").where("score >= 0").collect():
            best.setdefault(row.anchor_id, []).append(row)
        found.append(materialize(_first(_negatives(rows, anchors, best, negatives, least, most), negatives, "anchor_id", "positive_id")))
    out = rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, positive_score double, vec_id long, score double, rank int")
    for part in found:
        out = out.unionByName(part)
    return out.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
