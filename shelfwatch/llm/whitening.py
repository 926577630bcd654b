"""Whitening of embeddings: uncorrelated coordinates of unit variance, the widest directions first.

Each task reduces its centred rows to one triangular factor, and factors merge in a
tree, so no covariance is formed and its rounding never squares.  The last factor, as
wide as a vector, is made bidiagonal by reflections.  Its singular values come from
the differential quotient-difference algorithm, which keeps small ones as accurate as
large ones, and twisted factorisations give the direction of each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

FAN = 16
BLOCK_ROWS = 2048
# Squared relative error at which a part of the bidiagonal matrix counts as split off.
NEGLIGIBLE = 1e-30
# Part of a vector that must be new for it to count as another one.
DISTINCT = 1e-4
# Variances this far below the largest are rounding.
FLAT = 1e-20


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection moves ``x`` onto the first axis."""
    v = x.copy()
    v[0] += math.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and W, where a square ``r`` is U B W' with orthogonal U and W."""
    a, w = r.astype(float), np.eye(len(r))
    for k in range(len(a)):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < len(a):
            v = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            w[:, k + 1 :] -= 2 * np.outer(w[:, k + 1 :] @ v, v)
    return a.diagonal().copy(), a.diagonal(1).copy(), w


def _look_ahead(q: list[float], e: list[float]) -> tuple[list[float], float]:
    """The pivots of an unshifted step, and Laguerre's bound just below the smallest eigenvalue.

    The bound needs the traces of the inverse and of its square; both follow from the
    derivatives of the pivots by the shift, which never cancel.
    """
    pivots, inverse, square = [], 0.0, 0.0
    d, first, second = q[0], -1.0, 0.0
    for i, following in enumerate([*q[1:], 0.0]):
        beside = e[i] if i < len(e) else 0.0
        total = d + beside
        pivots.append(d)
        inverse -= first / total
        square += (first / total) ** 2 - second / total
        slope = following * beside / total**2
        d, first, second = following * d / total, slope * first - 1, slope * (second - 2 * first * first / total)
    n = len(q)
    return pivots, n / (inverse + math.sqrt(max((n - 1) * (n * square - inverse**2), 0.0)))


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential quotient-difference step with a shift, or None if the shift was too large."""
    new_q, new_e, d = [], [], q[0] - shift
    for beside, following in zip(e, q[1:]):
        total = d + beside
        if d < 0 or total == 0:
            return None
        new_q.append(total)
        new_e.append(beside * (following / total))
        d = d * (following / total) - shift
    return ([*new_q, d], new_e) if d >= 0 else None


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix without zeros, falling."""
    found, blocks = [], [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        if len(q) == 1:
            found.append(moved + q[0])
            continue
        if e[-1] <= NEGLIGIBLE * (moved + q[-1]):
            blocks += [(q[:-1], e[:-1], moved), (q[-1:], [], moved)]
            continue
        if q[-1] == 0:
            # An exact shift leaves an empty last pivot; a plain step empties what stands beside it.
            blocks.append((*_step(q, e, 0.0), moved))
            continue
        pivots, shift = _look_ahead(q, e)
        cut = next((i for i, x in enumerate(e, 1) if x <= NEGLIGIBLE * (moved + pivots[i - 1])), None)
        if cut:
            blocks += [(q[:cut], e[: cut - 1], moved), (q[cut:], e[cut:], moved)]
            continue
        shift *= 1 - 1e-8
        while (after := _step(q, e, shift)) is None:
            shift = shift / 2 if shift > 1e-300 else 0.0
        blocks.append((*after, moved + shift))
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, list[list[float]], list[list[float]]]:
    """How far each row is from solving B'B z = value z if both factorisations meet there, and their multipliers."""
    n = len(diagonal)
    down, up, s, p = [0.0] * (n - 1), [0.0] * (n - 1), [-value] * n, [diagonal[-1] ** 2 - value] * n
    tiny = np.finfo(float).tiny ** 0.5
    for i in range(n - 1):
        pivot = (s[i] + diagonal[i] ** 2) or tiny
        down[i] = diagonal[i] * above[i] / pivot
        s[i + 1] = above[i] ** 2 * (s[i] / pivot) - value
    for i in reversed(range(n - 1)):
        pivot = (above[i] ** 2 + p[i + 1]) or tiny
        up[i] = diagonal[i] * above[i] / pivot
        p[i] = p[i + 1] * (diagonal[i] ** 2 / pivot) - value
    return np.abs(np.array(s) + np.array(p) + value), down, up


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors, as rows, for the first squared singular ``values`` of a bidiagonal matrix.

    Vectors of values that agree to the last digits may come out alike; these start from
    another row until they add enough to the earlier ones.
    """
    found = np.zeros((0, len(diagonal)))
    for value in values.tolist():
        residual, down, up = _twisted(diagonal, above, value)
        best, size = None, 0.0
        for start in np.argsort(residual, kind="stable").tolist():
            z = np.zeros(len(diagonal))
            z[start] = 1.0
            for i in reversed(range(start)):
                z[i] = -down[i] * z[i + 1]
            for i in range(start, len(z) - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= found.T @ (found @ z)
            if np.linalg.norm(z) > size:
                best, size = z, np.linalg.norm(z)
            if size > DISTINCT:
                break
        found = np.vstack([found, best / size])
    return found


def principal_directions(r: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues of r'r, falling, and the unit eigenvectors of the first ``components`` as rows."""
    scale = np.abs(r).max(initial=0.0)
    if not scale:
        return np.zeros(len(r)), np.eye(len(r))[:components]
    diagonal, above, w = bidiagonal(r / scale)
    # Without zeros every step is defined; this moves no singular value by more than rounding does.
    diagonal, above = (np.copysign(np.maximum(np.abs(x), 1e-20), x) for x in (diagonal, above))
    values = squared_singular_values(diagonal, above)
    return values * scale**2, right_vectors(diagonal, above, values[:components]) @ w.T


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit` learned: rows used, sums by dimension, variances along all directions, the first directions."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray


def usable(column: str, length: int | None = None) -> Column:
    """Whether a vector is there, has ``length`` entries where given, and all are finite numbers."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    good = F.col(column).isNotNull() & (F.size(column) > 0) & finite
    return good if length is None else good & (F.size(column) == length)


def _matrix(vectors: pa.Array, length: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _merged(factors: list[bytes], length: int) -> np.ndarray:
    r = np.zeros((0, length))
    for factor in factors:
        r = np.linalg.qr(np.vstack([r, np.frombuffer(factor).reshape(-1, length)]), mode="r")
    return r


def fit(rows: DataFrame, column: str = "embedding", components: int | None = None, fan: int = FAN) -> Whitening:
    """Learn the whitening of all vectors of ``rows``: every direction, or the first ``components``.

    Null and empty vectors, those with a null, NaN or infinite entry, and those shorter than the longest
    take no part; repeated rows count each time.  Without any vector all results are empty.  The Spark
    driver gets at most ``fan`` triangular factors, each as wide and high as a vector.
    """
    vectors = rows.where(usable(column)).select(F.col(column).cast("array<double>").alias("vector"))
    length = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    vectors = vectors.where(F.size("vector") == length)
    totals = vectors.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s"), F.count("x").alias("n"))
    totals = sorted(totals.collect())
    if not totals:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    count, sums = totals[0].n, np.array([t.s for t in totals])
    mean = sums / count

    def factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, length))
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                centred = _matrix(batch.column(0).slice(start, BLOCK_ROWS), length) - mean
                r = np.linalg.qr(np.vstack([r, centred]), mode="r")
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([r.tobytes()], pa.binary())], ["part", "r"])

    def merge(group: pa.Table) -> pa.Table:
        r = _merged(group.column("r").to_pylist(), length)
        return pa.table({"part": group.column("part").slice(0, 1), "r": pa.array([r.tobytes()], pa.binary())})

    factors = materialize(vectors.mapInArrow(factor, "part int, r binary"))
    while factors.agg(F.max("part")).first()[0] >= fan:
        grouped = factors.select(F.floor(F.col("part") / fan).cast("int").alias("part"), "r")
        factors = materialize(grouped.groupBy("part").applyInArrow(merge, "part int, r binary"))
    r = _merged([row.r for row in factors.collect()], length)
    r = np.vstack([r, np.zeros((length - len(r), length))])
    values, directions = principal_directions(r, length if components is None else min(components, length))
    return Whitening(count, sums, values / count, directions)


def whitened(column: str, model: Whitening) -> Column:
    """The coordinates of a usable vector along the model's directions, each divided by its standard deviation.

    A direction along which the vectors don't vary has no such coordinate: null.
    """
    variances = model.variances[: len(model.directions)]
    flat = variances <= FLAT * model.variances.max(initial=0.0)
    scaled = (model.directions / np.sqrt(np.where(flat, 1.0, variances))[:, None]).T
    mean = model.sums / max(model.rows, 1)

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        points = (np.array(vectors.tolist(), float).reshape(len(vectors), len(mean)) - mean) @ scaled
        return pd.Series([[None if no else x for x, no in zip(p, flat.tolist())] for p in points.tolist()])

    return project(F.col(column).cast("array<double>"))


def identity_error(rows: DataFrame, column: str, components: int) -> float | None:
    """The largest difference between the covariance of whitened vectors and the identity; null ones don't count."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    one = rows.agg(*[F.abs(F.covar_pop(F.col(column)[i], F.col(column)[j]) - float(i == j)) for i, j in pairs] or [F.lit(None)]).first()
    return max((x for x in one if x is not None), default=None)
