import numpy as np
import pytest

from shelfwatch.llm.queries import whitened_embeddings
from shelfwatch.llm.whitening import fit, identity_error, principal_directions, whitened


def _triangular(x):
    return np.linalg.qr(np.atleast_2d(x), mode="r")


def _cases():
    draw = np.random.default_rng(5)
    for n in (1, 2, 3, 8, 64):
        yield f"random {n}", _triangular(draw.normal(size=(3 * n, n)))
    yield "equal", np.eye(10)
    yield "zero", np.zeros((5, 5))
    yield "partly zero", np.diag([1.0, 2, 0, 0, 5])
    yield "repeated columns", _triangular(np.repeat(draw.normal(size=(90, 4)), 4, axis=1))
    yield "falling", _triangular(draw.normal(size=(90, 20)) * 10.0 ** -np.arange(20))
    yield "rising", _triangular(draw.normal(size=(90, 20)) * 10.0 ** np.arange(20))
    turn = [np.linalg.qr(draw.normal(size=(50, 50)))[0] for _ in range(2)]
    yield "two values", _triangular(turn[0] @ np.diag([1.0] * 25 + [2.0] * 25) @ turn[1])


@pytest.mark.parametrize("name,r", list(_cases()), ids=lambda x: x if isinstance(x, str) else "")
def test_directions_are_eigenvectors(name, r):
    values, directions = principal_directions(r, len(r))
    scale = max(1.0, values.max())
    assert np.allclose(values / scale, np.linalg.svd(r, compute_uv=False) ** 2 / scale, atol=1e-13)
    assert np.allclose(directions @ directions.T, np.eye(len(r)), atol=1e-12)
    assert np.allclose(directions.T * values @ directions / scale, r.T @ r / scale, atol=1e-12)


def test_small_singular_values_keep_their_digits():
    r = np.diag(10.0 ** -np.arange(12.0)) + np.diag(10.0 ** -np.arange(1.0, 12), 1) * 0.5
    values, _ = principal_directions(r, 1)
    # The inverse of a graded matrix has its small values on top, where they are computed accurately.
    assert values[-1] == pytest.approx(1 / np.linalg.norm(np.linalg.inv(r), 2) ** 2, rel=1e-10)


def test_whitened_vectors_are_uncorrelated(spark):
    draw = np.random.default_rng(1)
    points = draw.normal(size=(400, 6)) @ draw.normal(size=(6, 6)) + 1e5
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([*points.tolist(), *odd])], "vec_id long, v array<double>").repartition(7)
    model = fit(rows, "v", fan=2)
    assert model.rows == 400 and np.allclose(model.sums, points.sum(axis=0))
    assert np.allclose(model.variances, np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1])
    out = rows.where("vec_id < 400").withColumn("w", whitened("v", model))
    got = np.array([r.w for r in out.collect()])
    assert np.allclose(np.cov(got.T, bias=True), np.eye(6), atol=1e-9)
    assert identity_error(out, "w", 6) < 1e-9


def test_vectors_that_do_not_vary(spark):
    rows = spark.createDataFrame([([1.0, 2.0],), ([3.0, 2.0],)], "v array<double>")
    model = fit(rows, "v")
    assert sorted(abs(r.w[0]) for r in rows.select(whitened("v", model).alias("w")).collect()) == pytest.approx([1, 1])
    assert {r.w[1] for r in rows.select(whitened("v", model).alias("w")).collect()} == {None}
    empty = fit(rows.limit(0), "v")
    assert empty.rows == 0 and rows.limit(0).select(whitened("v", empty)).count() == 0


def test_query_columns(spark, tmp_path):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(50, 4)).astype("float32")
    data = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(50, None, 1), (51, [None] * 4, 1)]
    spark.createDataFrame(data, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    out = whitened_embeddings(spark, str(tmp_path), components=3).collect()
    x = np.floor(1024 * vectors.astype(float)).astype(int) + 100000
    covariance = np.cov(x.T.astype(float), bias=True)
    values, axes = np.linalg.eigh(covariance)
    assert len(out) == 150 and {r.n for r in out} == {50}
    assert {r.vec_id: r.deviation for r in out} == {i: int(((50 * v - x.sum(axis=0)) ** 2).sum()) for i, v in enumerate(x)}
    for component in (1, 2, 3):
        own = sorted((r.vec_id, r.whitened, r.explained) for r in out if r.component == component)
        expected = (x - x.mean(axis=0)) @ axes[:, -component] / np.sqrt(values[-component])
        assert np.allclose(np.abs([w for _, w, _ in own]), np.abs(expected))
        assert own[0][2] == pytest.approx(values[-component] / values.sum())
    assert max(r.identity_error for r in out) < 1e-9
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "none" / "embeddings.parquet"))
    assert whitened_embeddings(spark, str(tmp_path / "none")).count() == 0
