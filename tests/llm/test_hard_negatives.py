import numpy as np
from pyspark.sql import functions as F

from shelfwatch.llm.hard_negatives import hard_negatives
from shelfwatch.llm.queries import embedding_hard_negatives


def _expected(rows, anchors, positives, negatives, least, most):
    """Every pair compared."""
    out = []
    for a, label, vector in rows:
        if not anchors(a):
            continue
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != a)
        for minus, p, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and least * -minus <= 100 * -s[0] <= most * -minus][:negatives]
            out += [(a, p, rank, n, -minus, -score) for rank, (score, n, _) in enumerate(inside, 1)]
    return sorted(out)


def test_equals_comparing_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.integers(-9, 9, size=(4, 20))
    labels = draw.integers(0, 4, size=600)
    vectors = centres[labels] + draw.integers(-12, 12, size=(600, 20))
    vectors[200:260] = vectors[200]  # ties
    rows = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors))]
    odd = [(600, None, [1] * 20), (605, 1, None), (610, 1, [None] * 20), (615, 1, [2]), (None, 1, [1] * 20), (0, 9, [1] * 20), rows[5]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, vector array<int>, score string").repartition(5)
    got = hard_negatives(table, F.col("vec_id") % 5 == 0, positives=4, negatives=2, least=40, most=90, block_anchors=50)
    assert sorted(tuple(map(int, r)) for r in got.collect()) == _expected(rows, lambda i: i % 5 == 0, 4, 2, 40, 90)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_query_rounds_and_relabels(spark, tmp_path):
    draw = np.random.default_rng(4)
    rows = [(i, draw.normal(0.1, 0.3, size=16).astype("float32").tolist(), int(draw.integers(0, 10))) for i in range(300)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    exact = [(i, (label + 1) % 10 if i % 7 == 0 else label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label in rows]
    got = embedding_hard_negatives(spark, str(tmp_path)).collect()
    assert got and sorted(map(tuple, got)) == _expected(exact, lambda i: i % 50 == 0, 5, 3, 50, 95)
