import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwatch.llm.mixing import mix, numbered, round_copies, source_targets
from shelfwatch.llm.queries import mixed_documents


def test_numbers_follow_the_order(spark):
    values = [random.Random(1).randrange(50) for _ in range(500)] + [None] * 3
    rows = spark.createDataFrame([(v, "x") for v in values], "v int, number_of string").repartition(9)
    got = sorted((r.number, r.v) for r in numbered(rows, F.asc_nulls_last("v")).collect())
    assert got == list(enumerate(sorted(values, key=lambda v: (v is None, v or 0))))


def test_targets_stop_at_a_multiple_of_the_size(spark):
    rows = spark.createDataFrame([("a", 10, 3), ("b", 100, 1), ("c", 90, 2)], "source string, source_size long, weight int")
    got = {r.source: r.target for r in source_targets(rows, 1.5, 2.0).collect()}
    # 300 in all: a takes 20, c 180 (a third of 280 each for one part), b the other 100.
    assert got == pytest.approx({"a": 20, "b": 100, "c": 180})
    assert {r.target for r in source_targets(rows, 3.0, 2.0).collect()} == {20.0, 200.0, 180.0}
    assert source_targets(rows.limit(0), 1.5, 2.0).count() == 0


def _documents():
    draw = random.Random(7)
    sizes = [int(draw.lognormvariate(5, 1)) for _ in range(3000)]
    # A third of all rows in one source, a null one, sizes that are missing or 0, and a very long document.
    rows = [(i, "hot" if i % 3 == 0 else None if i % 50 == 1 else f"s{i % 4}", n) for i, n in enumerate(sizes)]
    return [*rows, (3000, "hot", 50000), (3001, "s1", None), (3002, "s1", 0), (3003, "lone", 40)]


def test_mix_meets_its_targets(spark):
    data = _documents()
    docs = spark.createDataFrame([(*r, -1) for r in data], "doc_id long, source string, size long, target int").repartition(5)
    weights = spark.createDataFrame([("hot", 1), (None, 2), ("s0", 1), ("s1", 3), ("s2", 1), ("s3", 2), ("lone", 1)], "source string, weight int")
    out = mix(docs, weights, share=0.8, most=2.0, fan=8).collect()
    assert sorted(r.doc_id for r in out) == [r[0] for r in data]
    taken, largest, target = defaultdict(int), defaultdict(int), {}
    for r in out:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        largest[r.source] = max(largest[r.source], r.size)
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(0.8 * sum(r.size for r in out))
    for source, words in taken.items():
        assert abs(words - target[source]) <= largest[source] / 2 + 1
    again = mix(docs.repartition(3), weights, share=0.8, most=2.0, fan=8).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in out)
    assert mix(docs.limit(0), weights).count() == 0


def test_rounding_favours_no_document(spark):
    rows = spark.createDataFrame([(i, str(run), 1 + i, 0.3) for run in range(400) for i in range(12)], "doc_id long, source string, size long, rest double")
    out = round_copies(rows.withColumn("doc_id", F.col("doc_id") + 100 * F.col("source").cast("int")), fan=4)
    shares = {r.i: r.share for r in out.groupBy((F.col("doc_id") % 100).alias("i")).agg(F.avg("up").alias("share")).collect()}
    # Four standard deviations of 400 draws; the smallest documents take up the last remainder.
    assert all(abs(share - 0.3) < 0.1 for i, share in shares.items() if i > 3)


def test_query_counts_words(spark, tmp_path):
    texts = [("b", "one two\x0bthree"), ("a", None), ("a", "x " * 30), (None, "y z"), ("b", " "), ("c", "w " * 10)]
    spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(texts)], "doc_id long, source string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    out = {r.doc_id: r for r in mixed_documents(spark, str(tmp_path)).collect()}
    assert [out[i].size for i in range(6)] == [3, 0, 30, 1, 0, 10]
    # 66 of 44 words, weights a 3, b 1, c 2, null 3: b, c and null stop at twice their size and a takes the rest.
    assert [out[i].target for i in (0, 2, 3, 5)] == pytest.approx([6, 38, 2, 20])
    assert [out[i].taken for i in (0, 3, 5)] == [6, 2, 20] and out[2].taken in (30, 60)
