import hashlib

import pytest

from shelfwatch.llm.spot_signatures import fingerprints, length_partition, likeness, signatures

TEXTS = ["", None, "x", "ab", "!?", "the cat sat on the mat and the dog ran", "Der Hund und die Katze schlafen heute lange", "plain words only here",
         "𝒳é" * 9, "the cat sat on the mat and the dog ran"]


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_next_documents_are_found_across_ranges(spark, parts):
    rows = [(i * 7, t, 5) for i, t in enumerate(TEXTS * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int").repartition(5)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    got = {r.doc_id: r for r in fingerprints(docs).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == len(rows)
    for (i, text, _), (_, following, _) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].near_next == likeness(signatures(text), signatures(following))
    assert got[35].fingerprint == got[63].fingerprint != got[42].fingerprint


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (None, None), (1, "b")], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in fingerprints(docs).collect()) == ["1", "1", "1", "None"]
    assert fingerprints(docs.limit(0)).count() == 0
    assert [r.near_next for r in fingerprints(docs.limit(1)).collect()] == [1.0]


def test_likeness_and_its_pruning():
    long = " ".join(f"the word{i} stands here{i}" for i in range(80))
    edited = long.replace("word7 ", "other ")
    a, b = signatures(long), signatures(edited)
    assert 0.9 < likeness(a, b) < 1 and likeness(a, a[:20], 0.5) == 0 and likeness(a, b, 0.99) == 0
    assert all(length_partition(n) - length_partition(-(-n * 8 // 10)) <= 1 for n in range(1, 3000))
