import hashlib
import random

import pytest

from shelfwatch.llm.repeated_bytes import anchored_runs, remove_repeats, without_spans


def brute(rows):
    """Every 100-byte string in order, with a set of those seen."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                gone.update(range(at, at + 100))
            seen.add(window)
        runs = sum(1 for b in gone if b - 1 not in gone)
        left = bytes(b for k, b in enumerate(data) if k not in gone)
        out[i] = (len(data), len(gone), runs, hashlib.sha256(left).hexdigest())
    return out


def texts(seed):
    draw = random.Random(seed)
    some = lambda n, letters="abcdé ": "".join(draw.choice(letters) for _ in range(n))
    shared = [some(n) for n in (99, 100, 101, 150, 400)]
    out = [None, "", "a" * 99, "a" * 100, "a" * 350, "ab " * 150, some(99), some(100)]
    for _ in range(40):
        out.append("".join(draw.choice(shared) if draw.random() < 0.4 else some(draw.randrange(120)) for _ in range(6)))
    out += [out[20], out[21], out[21], out[22][:90], out[23][7:], out[24] + out[25]]
    draw.shuffle(out)
    return list(enumerate(out))


@pytest.mark.parametrize("seed", [1, 2])
def test_removed_bytes_equal_a_set_of_all_strings(spark, seed):
    rows = texts(seed)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_bytes int").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(docs).collect()}
    assert got == brute(rows)


def test_runs_cover_every_window():
    data = random.Random(3).randbytes(3000)
    anchor, first, last = anchored_runs(data)
    assert first[0] == 0 and last[-1] == len(data) - 100 and (first[1:] == last[:-1] + 1).all()
    assert len(anchor) < 150


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "b" * 100), (1, None), (2, "b" * 100), (2, "b" * 100)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(docs).collect()) == [(0, 100), (1, 0), (2, 0), (2, 0)]
    assert remove_repeats(docs.limit(0)).count() == 0
    assert without_spans(b"abcdef", [(3, 4), (0, 2), (1, 3)]) == (b"ef", 4, 1)
