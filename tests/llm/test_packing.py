import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwatch.llm.packing import IdEncoder, pack, piece_lengths, plan_sequences

PATH = str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
ODD = [None, "", " ", "a", " a", "a ", "a  b", "a \n b", "x\n\ny", "tab\tb", "nul\0 x", "it's we'll  ", "a b<|endoftext|> c",
       "é ü 　z", "one\nTwo, three.\nFour", "123 4x5 #!? a\x1cb \x1c c", "a b c", "﻿a b"]


def test_ids_are_the_tokenizers():
    expected = Tokenizer.from_file(PATH).encode_batch([t or "" for t in ODD], add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in IdEncoder(PATH).encode(ODD)] == [e.ids for e in expected]


def test_piece_lengths():
    assert [piece_lengths(n, 4) for n in (1, 4, 5, 8, 9)] == [[1], [4], [1, 4], [4, 4], [1, 4, 4]]


@pytest.mark.parametrize("seed", range(8))
def test_plan_places_every_piece_in_few_sequences(seed):
    draw = random.Random(seed)
    counts = Counter(draw.randrange(1, 1 + draw.choice((5, 30, 100))) for _ in range(draw.choice((1, 50, 5000))))
    groups = plan_sequences(counts, 100)
    placed = Counter()
    for content, n in groups:
        assert n > 0 and sum(length * times for length, times in content) <= 100
        assert sum(times for length, times in content if 3 * length > 100) <= 2
        placed.update({length: 0 for length, _ in content})
        for length, times in content:
            placed[length] += times * n
    assert placed == counts
    least = max(-(-sum(x * n for x, n in counts.items()) // 100), sum(n for x, n in counts.items() if x > 50))
    assert sum(n for _, n in groups) <= 1.05 * least + 1
    assert len(groups) < 500


def test_pieces_fill_sequences_without_gaps(spark):
    draw = random.Random(3)
    texts = ODD + ["word " * draw.randrange(60) for _ in range(300)] + ["hot copy of one text"] * 200
    rows = [(i if i % 50 else None, t, -1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(7)
    out = pack(docs, PATH, capacity=32).collect()
    tokenizer = Tokenizer.from_file(PATH)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t, _ in rows if i is not None}
    by_sequence, total = defaultdict(list), 0
    for r in out:
        by_sequence[r.sequence_id].append((r.offset, r.length))
        total += r.length
        if r.doc_id is not None:
            own = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
            assert len(own) == r.length and r.ids_crc32 == zlib.crc32(own.tobytes())
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 32
    assert total == sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)
    assert pack(docs.limit(0), PATH).count() == 0
