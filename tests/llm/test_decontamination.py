import random

import pytest

from shelfwatch.llm.decontamination import Passages, find_passages, remove_passages, without_words
from shelfwatch.llm.text import words


def brute(items, text, window=10):
    """Words hit and items found, by comparing every window with every place."""
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        parts = words(passage)
        size = min(window, len(parts))
        for start in range(len(parts) - size + 1 if parts else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == parts[start : start + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    return len(own), found, hit


def random_texts(seed, letters, count, longest):
    draw = random.Random(seed)
    return [" ".join(draw.choice(letters) for _ in range(draw.randrange(longest))) for _ in range(count)]


@pytest.mark.parametrize("seed", range(6))
def test_search_equals_comparing_every_window(seed):
    items = [(str(i), t) for i, t in enumerate(random_texts(seed, "ab" if seed % 2 else "abcdé", 12, 16))]
    texts = random_texts(seed + 100, "ab" if seed % 2 else "abcdéz", 40, 60) + [None, "", "a", "a" * 3]
    texts += [items[3][1] + " " + items[5][1], items[3][1].upper() + "! " + items[3][1]]
    for text, (n, found, spans) in zip(texts, Passages.of(items, 5).search(texts)):
        hit = {i for start, end in spans for i in range(start, end)}
        assert (n, found, hit) == brute(items, text, 5)


DOCS = "doc_id long, text string, n_chars int, found string"
PASSAGE = "one two three four five six seven eight nine ten eleven"


def test_found_items_and_spans_over_several_blocks(spark):
    docs = spark.createDataFrame(
        [(1, f"Start. {PASSAGE.title()} end", 0, "x"), (1, f"Start. {PASSAGE.title()} end", 0, "x"), (2, None, None, None),
         (None, "tiny item", 1, ""), (3, "one two three four five six seven eight nine", 1, "")], DOCS)
    benchmark = spark.createDataFrame([(7, PASSAGE), (8, "Tiny ITEM"), (9, None), (10, "...")], "item_id long, text string")
    for block_bytes in (1, 1 << 20):
        rows = {(r.doc_id, r.found.words, tuple(r.found["items"]), tuple(map(tuple, r.found.spans)))
                for r in find_passages(docs, benchmark, block_bytes=block_bytes).collect()}
        assert rows == {(1, 13, ("7",), ((1, 12),)), (2, 0, (), ()), (None, 2, ("8",), ((0, 2),)), (3, 9, (), ())}
    assert find_passages(docs, benchmark.limit(0)).where("size(found.items) > 0").count() == 0
    assert find_passages(docs.limit(0), benchmark).count() == 0


def test_passages_are_cut_and_other_texts_kept(spark):
    docs = spark.createDataFrame([(1, f"É: {PASSAGE}, end", 99, "x"), (2, "clean  text", 7, None), (3, None, None, "")], DOCS)
    benchmark = spark.createDataFrame([(7, PASSAGE)], "item_id long, text string")
    out = remove_passages(docs, benchmark)
    assert out.schema == docs.schema
    assert {tuple(r) for r in out.collect()} == {(1, "É: , end", 8, "x"), (2, "clean  text", 7, None), (3, None, None, "")}


def test_cutting_several_spans():
    assert without_words("a, b-c d.", [(0, 1), (2, 3)]) == ", b- d."
