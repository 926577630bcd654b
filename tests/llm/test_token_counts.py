import os
import random
import time
from pathlib import Path

from sentencepiece import SentencePieceProcessor

from shelfwatch.llm.token_counts import PieceCounter, count_tokens

PATH = str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model")


def odd_texts():
    draw = random.Random(4)
    letters = ["a", "b", "the", "er", "in", " ", " ", "  ", "\n", ".", "é", "ß", "中", "語", "🙂", "1", "\t", "\0", "▁", "s", "m", "e", "<s>", "　"]
    texts = ["".join(draw.choices(letters, k=draw.randrange(60))) for _ in range(1500)]
    words = "members remembering internationalization unbelievable characteristically mississippi banana".split()
    return texts + [" ".join(draw.choices(words, k=5)) for _ in range(30)] + ["a" * 3000, "ab" * 999, "e" * 7, " ", "\n", "x" * 50 + "\n\n y", "", "日本語テキスト"]


def test_counts_are_the_librarys():
    texts = odd_texts()
    expected = [len(ids) for ids in SentencePieceProcessor(model_file=PATH).encode(texts)]
    assert PieceCounter(PATH).count(texts) == expected


def test_every_row_is_counted(spark):
    docs = spark.createDataFrame([(1, "héllo", "x"), (None, None, None), (1, "héllo", "x"), (2, "", "")], "doc_id long, text string, n_tokens string")
    rows = sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in count_tokens(docs, PATH).collect())
    tokens = len(SentencePieceProcessor(model_file=PATH).encode("héllo"))
    assert rows == [(0, 0, 0), (1, 6, tokens), (1, 6, tokens), (2, 0, 0)]
    assert count_tokens(docs.limit(0), PATH).count() == 0


def test_long_texts_without_blanks():
    """Made-up Chinese, encoded data and one long word: right, and four times the text takes nowhere near 16 times as long."""
    draw = random.Random(8)
    encoded = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    library = SentencePieceProcessor(model_file=PATH)
    for alphabet in ["".join(map(chr, range(0x4E00, 0x5200))), encoded, encoded[26:52]]:
        seconds = []
        for length in (10_000, 40_000):
            text, counter = "".join(draw.choices(alphabet, k=length)), PieceCounter(PATH)
            begin = time.monotonic()
            assert counter.count([text]) == [len(library.encode(text))]
            seconds.append(time.monotonic() - begin)
        assert seconds[1] < 8 * max(seconds[0], 0.1)
