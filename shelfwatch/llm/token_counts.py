"""Token counts of whole texts by merging symbols of many words at once in numpy.

A SentencePiece BPE model starts from single characters and joins the pair with
the best rank, leftmost first, until none is left.  Here a batch's new words lie in
one array, and each round joins the lowest-ranked pair of every word at the same
time; what survives is counted.  Counts of recent words are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .text import encode, slices

BLOCK_BYTES = 2 << 20
KEPT_WORDS = 300_000
SPACE = "▁"
NONE = np.iinfo(np.int64).max


class PieceCounter:
    """Counts tokens as a SentencePiece BPE model with byte fallback would give them, without begin and end."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.normalize = model.normalize
        plain = [i for i in range(model.vocab_size())
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): model.get_score(i) for i in plain}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("a piece that spans a blank can't be counted word by word")
        self.symbols = {p: n for n, p in enumerate(pieces)}
        self.ranks = {p: n for n, p in enumerate(sorted(pieces, key=lambda p: -pieces[p]))}
        # A character without a piece of its own falls back to its bytes.
        self.weights = [1] * len(self.symbols)
        for character in sorted({c for p in pieces for c in p}):
            self._symbol(character)
        found = {}
        for piece, rank in self.ranks.items():
            for cut in range(1, len(piece)):
                left, right = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = (rank, self.symbols[piece])
        self.pairs = np.array(sorted(found), np.int64)
        self.pair_rank, self.joined = np.array([found[k] for k in self.pairs.tolist()], np.int64).T
        beside = {self.symbols[a] << 32 | self.symbols[b] for piece in pieces for a, b in zip(piece, piece[1:])}
        self.beside = np.array(sorted(beside), np.int64)
        # If a symbol takes part in a better-ranked pair than made it, its word joins one pair a round.
        rank_of = np.full(len(self.symbols), -1)
        rank_of[[self.symbols[p] for p in self.ranks]] = list(self.ranks.values())
        self.single = np.zeros(len(self.symbols), bool)
        for part in (self.pairs >> 32, self.pairs & 0xFFFFFFFF):
            self.single[part[self.pair_rank < rank_of[part]]] = True
        self.known: dict[str, int] = {}

    def _symbol(self, character: str) -> int:
        number = self.symbols.get(character)
        if number is None:
            number = self.symbols[character] = len(self.symbols)
            self.weights.append(len(character.encode("utf-8")))
        return number

    def merged_lengths(self, words: list[str]) -> np.ndarray:
        """Tokens that each word ends up as."""
        out = np.zeros(len(words), np.int64)
        get, other = self.symbols.get, -1
        text = "".join(words)
        symbol = np.fromiter((get(c, other) for c in text), np.int64, len(text))
        weight = np.array(self.weights, np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        unknown = np.flatnonzero(symbol < 0)
        np.add.at(out, word[unknown], [len(text[i].encode("utf-8")) for i in unknown.tolist()])
        if not len(symbol):
            return out
        # Characters that no piece holds side by side never join, so a word falls apart between them.
        key = symbol[:-1] << 32 | symbol[1:]
        at = np.minimum(np.searchsorted(self.beside, key), len(self.beside) - 1)
        apart = (self.beside[at] != key) | (word[:-1] != word[1:])
        owner = np.concatenate([[0], np.cumsum(apart)])
        word = word[np.flatnonzero(np.diff(owner, prepend=-1))]
        while len(symbol):
            key = symbol[:-1] << 32 | symbol[1:]
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            fits = (self.pairs[at] == key) & (owner[:-1] == owner[1:]) & (symbol[:-1] >= 0) & (symbol[1:] >= 0)
            rank = np.append(np.where(fits, self.pair_rank[at], NONE), NONE)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(np.append(starts, len(owner)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            # Words without a pair are done.
            done = best == NONE
            counted = np.flatnonzero(done & (symbol >= 0))
            np.add.at(out, word[owner[counted]], weight[symbol[counted]])
            chosen = np.flatnonzero((rank == best) & ~done)
            if not len(chosen):
                break
            new = self.joined[at[chosen]]
            first = np.diff(owner[chosen], prepend=-1) != 0
            # Of pairs that overlap in a row, every second one is taken, from the left.
            begins = np.diff(chosen, prepend=-2) != 1
            place = np.arange(len(chosen))
            take = ((place - np.maximum.accumulate(np.where(begins | first, place, 0))) % 2 == 0) & (first | ~self.single[new])
            chosen, new = chosen[take], new[take]
            symbol[chosen] = new
            keep = ~done
            keep[chosen + 1] = False
            symbol, owner = symbol[keep], owner[keep]
        return out

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; a null or empty text has none."""
        parts = []
        for text in texts:
            text = self.normalize(text) if text else ""
            if f"{SPACE}{SPACE}" in text or "\0" in text:
                parts.append(re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", text))
            elif "\n" in self.symbols:
                parts.append(text.replace(SPACE, f"\0{SPACE}").split("\0"))
            else:
                parts.append(text.replace(SPACE, f"\0{SPACE}").replace("\n", "\0\n\0").split("\0"))
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        new = list({w for words in parts for w in words}.difference(self.known))
        self.known.update(zip(new, self.merged_lengths(new).tolist()))
        return [sum(map(self.known.__getitem__, words)) for words in parts]


@lru_cache(maxsize=2)
def counter(path: str) -> PieceCounter:
    """The process's counter for a model file."""
    return PieceCounter(path)


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole ``text``, counted where it lies; 0 for a null text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES):
            texts = batch.column("text").to_pylist()
            columns = [batch.column("doc_id"), pa.array([len(encode(t)) for t in texts], pa.int64()),
                       pa.array(counter(model).count(texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    schema = T.StructType([docs.schema["doc_id"]]).add("n_bytes", "long").add("n_tokens", "long")
    return docs.select("doc_id", "text").mapInArrow(count, schema)
