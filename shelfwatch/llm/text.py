"""Words and bytes of texts, shared by the corpus operators.

A word is a run of ASCII letters and digits and of anything beyond ASCII;
only A-Z are lower-cased.  In UTF-8 every byte of a character beyond ASCII is
0x80 or higher, so both rules hold byte by byte and one translation table
serves whole texts.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word bytes stay (A-Z lower-cased); every other byte becomes a blank.
WORD_BYTES = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A
    else byte if byte >= 0x80 or 0x30 <= byte <= 0x39 or 0x61 <= byte <= 0x7A
    else 0x20
    for byte in range(256)
)


def encode(text: str | None) -> bytes:
    """UTF-8 bytes of a text; a null text is empty."""
    return text.encode("utf-8") if text else b""


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, as UTF-8."""
    return encode(text).translate(WORD_BYTES).split()


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches to about ``max_bytes`` of ``column`` each; a longer single text stays whole.

    After the last one the process gives back memory that it no longer uses: Spark keeps
    Python workers for later tasks, and what each of them holds on to would add up.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes.astype(np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
        del batch
    release_memory()


def release_memory() -> None:
    """Return freed memory of Arrow's pool, and of the C library where it can, to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
