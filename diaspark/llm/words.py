"""Words of many texts at once, as 64-bit hashes.

Texts arrive as Arrow string columns whose characters lie in one buffer. Words are found and
hashed on that buffer with numpy, so no Python object is made for a word. A word's hash is a
polynomial of its bytes, with A-Z taken as a-z; equal words always have equal hashes, and
different ones collide about once in 2**64 pairs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
#: Characters hashed at once. Sums and powers take many bytes for each.
PIECE = 1 << 16
BASE = 0x9E3779B97F4A7C15

#: Bytes that belong to words. A byte over 0x7F is part of a letter outside ASCII.
NOT_SPACE = np.array([b not in b"\x20\x09\x0a\x0b\x0c\x0d" for b in range(256)])
LETTERS_DIGITS = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
BYTE_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of BASE and of its inverse, from 0 on, modulo 2**64."""
    return _powers(max(PIECE, 1 << (n - 1).bit_length()))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def hashed_spans(codes: np.ndarray, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches ``codes[start:end]``, which are in order and don't overlap. A code counts
    with its entry in ``values``. Where a stretch lies doesn't change its hash, so long input is taken
    in pieces, which bounds the memory."""
    out, a = np.empty(len(start), np.uint64), 0
    while a < len(start):
        b = max(a + 1, int(np.searchsorted(end, start[a] + PIECE, side="right")))
        first, last = int(start[a]), int(end[b - 1])
        up, down = powers(last - first)
        total = np.zeros(last - first + 1, np.uint64)
        np.cumsum(values[codes[first:last]] * up[: last - first], out=total[1:])
        opens = start[a:b] - first
        out[a:b] = (total[end[a:b] - first] - total[opens]) * down[opens]
        a = b
    return mix(out)


def hashed_words(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the offsets of each text's words: those
    of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``. A null text has no words."""
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    first = np.zeros(len(raw) + 1, bool)  # bytes at which a text starts
    first[bounds] = True
    word = word_bytes[raw]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1] | first[1:-1]
    closes[:-1] &= ~word[1:] | first[1:-1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return hashed_spans(raw, BYTE_VALUES, start, end), np.searchsorted(start, bounds)


def blocks(batches: Iterator[pa.RecordBatch], text_column: int, most_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most_bytes`` of text, or of one row, which bounds
    the memory of what works on a whole batch."""
    for batch in batches:
        size = batch.column(text_column).cast(pa.large_string())
        if not len(batch):
            continue
        ends = np.frombuffer(size.buffers()[1], np.int64)[size.offset : size.offset + len(size) + 1]
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + most_bytes, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
