"""Byte-level byte-pair encoding of whole texts, and decoding, by reduction over a tree.

A split pattern cuts a text into pieces, which are encoded one by one. A piece is cut into halves
down to leaves of a few bytes. Leaves are merged directly: the adjacent pair whose union has the
least rank first, and the leftmost of equal ones. Two encoded neighbours are joined by encoding a
window around their boundary again, and the window grows on a side until its outermost token and
the token outside it *hold*: encoded together, they give these two tokens again.

Then all tokens outside the window are final. If every two adjacent tokens of a sequence hold, no
merge can cross any boundary: the first one to do so would join two neighbours whose bytes have
gone through the same merges as when they are encoded alone, so it would happen there too. Hence
the joined sequence is the encoding of the whole piece, and joining is associative."""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaspark.llm.words import blocks

#: Pieces up to this many bytes are merged without a tree.
LEAF_BYTES = 16
#: Encoded pieces that a worker remembers, and their greatest length in characters.
CACHE_PIECES, CACHE_CHARS = 300_000, 40
#: Tokens that one node of the decoding tree joins directly.
LEAF_TOKENS = 4096

NEVER = 1 << 60


def split_pattern(letters: str = r"\p{L}", digits: str = r"\p{N}") -> str:
    """Pieces of a text: English contractions, then runs of letters, of digits and of other
    characters, each with one leading space at most, then white space."""
    return rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^\s{letters}{digits}]+|\s+(?!\S)|\s+"


def _ranges(chars: str) -> str:
    """Ascending characters as ranges for a character class."""
    code = np.frombuffer(chars.encode("utf-32-le"), np.uint32).astype(int)
    first = np.flatnonzero(np.diff(code, prepend=-1) != 1)
    last = np.append(first[1:], len(code)) - 1
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(code[first], code[last]))


class Splitter:
    """Cuts texts into pieces. Letters and digits are those of the Unicode tables of ``tiktoken``;
    texts with characters that only the newer tables of ``regex`` know take a slower pattern."""

    def __init__(self) -> None:
        every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
        single = {bytes([b]): b for b in range(256)}
        known, newer = [], ""
        for kind in (r"\p{L}+", r"\p{N}+"):
            found = bytes(tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=single, special_tokens={}).encode_ordinary(every)).decode()
            known.append(_ranges(found))
            newer += "".join(sorted(set("".join(regex.findall(kind, every))) ^ set(found)))
        self.usual, self.exact = regex.compile(split_pattern()), regex.compile(split_pattern(*known))
        self.newer = regex.compile(f"[{_ranges(''.join(sorted(newer)))}]") if newer else None
        self.suspect = re.compile(f"[{min(newer, default=chr(0))}-{chr(0x10FFFF)}]")  # a quick first look

    def __call__(self, text: str) -> list[str]:
        rare = self.newer and self.suspect.search(text) and self.newer.search(text)
        return (self.exact if rare else self.usual).findall(text)


class TreeEncoder(dict):
    """Maps a piece to its token ids as little-endian 32-bit integers, and remembers short ones."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        tokens = [raw] if raw in self.ranks else self.reduce(raw)  # a piece that is a token stays whole
        out = np.array([self.ranks[t] for t in tokens], "<u4").tobytes()
        if len(piece) <= CACHE_CHARS:
            if len(self) >= CACHE_PIECES:
                self.clear()
            self[piece] = out
        return out

    def reduce(self, raw: bytes) -> list[bytes]:
        """The tokens of some bytes: those of both halves, joined."""
        if len(raw) <= LEAF_BYTES:
            return self.merge(raw)
        half = len(raw) // 2
        return self.join(self.reduce(raw[:half]), self.reduce(raw[half:]))

    def merge(self, raw: bytes) -> list[bytes]:
        """The tokens of a leaf or a window: merge the pair of least rank until none is left."""
        ranks, n = self.ranks, len(raw)
        end = list(range(1, n + 1))  # of the part that starts here
        start = list(range(-1, n))  # of the part before the one that starts here
        queue = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(raw[i : i + 2], NEVER)) < NEVER]
        heapq.heapify(queue)
        while queue:
            _, i, j = heapq.heappop(queue)
            middle = end[i]
            if not i < middle < j or end[middle] != j:
                continue  # one of the two parts has been merged meanwhile
            end[i], end[middle] = j, 0
            if j < n:
                start[j] = i
                if (r := ranks.get(raw[i : end[j]], NEVER)) < NEVER:
                    heapq.heappush(queue, (r, i, end[j]))
            if i and (r := ranks.get(raw[start[i] : j], NEVER)) < NEVER:
                heapq.heappush(queue, (r, start[i], j))
        out, i = [], 0
        while i < n:
            out.append(raw[i : end[i]])
            i = end[i]
        return out

    def holds(self, left: bytes, right: bytes) -> bool:
        """Whether two adjacent tokens stay as they are when they are encoded together."""
        return self.merge(left + right) == [left, right]

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The tokens of two encoded neighbours; ``left`` is extended."""
        before = after = 1  # tokens of each side that the window takes
        while True:
            window = self.merge(b"".join(left[-before:] + right[:after]))
            open_left = before < len(left) and not self.holds(left[-before - 1], window[0])
            open_right = after < len(right) and not self.holds(window[-1], right[after])
            if not open_left and not open_right:
                left[-before:] = window
                left += right[after:]
                return left
            before = min(len(left), before * 2) if open_left else before
            after = min(len(right), after * 2) if open_right else after


def read_ranks(source: bytes) -> dict[bytes, int]:
    """The contents of a rank file: one line for each token with its bytes in base64 and its
    rank, which is its id."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, source.splitlines()))}
    if not all(bytes([b]) in ranks for b in range(256)):
        raise ValueError("the rank file must hold every single byte")
    return ranks


@lru_cache(maxsize=1)
def _encoder(source: bytes) -> tuple[Splitter, TreeEncoder]:
    """A worker keeps its encoder, and the pieces it knows, for later tasks."""
    return Splitter(), TreeEncoder(read_ranks(source))


def _shared(df: DataFrame, path: str) -> Broadcast:
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids)``: the token ids of each whole text as little-endian unsigned 32-bit
    integers, the form that training jobs map into memory.

    ``ranks`` is the path of the rank file, read by the driver. A null or empty text has no tokens,
    strings of special tokens are ordinary text, repeated rows and rows with a null id are each
    returned, other columns are ignored."""
    source = _shared(docs, ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, encoder = _encoder(source.value)
        for batch in blocks(batches, 1):
            ids = [b"".join(map(encoder.__getitem__, split(text))) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["id", "ids"])

    texts = docs.select(F.col(id_col).cast("bigint"), F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    return texts.mapInArrow(run, "id bigint, ids binary").withColumnRenamed("id", id_col)


def joined(tokens: list[bytes]) -> bytes:
    """The bytes of some tokens: those of both halves, one after the other."""
    if len(tokens) <= LEAF_TOKENS:
        return b"".join(tokens)
    half = len(tokens) // 2
    return joined(tokens[:half]) + joined(tokens[half:])


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes of the tokens in its column ``ids``. They
    are the text in UTF-8 if ``ids`` is a whole text. No ids give no bytes, null ids give null."""
    source, at = _shared(encoded, ranks), encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(source.value)
        token = np.empty(max(ranks.values()) + 1, object)
        token[list(ranks.values())] = list(ranks)
        for batch in batches:
            texts = [raw and joined(token[np.frombuffer(raw, "<u4")].tolist()) for raw in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{n}` {t}" for n, t in encoded.dtypes)
    return encoded.mapInArrow(run, f"{schema}, decoded binary")
