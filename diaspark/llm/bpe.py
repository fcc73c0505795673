"""Byte-pair encoding of whole texts, and decoding, with a word-end vocabulary.

The vocabulary file is a ``tokenizers`` JSON file of a BPE model with a word-end suffix. Words
are encoded one by one: a contiguous array holds the rank of merging each part of the word with
the next one; the least rank is found by a scan, the boundary behind it is deleted, and the
ranks on both sides of it are refreshed. Long words keep the ranks in a heap instead, so that a
text without spaces costs no more than its length and a logarithm."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from struct import pack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from diaspark.llm.words import blocks, hashed_spans, mix

#: Kinds of characters in lower-cased Latin texts. A run of letters is a word, and so are one digit,
#: a run of other characters, and 's 't 'm 'd 're 've 'll; white space is dropped.
LETTERS, DIGITS, SPACES = "a-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be", "\t-\r \u0085\u00a0"
#: Characters outside the Latin letters above, on some of which versions of Unicode disagree, and
#: the one letter that two replace in lower case. Texts that hold one are split by the vocabulary
#: file's own rules, which is slower.
FOREIGN = re.compile("[^\0-\u017f\u2010-\u2027\u20ac]|\u0130")
#: Words of up to this many letters scan an array for the least rank; longer ones use a heap.
SCAN_PARTS = 64
#: Encoded words that a worker remembers.
CACHE_WORDS = 300_000

NEVER = 1 << 60
NONE = 0xFFFFF  # no token: pads the rows of short words


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where it is one, else the next
    free letter from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(free)) for b in range(256)]


class WordEncoder(dict):
    """Maps a word to the bytes of its int32 token ids; computes and keeps those it lacks."""

    def __init__(self, source: str):
        super().__init__()
        spec = json.loads(source)
        model = spec["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"]:
            raise ValueError("a BPE vocabulary with a word-end suffix is needed")
        ids, letters = model["vocab"], byte_letters()
        self.inner, self.last = [ids[x] for x in letters], [ids[x + model["end_of_word_suffix"]] for x in letters]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {ids[a] << 20 | ids[b]: rank << 20 | ids[a + b] for rank, (a, b) in enumerate(merges)}
        self.pairs = np.array(sorted(self.merges), np.int64)
        self.ranks = np.array([self.merges[p] for p in self.pairs.tolist()], np.int64)
        self.splitter, self.byte_of = Tokenizer.from_str(source), {x: b for b, x in enumerate(letters)}
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self.special_found = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None

    def parts(self, word: str) -> list[int]:
        """The tokens of a word's single bytes, the last one with the word-end suffix."""
        raw = word.encode()
        return [*(self.inner[b] for b in raw[:-1]), self.last[raw[-1]]]

    def __missing__(self, word: str) -> bytes:
        found = self.heap(self.parts(word))
        self[word] = out = pack(f"{len(found)}i", *found)
        return out

    def learn(self, words: list[str]) -> None:
        """Encode many words at once: short ones as rows of a rank array."""
        if len(self) + len(words) > CACHE_WORDS:
            self.clear()  # words of this batch that were known are encoded again when asked for
        short = sorted((w for w in words if len(w) <= SCAN_PARTS), key=len)
        for at in range(0, len(short), 8192):
            own = short[at : at + 8192]
            rows = [self.parts(w) for w in own]
            width = max(map(len, rows))
            for word, found in zip(own, self.scan(np.array([r + [NONE] * (width - len(r)) for r in rows], np.int64))):
                self[word] = found

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of merging two tokens, with the merged token in its low bits, or NEVER."""
        pair = left << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NEVER)

    def scan(self, parts: np.ndarray) -> list[bytes]:
        """Merge the parts of short words, one in each row and padded with NONE."""
        ranks = np.concatenate([self.rank(parts[:, :-1], parts[:, 1:]), np.full((len(parts), 1), NEVER)], axis=1)
        row = np.arange(len(parts))
        while len(row):
            at = ranks[row].argmin(1)
            least = ranks[row, at]
            row, at, least = row[least < NEVER], at[least < NEVER], least[least < NEVER]
            column = np.arange(parts.shape[1])
            behind = np.minimum(column + (column > at[:, None]), len(column) - 1)  # without the part after the merged one
            parts[row[:, None], column] = parts[row[:, None], behind]
            parts[row, -1] = NONE
            parts[row, at] = least & 0xFFFFF
            behind = np.minimum(column + (column >= at[:, None]), len(column) - 1)
            ranks[row[:, None], column] = ranks[row[:, None], behind]
            ranks[row, -1] = NEVER
            ranks[row, at] = self.rank(parts[row, at], parts[row, np.minimum(at + 1, len(column) - 1)])
            left = at > 0
            ranks[row[left], at[left] - 1] = self.rank(parts[row[left], at[left] - 1], parts[row[left], at[left]])
        flat, sizes = parts.astype(np.int32), (parts != NONE).sum(1)
        raw, width = flat.tobytes(), 4 * parts.shape[1]
        return [raw[i * width : i * width + 4 * n] for i, n in enumerate(sizes.tolist())]

    def heap(self, parts: list[int]) -> list[int]:
        """Merge the parts of a long word: the same order of merges, from a heap."""
        n = len(parts)
        after, before = [*range(1, n), -1], [-1, *range(n - 1)]
        queue = [(m, i, parts[i], parts[i + 1]) for i in range(n - 1) if (m := self.merges.get(parts[i] << 20 | parts[i + 1]))]
        heapq.heapify(queue)
        while queue:
            merged, i, left, right = heapq.heappop(queue)
            j = after[i]
            if parts[i] != left or j < 0 or parts[j] != right:
                continue  # one of the two has been merged meanwhile
            parts[i], parts[j], after[i] = merged & 0xFFFFF, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (m := self.merges.get(parts[a] << 20 | parts[b])):
                    heapq.heappush(queue, (m, a, parts[a], parts[b]))
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> bytes:
        """One text's token ids, as the bytes of an int32 array."""
        out, at = [], 0
        for m in [*self.special_found.finditer(text), None] if self.special_found else [None]:
            own = self.splitter.normalizer.normalize_str(text[at : m.start() if m else len(text)])
            pieces = self.splitter.pre_tokenizer.pre_tokenize_str(own)
            out += [self[bytes(map(self.byte_of.__getitem__, piece)).decode()] for piece, _ in pieces]
            if m:
                out.append(self.special[m[0]])
                at = m.end()
        return b"".join(out)

    def encode_all(self, texts: list[str]) -> list[bytes | np.ndarray]:
        """Every text's token ids. Texts in Latin letters are split together, and each distinct
        word among them is looked up once."""
        slow = [bool(FOREIGN.search(t) or self.special_found and self.special_found.search(t)) for t in texts]
        fast = [t for t, s in zip(texts, slow) if not s]
        words = latin_words("\n".join(fast).lower())
        self.learn([w for w in words.distinct if w not in self])
        found = [self[w] for w in words.distinct]
        sizes = np.array([len(x) // 4 for x in found], np.int64)
        ids = np.frombuffer(b"".join(found), np.int32)
        n = sizes[words.which]
        first = (np.cumsum(sizes) - sizes)[words.which]
        flat = ids[np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        ends = np.searchsorted(words.starts, np.cumsum([len(t) + 1 for t in fast]))
        own = iter(np.split(flat, np.concatenate([[0], np.cumsum(n)])[ends[:-1]]) if fast else [])
        return [self.encode(t) if s else next(own) for t, s in zip(texts, slow)]


class Words(NamedTuple):
    """Distinct words, and for every word in order which of them it is and where it starts."""

    distinct: list[str]
    which: np.ndarray
    starts: np.ndarray


def _classes() -> np.ndarray:
    """0 for white space, 1 for letters, 2 for digits, 3 for other characters."""
    table = np.full(0x2100, 3, np.uint8)
    for k, chars in enumerate((SPACES, LETTERS, DIGITS)):
        table[[c for c in range(0x250) if re.match(f"[{chars}]", chr(c))]] = k
    return table


CLASSES = _classes()
CODE_VALUES = mix(np.arange(1, 0x2101, dtype=np.uint64))


def latin_words(joined: str) -> Words:
    """The words of a lower-cased text, as the vocabulary file splits them."""
    code = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    if not len(code):
        return Words([], np.zeros(0, int), np.zeros(0, int))
    kind = CLASSES[code]
    start = kind > 0
    start[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] == 2)
    quote = np.flatnonzero(start & (code == ord("'")))
    if len(quote):  # 's 't 'm 'd 're 've 'll are words, and what follows them starts another
        ahead = np.concatenate([code, [0, 0, 0]])
        short = np.isin(ahead[quote + 1], [ord(c) for c in "stmd"])
        long = np.isin(ahead[quote + 1].astype(np.int64) << 32 | ahead[quote + 2], [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
        start[quote[short | long] + 1] = False
        after = np.concatenate([quote[short] + 2, quote[long] + 3])
        after = after[after < len(code)]
        start[after[kind[after] > 0]] = True
    end = kind > 0
    end[:-1] &= start[1:] | (kind[1:] == 0)
    a, b = np.flatnonzero(start), np.flatnonzero(end) + 1
    _, first, which = np.unique(hashed_spans(code, CODE_VALUES, a, b), return_index=True, return_inverse=True)
    return Words([joined[x:y] for x, y in zip(a[first].tolist(), b[first].tolist())], which.ravel(), a)


_encoders: dict[int, WordEncoder] = {}


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids)``: each whole text as token ids, without added special tokens.

    ``vocabulary`` is the path of the vocabulary file, read once by the driver. A null, empty
    or blank text has no tokens; the strings of special tokens in a text become those tokens;
    repeated rows are each returned; other columns are ignored."""
    with open(vocabulary, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(source.value)
        if key not in _encoders:  # a worker keeps its encoder, and the words it knows, for later tasks
            _encoders.clear()
            _encoders[key] = WordEncoder(source.value)
        encoder = _encoders[key]
        for batch in blocks(batches, 1):
            ids = [np.frombuffer(x, np.int32) if isinstance(x, bytes) else x for x in encoder.encode_all(batch.column(1).to_pylist())]
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["id", "ids"])

    texts = docs.select(F.col(id_col).cast("bigint"), F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    return texts.mapInArrow(run, "id bigint, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the tokens of its column ``ids`` joined by one
    space, as a vocabulary file without a decoder says. No ids give an empty text."""
    with open(vocabulary, encoding="utf-8") as file:
        spec = json.load(file)
    if spec.get("decoder"):
        raise ValueError("only vocabularies without a decoder are supported")
    known = {**spec["model"]["vocab"], **{t["content"]: t["id"] for t in spec["added_tokens"]}}
    names = [""] * (max(known.values()) + 1)
    for name, i in known.items():
        names[i] = name
    tokens = encoded.sparkSession.sparkContext.broadcast(names)
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(tokens.value, pa.string())
        for batch in batches:
            for piece in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                ids = piece.column(at)
                words = pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy() - ids.offsets[0].as_py(), pa.int32()), table.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays([*piece.columns, pc.binary_join(words, " ")], names=[*piece.schema.names, "decoded"])

    schema = ", ".join(f"`{n}` {t}" for n, t in encoded.dtypes)
    return encoded.mapInArrow(run, f"{schema}, decoded string")
