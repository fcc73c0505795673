"""Benchmark decontamination with a distributed positional inverted index.

:func:`positional_index` cuts the training documents into segments and stores, for each
segment, the sorted positions of every token. :func:`phrase_matches` looks up benchmark
phrases in every segment: it takes the postings of a phrase's rarest token, shifts them by
the token's place in the phrase, and intersects them with the shifted postings of the next
rarest tokens until a phrase fails or all its tokens agree. Segments are independent, so a
frequent token or passage never gathers in one task, and the index can be written once and
searched for any later benchmark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaspark.llm.words import LETTERS_DIGITS, blocks, hashed_words

#: Free positions between documents of a segment, so that no phrase spans two of them.
GAP = 256
#: Text in one segment.
SEGMENT_BYTES = 1 << 22

INDEX_SCHEMA = "doc_ids array<bigint>, starts array<bigint>, sizes array<int>, tokens array<bigint>, list_ends array<int>, positions array<bigint>"
MATCH_SCHEMA = "segment bigint, ordinal int, doc_id bigint, n_words bigint, n_hit bigint, items array<string>, passages array<struct<start:bigint,end:bigint>>"


def _lists(values: np.ndarray | pa.Array, ends: np.ndarray) -> pa.Array:
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.LargeListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int64()), values).cast(pa.list_(values.type))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, 1, SEGMENT_BYTES):
        words, offsets = hashed_words(batch.column(1), LETTERS_DIGITS)
        words = words.view(np.int64)
        sizes = np.diff(offsets)
        starts = offsets[:-1] + GAP * np.arange(len(sizes))
        at = np.arange(len(words)) + GAP * np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(words, kind="stable")
        words = words[order]
        last = np.flatnonzero(np.append(words[1:] != words[:-1], True)) if len(words) else np.zeros(0, np.int64)
        row = [batch.column(0), starts, sizes.astype(np.int32), words[last], (last + 1).astype(np.int32), at[order]]
        yield pa.RecordBatch.from_arrays([_lists(x, np.array([len(x)])) for x in row], names=[c.split()[0] for c in INDEX_SCHEMA.split(", ")])


def positional_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per segment of about four megabytes of text: its documents, their first
    positions and sizes in words, its distinct tokens, and each token's sorted positions.

    A null or empty text has no tokens and stays in the index with size 0; repeated rows are
    documents of their own, and so are rows without an id; other columns are ignored; an empty table gives an empty index."""

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(_segments, INDEX_SCHEMA)


class Phrases:
    """Distinct phrases of benchmark texts, as rows of token numbers padded with -1."""

    def __init__(self, items: list[tuple[str, str]], n: int):
        words, offsets = hashed_words(pa.array([t for _, t in items], pa.large_string()), LETTERS_DIGITS)
        self.tokens, words = np.unique(words.view(np.int64), return_inverse=True)
        self.items, number = np.unique(np.array([str(i) for i, _ in items], object), return_inverse=True)  # an item may come twice
        rows, owners = [], []
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            if b - a >= n:
                rows.append(np.lib.stride_tricks.sliding_window_view(words[a:b], n))
            elif b > a:
                rows.append(np.concatenate([words[a:b], np.full(n - (b - a), -1)])[None])
            owners += [number[i]] * (len(rows[-1]) if b > a else 0)
        self.rows, inverse = np.unique(np.concatenate(rows), axis=0, return_inverse=True) if rows else (np.zeros((0, n), int), np.zeros(0, int))
        pairs = np.unique(np.stack([inverse.ravel(), np.array(owners, int)], 1), axis=0)
        self.owner = pairs[:, 1]
        self.owner_ends = np.searchsorted(pairs[:, 0], np.arange(len(self.rows)), side="right")
        self.sizes = (self.rows >= 0).sum(1)

    def find(self, tokens: np.ndarray, ends: np.ndarray, positions: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that occur in a segment and the positions at which they do."""
        if not len(tokens) or not len(self.rows):
            return np.zeros(0, int), np.zeros(0, int)
        at = np.minimum(np.searchsorted(tokens, self.tokens), len(tokens) - 1)
        known = tokens[at] == self.tokens
        begins = np.concatenate([[0], ends[:-1]])[at]
        count = np.where(known, ends[at] - begins, 0)
        # postings of the phrases' tokens, ordered by token and position, as one sorted key
        pick = np.repeat(begins - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        key = (np.repeat(np.arange(len(count)), count) << 40) + positions[pick]
        first = np.concatenate([[0], np.cumsum(count)])[:-1]
        rarity = np.where(self.rows >= 0, count[self.rows], np.iinfo(np.int64).max)
        alive = np.flatnonzero(rarity.min(1) > 0)
        order = np.argsort(rarity[alive], axis=1, kind="stable")
        found: list[tuple[np.ndarray, np.ndarray]] = []
        load = np.cumsum(rarity[alive].min(1))
        for part in np.split(np.arange(len(alive)), np.searchsorted(load, np.arange(1 << 21, load[-1], 1 << 21))) if len(alive) else []:
            if not len(part):
                continue
            phrase, places = alive[part], order[part]
            rarest = self.rows[phrase, places[:, 0]]
            n = count[rarest]
            which = np.repeat(np.arange(len(part)), n)
            start = (key[np.repeat(first[rarest] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())] & ((1 << 40) - 1)) - places[which, 0]
            for k in range(1, self.rows.shape[1]):
                place = places[which, k]
                token = self.rows[phrase[which], place]
                want = (token << 40) + start + place
                near = np.minimum(np.searchsorted(key, want - slack), len(key) - 1)
                ok = (token < 0) | ((key[near] >= want - slack) & (key[near] <= want + slack))
                which, start = which[ok], start[ok]
            found.append((phrase[which], start))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def _search(phrases, slack: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p: Phrases = phrases.value
        for batch in batches:
            for i in range(len(batch)):
                segment, docs = batch.column(0)[i].as_py(), batch.column(1)[i].values  # ids may be null
                starts, sizes, tokens, ends, positions = (c[i].values.to_numpy(zero_copy_only=False) for c in batch.columns[2:])
                phrase, start = p.find(tokens, ends.astype(np.int64), positions, slack)
                start = np.maximum(start, 0)
                width = p.sizes[phrase]
                hit = np.unique(np.repeat(start - np.concatenate([[0], np.cumsum(width)[:-1]]), width) + np.arange(width.sum())) if len(start) else start
                doc = np.searchsorted(starts, hit, side="right") - 1
                inside = hit - starts[doc] < sizes[doc] if len(hit) else np.zeros(0, bool)
                hit, doc = hit[inside], doc[inside]
                n_hit = np.bincount(doc, minlength=len(docs))
                opens = np.flatnonzero(np.append(True, np.diff(hit) > 1)) if len(hit) else np.zeros(0, int)
                closes = np.append(opens[1:], len(hit)) - 1 if len(hit) else opens
                runs = pa.StructArray.from_arrays([pa.array(hit[opens] - starts[doc[opens]]), pa.array(hit[closes] - starts[doc[opens]] + 1)], ["start", "end"])
                # (document, item) pairs of the phrases found
                of = np.searchsorted(starts, start, side="right") - 1
                begin = np.concatenate([[0], p.owner_ends[:-1]])[phrase] if len(phrase) else phrase
                n = p.owner_ends[phrase] - begin if len(phrase) else phrase
                owner = p.owner[np.repeat(begin - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())] if len(phrase) else phrase
                pairs = np.unique(np.stack([np.repeat(of, n), owner], 1), axis=0).astype(int)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(docs), segment)), pa.array(np.arange(len(docs), dtype=np.int32)), docs, pa.array(sizes.astype(np.int64)), pa.array(n_hit),
                        _lists_of(pa.array(p.items[pairs[:, 1]], pa.string()), np.bincount(pairs[:, 0], minlength=len(docs))), _lists_of(runs, np.bincount(doc[opens], minlength=len(docs))),
                    ],
                    names=[c.split()[0] for c in ("segment ", "ordinal ", "doc_id ", "n_words ", "n_hit ", "items ", "passages ")],
                )

    return search


def _lists_of(values: pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def _benchmark_texts(benchmark: DataFrame, n: int, slack: int, id_col: str, text_col: str, block_chars: int) -> tuple[DataFrame, int]:
    """Ids and texts of a benchmark, and the number of blocks in which it is searched."""
    if not 0 < n + slack < GAP:
        raise ValueError(f"n + slack must be between 1 and {GAP - 1}")
    texts = benchmark.select(F.col(id_col).cast("string").alias("i"), F.coalesce(F.col(text_col), F.lit("")).alias("t"))
    return texts, 1 + (texts.agg(F.sum(F.length("t"))).first()[0] or 0) // block_chars


def _phrases(texts: DataFrame, n: int):
    return texts.sparkSession.sparkContext.broadcast(Phrases([(r.i, r.t) for r in texts.collect()], n))


def document_matches(
    docs: DataFrame, benchmark: DataFrame, n: int = 10, slack: int = 0, id_col: str = "doc_id", text_col: str = "text", block_chars: int = 8_000_000
) -> DataFrame:
    """:func:`phrase_matches` for documents whose index isn't kept; ``benchmark`` has ``item_id`` and
    ``text``. If it is one block, each segment is searched by the Python process that has just indexed
    it, so that a task holds one such process and not two."""
    texts, n_blocks = _benchmark_texts(benchmark, n, slack, "item_id", "text", block_chars)
    if n_blocks > 1:
        return phrase_matches(positional_index(docs, id_col, text_col), benchmark, n, slack, block_chars=block_chars)
    search = _search(_phrases(texts, n), slack)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["segment", *(c.split()[0] for c in INDEX_SCHEMA.split(", "))]
        return search(pa.RecordBatch.from_arrays([pa.array([i]), *x.columns], names=names) for i, x in enumerate(_segments(batches)))

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(run, MATCH_SCHEMA).drop("segment", "ordinal")


def phrase_matches(
    index: DataFrame, benchmark: DataFrame, n: int = 10, slack: int = 0, id_col: str = "item_id", text_col: str = "text", block_chars: int = 8_000_000
) -> DataFrame:
    """Per indexed document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a match),
    ``items`` (distinct ids of the benchmark items found in it) and ``passages`` (matched stretches of words).

    A benchmark text is searched as all its phrases of ``n`` words, or as one phrase if it is
    shorter; a text without words, or a null one, is never found. With ``slack`` 0 the phrase
    must occur word for word; otherwise each of its words may stand up to ``slack`` places
    from where the rarest one expects it.

    The benchmark is the query set: it is taken in blocks of at most about ``block_chars``
    characters, and each block goes to all segments. One block needs no shuffle. With more,
    each block's matches are stored in the checkpoint folder and then joined per document."""
    texts, n_blocks = _benchmark_texts(benchmark, n, slack, id_col, text_col, block_chars)
    numbered = index.withColumn("segment", F.monotonically_increasing_id())
    if n_blocks > 1:
        numbered = numbered.checkpoint()
    numbered = numbered.select("segment", *index.columns)
    parts = []
    for b in range(n_blocks):
        phrases = _phrases(texts.where(F.pmod(F.xxhash64("i", "t"), F.lit(n_blocks)) == b), n)
        found = numbered.mapInArrow(_search(phrases, slack), MATCH_SCHEMA)
        if n_blocks > 1:
            found = found.checkpoint()
            phrases.destroy()
        parts.append(found)
    if n_blocks == 1:
        return parts[0].drop("segment", "ordinal")
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    merged = every.groupBy("segment", "ordinal").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"), F.array_sort(F.flatten(F.collect_list("passages"))).alias("found"),
    )
    joined = F.expr(
        "aggregate(found, cast(array() as array<struct<start:bigint,end:bigint>>), (a, x) -> if(size(a) > 0 and element_at(a, -1).end >= x.start,"
        " concat(slice(a, 1, size(a) - 1), array(named_struct('start', element_at(a, -1).start, 'end', greatest(element_at(a, -1).end, x.end)))), concat(a, array(x))))"
    )
    return merged.select("doc_id", "n_words", joined.alias("passages"), "items").select(
        "doc_id", "n_words", F.expr("aggregate(passages, 0L, (a, x) -> a + x.end - x.start)").alias("n_hit"), "items", "passages"
    )
