"""Similarity join of documents on their word n-grams, by token-group matrix.

Documents whose sets of n-grams reach a Jaccard similarity are linked. The join never forms
all pairs of similar documents; it keeps just enough links to connect each component.

1. *Sets.* Equal sets are one node from here on, so exact copies cost nothing.
2. *Rest.* A linked set shares most of its n-grams. One that has more n-grams of its own than a
   link allows is linked with none and leaves, which most documents do. Without them, passages that
   many documents share can't string unlike ones together.
3. *Families.* Sets over the threshold differ in at most ``k`` n-grams, so of ``k + 1`` parts
   into which n-grams are dealt by hash, at least one is the same in both. Sets with an equal
   part are put in one family (connected components). No link crosses two families, and a
   passage shared by many unlike documents joins none of them.
4. *Token-group matrix.* Inside a family, similar sets are sorted into groups, and each
   group's union of n-grams is stored. A set can only be linked with a member of a group if
   the union holds enough of its n-grams; only such groups are opened and compared exactly.
   A large family is split into blocks, and pairs of blocks go to different tasks.
5. The links found connect the nodes to the final components."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaspark.llm.components import components
from diaspark.llm.words import NOT_SPACE, blocks, hashed_words, mix

#: Ratio of the largest to the smallest set size in one size class.
CLASS_RATIO = 1.5
#: Sets in one group of the token-group matrix.
GROUP = 64


def gram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-gram hashes, sorted, and their offsets. A text of fewer than
    ``n`` words, but not none, has its whole sequence as its only n-gram."""
    words, offsets = hashed_words(texts, NOT_SPACE)
    sizes = np.diff(offsets)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    gram = np.zeros(len(words), np.uint64)
    left = np.repeat(offsets[1:], sizes) - np.arange(len(words))  # words from here to the end
    for k in range(n):
        ahead = left > k
        gram[ahead] = mix(gram[ahead] * np.uint64(0x9E3779B97F4A7C15) + words[np.flatnonzero(ahead) + k] + np.uint64(k + 1))
    keep = (left >= n) | ((np.repeat(sizes, sizes) < n) & (left == np.repeat(sizes, sizes)))
    doc, gram = doc[keep], gram[keep]
    ends = np.searchsorted(doc, np.arange(len(sizes)), side="right")
    parts, out = [], np.zeros(len(sizes) + 1, np.int64)
    for i, (a, b) in enumerate(zip(np.concatenate([[0], ends[:-1]]), ends)):
        own = gram[a:b].copy()
        own.sort()
        parts.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
        out[i + 1] = out[i] + len(parts[-1])
    return np.concatenate(parts) if parts else gram, out


def _signatures(grams: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Hashes of which two sets over the threshold share at least one."""
    n, found = len(grams), []
    most = (1 - threshold) / (1 + threshold)  # of both sizes together, in n-grams that differ
    c = int(np.floor(np.log(n) / np.log(CLASS_RATIO) + 1e-9))
    for size_class in range(c, c + 2 + math.ceil(math.log(1 / threshold) / math.log(CLASS_RATIO))):
        upper = CLASS_RATIO ** (size_class + 1)
        if size_class > c and n < threshold * Fraction(CLASS_RATIO**size_class) * Fraction(999, 1000):
            break  # too small for a link with this class
        differ = int(most * Fraction(2 * upper))
        if differ == 0:
            continue  # only equal sets are linked
        # parts beyond need, so that empty ones, which unlike sets share, can be left out
        fewest = float(threshold) * CLASS_RATIO**size_class
        spare = 2 + math.ceil(3 * differ * math.exp(-fewest / (differ + 1))) if differ >= 6 else 0
        m = differ + 1 + spare
        part = (grams % np.uint64(m)).astype(np.int64)
        total, count = np.zeros(m, np.uint64), np.bincount(part, minlength=m)
        np.add.at(total, part, mix(grams + np.uint64(size_class + 1)))
        signature = mix(total + np.arange(m, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size_class + 1))
        found.append(signature[count > 0] if (count == 0).sum() <= spare else signature)
    return np.concatenate(found) if found else grams[:0]


def set_node(grams: np.ndarray) -> int:
    """A 64-bit hash of a whole set of n-grams."""
    return int(mix(np.array([mix(grams).sum() + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def _hashed_sets(texts: DataFrame, n: int) -> DataFrame:
    """``id``, ``size`` and ``node`` (hash of the whole set) of each text's set."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1):
            grams, offsets = gram_sets(batch.column(1), n)
            nodes = [set_node(grams[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(offsets)), pa.array(nodes, pa.int64())], names=["id", "size", "node"])

    return texts.mapInArrow(build, "id bigint, size bigint, node bigint")


def own_grams(texts: DataFrame, n: int) -> DataFrame:
    """``(node, own, blocks)``: how many n-grams of a set no other set has, summed over the blocks of
    texts that hold the set. Only every second n-gram is looked at, so there may be more.

    A block asks about each n-gram for two of its sets at most: if it holds more, they all know that
    the n-gram isn't their own. So one that a third of all texts share makes two rows a block."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1):
            grams, offsets = gram_sets(batch.column(1), n)
            sets = {set_node(s): s for a, b in zip(offsets[:-1], offsets[1:]) if len(s := grams[a:b])}
            if not sets:
                continue
            nodes, sizes = np.array(list(sets), np.int64), [len(s) for s in sets.values()]
            gram, which = np.concatenate(list(sets.values())), np.repeat(np.arange(len(nodes)), sizes)
            half = gram & np.uint64(1) == 0
            gram, which = gram[half], which[half]
            order = np.argsort(gram, kind="stable")
            gram, which = gram[order], which[order]
            asked = np.append([True, True], gram[2:] != gram[:-2])[: len(gram)]
            gram, which = gram[asked], which[asked]
            # and a row for each set with the number of its questions, under an odd n-gram, which no question has
            total = np.bincount(which, minlength=len(nodes))
            columns = (np.append(gram, mix(nodes.view(np.uint64)) | np.uint64(1)).view(np.int64), np.append(nodes[which], nodes), np.append(np.zeros(len(gram), np.int32), total + 1))
            yield pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2].astype(np.int32))], names=["gram", "node", "asked"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count questions, and take off those about n-grams that several sets have."""
        shared, left = None, [np.zeros(0, np.int64)] * 2  # the last n-gram if it is shared, or else its rows
        for batch in batches:
            gram, node, asked = (c.to_numpy() for c in batch.columns)
            sums = asked > 0
            yield counted(node[sums], asked[sums] - 1, np.ones(sums.sum(), np.int64))
            gram, node = np.append(left[0], gram[~sums]), np.append(left[1], node[~sums])
            if not len(gram):
                continue
            first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
            size = np.diff(np.append(first, len(gram)))
            several = (np.minimum.reduceat(node, first) != np.maximum.reduceat(node, first)) | (gram[first] == shared)
            shared, left = (gram[-1], [gram[:0], node[:0]]) if several[-1] else (None, [gram[first[-1] :], node[first[-1] :]])
            taken = node[np.repeat(several, size)]
            yield counted(taken, np.full(len(taken), -1), np.zeros(len(taken), np.int64))

    def counted(node: np.ndarray, own: np.ndarray, n_blocks: np.ndarray) -> pa.RecordBatch:
        nodes, which = np.unique(node, return_inverse=True)
        sums = [np.bincount(which.ravel(), weights=w, minlength=len(nodes)).astype(np.int64) for w in (own, n_blocks)]
        return pa.RecordBatch.from_arrays([pa.array(nodes), *map(pa.array, sums)], names=["node", "own", "blocks"])

    asked = texts.mapInArrow(ask, "gram bigint, node bigint, asked int").repartition("gram").sortWithinPartitions("gram")
    return asked.mapInArrow(answer, "node bigint, own bigint, blocks bigint").groupBy("node").agg(F.sum("own").alias("own"), F.sum("blocks").alias("blocks"))


def _candidates(texts: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes with an equal signature.

    Each block of texts first links its own nodes and sends on one of them for a signature, so a
    signature that a third of all texts share has no more rows than there are blocks. Signatures
    are shuffled once and read in order, which needs no memory for those that are frequent."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1):
            grams, offsets = gram_sets(batch.column(1), n)
            own = {set_node(s): _signatures(s, threshold) for a, b in zip(offsets[:-1], offsets[1:]) if len(s := grams[a:b])}
            if not own:
                continue
            signature = np.concatenate(list(own.values()))
            node = np.repeat(np.array(list(own), np.int64), [len(s) for s in own.values()])
            order = np.argsort(signature, kind="stable")
            signature, node = signature[order], node[order]
            first = np.append(True, signature[1:] != signature[:-1])[: len(signature)]
            head = node[np.flatnonzero(first)[np.cumsum(first) - 1]]
            links = np.unique(np.stack([node, head], 1)[node != head], axis=0)
            # a link inside the block goes on as a signature that only its two nodes have
            name = mix(mix(links[:, 0].view(np.uint64)) + links[:, 1].view(np.uint64))
            signature = np.concatenate([signature[first], name, name]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(signature), pa.array(np.concatenate([node[first], links[:, 0], links[:, 1]]))], names=["signature", "node"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = head = None  # the signature that the batch before ended with, and its first node
        for batch in batches:
            if not len(batch):
                continue
            signature, node = (c.to_numpy() for c in batch.columns)
            first = np.append(signature[0] != last, signature[1:] != signature[:-1])
            heads = np.append(node[0] if head is None else head, node[first])[np.cumsum(first)]
            last, head = signature[-1], heads[-1]
            links = np.unique(np.stack([node, heads], 1)[node != heads], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    dealt = texts.mapInArrow(deal, "signature bigint, node bigint")
    return dealt.repartition("signature").sortWithinPartitions("signature").mapInArrow(meet, "a bigint, b bigint")


def linked(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label of each set; sets have the same label exactly if links connect them."""
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort((sizes, [s[0] for s in sets]))  # alike sets often share their least hash
    values, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    flat, size = flat.ravel(), sizes[order]
    ends = np.cumsum(size)
    owner = np.repeat(np.arange(len(size)), size)
    root = np.arange(len(size))
    least = np.array([-(-threshold.numerator * int(s) // threshold.denominator) for s in size])
    place = np.full(len(values), -1)
    for a in range(0, len(size), GROUP):
        b = min(a + GROUP, len(size))
        inside = flat[ends[a] - size[a] : ends[b - 1]]
        union = np.unique(inside)  # this group's row of the token-group matrix
        place[union] = np.arange(len(union))
        tail = slice(ends[a] - size[a], None)  # earlier sets have been compared with this group
        column = place[flat[tail]]
        overlap = np.bincount(owner[tail][column >= 0], minlength=len(size))
        fits = (overlap >= least) & (size * threshold.denominator >= size[a:b].min() * threshold.numerator) & (size * threshold.numerator <= size[a:b].max() * threshold.denominator)
        fits[:a] = False
        members = np.zeros((b - a, len(union)), np.float32)
        members[owner[tail][: len(inside)] - a, column[: len(inside)]] = 1
        queries = np.flatnonzero(fits)
        step = max(1, (1 << 23) // max(1, len(union)))
        for q in np.split(queries, range(step, len(queries), step)):
            if not len(q):
                continue
            row = np.full(len(size), -1)
            row[q] = np.arange(len(q))
            asked = np.zeros((len(q), len(union)), np.float32)
            use = (row[owner[tail]] >= 0) & (column >= 0)
            asked[row[owner[tail][use]], column[use]] = 1
            both = np.rint(asked @ members.T).astype(np.int64)
            link = both * threshold.denominator >= (size[q][:, None] + size[a:b][None] - both) * threshold.numerator
            x, y = np.nonzero(link)
            pairs = np.stack(np.divmod(np.unique(root[q[x]] * len(size) + root[a + y]), len(size)), 1)
            while len(pairs := pairs[pairs[:, 0] != pairs[:, 1]]):  # merge labels, the least one wins
                low, high = pairs.min(1), pairs.max(1)
                to = np.arange(len(size))
                np.minimum.at(to, high, low)
                while (to[to] != to).any():
                    to = to[to]
                root, pairs = to[root], np.unique(to[pairs], axis=0)
        place[union] = -1
    out = np.empty(len(size), np.int64)
    out[order] = order[root]
    return out


def similar_components(
    docs: DataFrame, n: int = 5, threshold: str = "0.8", id_col: str = "doc_id", text_col: str = "text", block_grams: int = 2_000_000
) -> DataFrame:
    """Per document ``(id_col, n_grams, component)``: the number of its distinct word n-grams
    and the smallest id that links connect it with.

    Two documents are linked if their sets' Jaccard similarity is at least ``threshold``, a
    decimal string that is taken exactly. Words are runs of characters other than ASCII white
    space, A-Z as a-z. A null, empty or blank text has an empty set and is linked with none;
    repeated rows are each returned; other columns are ignored. ``block_grams`` bounds the
    n-grams that one task compares with as many others."""
    t = Fraction(threshold)
    if not 0 < t <= 1:
        raise ValueError("threshold must be over 0 and at most 1")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = _hashed_sets(texts, n).checkpoint()
    nodes = sets.where("size > 0").groupBy("node").agg(F.min("id").alias("first_id"), F.max("size").alias("size"))
    # a link leaves a set at most this many n-grams of its own
    spare = F.col("size") - F.ceil(F.col("size") * t.numerator / F.lit(t.denominator) - 1e-9)
    open_ids = nodes.join(own_grams(texts, n), "node").where(F.col("own") <= F.col("blocks") * spare).select(F.col("first_id").alias("id"))
    texts = texts.join(open_ids.distinct(), "id", "left_semi").checkpoint()
    family = components(_candidates(texts, n, t))
    alike = family.join(nodes, "node").select("node", "first_id", "size", "component")

    # blocks of a family by size, each of a bounded number of n-grams; where a block's sizes
    # allow links with another block, the pair of them meets in a task of its own
    step = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(1 / float(t))) + F.lit(1e-9)).cast("int")
    alike = alike.withColumn("step", step)
    weight = alike.groupBy("component", "step").agg(F.sum("size").alias("grams")).withColumn("parts", F.ceil(F.col("grams") / block_grams).cast("int"))
    whole = weight.groupBy("component").agg(F.sum("grams").alias("all_grams"))
    above = weight.select("component", (F.col("step") - 1).alias("step"), F.col("parts").alias("parts_above"))
    below = weight.select("component", (F.col("step") + 1).alias("step"), F.col("parts").alias("parts_below"))
    plan = weight.join(whole, "component").join(above, ["component", "step"], "left").join(below, ["component", "step"], "left")
    placed = alike.join(plan, ["component", "step"]).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    meet = F.expr(
        "if(all_grams <= {0}, array(named_struct('s', 0, 'p', 0, 'q', 0)), concat("
        " transform(sequence(0, parts - 1), x -> named_struct('s', 2 * step, 'p', least(part, x), 'q', greatest(part, x))),"
        " if(parts_above is null, array(), transform(sequence(0, parts_above - 1), x -> named_struct('s', 2 * step + 1, 'p', part, 'q', x))),"
        " if(parts_below is null, array(), transform(sequence(0, parts_below - 1), x -> named_struct('s', 2 * step - 1, 'p', x, 'q', part)))))".format(block_grams)
    )
    tasks = placed.select("first_id", "node", F.explode(meet).alias("meet"), "component").select("first_id", "node", "component", "meet.*")

    # only texts of families move; their sets are made again where they are compared
    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        batch = pa.RecordBatch.from_arrays([pa.array(frame["text"], pa.large_string())], names=["text"])
        sets = [g[a:b] for g, ends in (gram_sets(part.column(0), n) for part in blocks(iter([batch]), 0)) for a, b in zip(ends[:-1], ends[1:])]
        own = [i for i, (s, node) in enumerate(zip(sets, frame["node"])) if set_node(s) == node]  # an id may come twice, with two texts
        node = frame["node"].to_numpy()[own]
        return pd.DataFrame({"a": node, "b": node[linked([sets[i] for i in own], t)]})

    moved = texts.join(tasks.withColumnRenamed("first_id", "id"), "id").select("component", "s", "p", "q", "node", "text")
    links = moved.groupBy("component", "s", "p", "q").applyInPandas(compare, "a bigint, b bigint").where("a != b")
    joined = components(links)
    final = joined.join(nodes, "node").groupBy("component").agg(F.min("first_id").alias("least_id"))
    renamed = joined.join(final, "component").select("node", "least_id")
    named = nodes.join(renamed, "node", "left").select("node", F.coalesce("least_id", "first_id").alias("least_id"))
    return sets.join(named, "node", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_grams"), F.when(F.col("size") > 0, F.col("least_id")).otherwise(F.col("id")).alias("component")
    )
