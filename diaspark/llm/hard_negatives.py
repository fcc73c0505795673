"""Hard negatives for contrastive training: for each anchor and positive, the rows of other labels
that score a little less than the positive does.

Vectors are stored once as Parquet blocks along a Hilbert curve, so that a block holds neighbours,
with a zone map: the least and greatest value of every dimension in every block. Interval
arithmetic on it bounds the scores that an anchor can have in a block, and only blocks that a
window of scores meets are read. Anchors are taken in slabs of bounded size. A slab first searches
the blocks that it lies in, which raises the least score still wanted, and then what is left.

A score is an integer inner product, so results don't depend on the order of work."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diaspark.session import checkpoint_root

#: Rows of a block, while there are fewer than MOST_BLOCKS; beyond, blocks grow, so that the zone
#: map on the driver doesn't.
BLOCK_ROWS, MOST_BLOCKS = 8192, 4096
#: Anchors that are searched together, about.
SLAB_ROWS = 16384
#: Dimensions of the Hilbert curve, those of greatest spread, and cells along each as a power of 2.
CURVE_DIMENSIONS, CURVE_BITS = 16, 3
#: Scores that a task holds at once.
TILE_SCORES = 1 << 21

LEAST, GREATEST = -(1 << 63), (1 << 63) - 1


def usable_rows(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """``(vec_id, label, x)`` with integer components ``floor(scale * component)``.

    Rows with a null id, label, vector or component, or an infinite or undefined component, take no
    part. A repeated row counts once; of differing rows under one id, the least by label and then
    components counts."""
    finite = F.forall(vector_col, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(F.coalesce(v, F.lit(0.0))))
    whole = F.transform(vector_col, lambda v: F.greatest(F.least(F.floor(v.cast("double") * scale).cast("double"), F.lit(2.0**62)), F.lit(-(2.0**62))).cast("bigint"))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    rows = rows.select(F.col(id_col).cast("bigint").alias("vec_id"), F.struct(F.col(label_col).cast("bigint").alias("label"), whole.alias("x")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.x")


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions of cells (one in each row) along a Hilbert curve with ``2**bits`` cells a side."""
    x = cells.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):  # turn each half of the cube into the curve's own direction
        low = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)  # Gray code
    turn = np.zeros_like(x[0])
    for bit in range(1, bits):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    out = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x:
            out = out << 1 | axis >> bit & 1
    return out


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of a matrix; missing last components are 0."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products; those beyond 64 bits are held at the ends of their range."""
    most = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
    if most < 1 << 53:  # every sum is a whole number that a double holds exactly
        return (anchors.astype(float) @ rows.astype(float).T).astype(np.int64)
    return np.clip(anchors.astype(object) @ rows.astype(object).T, LEAST + 1, GREATEST).astype(np.int64)


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score of each anchor with any vector between ``low`` and ``high``,
    which hold a row for each block. Widened by what rounding may take off."""
    up, down = np.maximum(anchors, 0).astype(float), np.minimum(anchors, 0).astype(float)
    low, high = low.astype(float), high.astype(float)
    slack = 1e-9 * (np.abs(anchors).astype(float) @ np.maximum(np.abs(low), np.abs(high)).T)
    return up @ low.T + down @ high.T - slack, up @ high.T + down @ low.T + slack


class Slab(NamedTuple):
    """Anchors and the windows of scores that they want filled: ``floor`` and ``roof`` have a row
    for each anchor and a column for each of its windows."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    floor: np.ndarray
    roof: np.ndarray
    same_label: bool


class Best:
    """The ``k`` best rows of each window of a slab so far: greatest score, then least id."""

    def __init__(self, slab: Slab, k: int):
        self.slab, self.k, self.floor = slab, k, slab.floor.copy()
        self.score = np.full((*slab.floor.shape, k), LEAST)
        self.id = np.zeros((*slab.floor.shape, k), np.int64)

    def offer(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> None:
        """Take some neighbouring rows into account."""
        least, most = score_bounds(self.slab.vectors, x.min(0, keepdims=True), x.max(0, keepdims=True))
        near = np.flatnonzero(((self.floor <= most) & (self.slab.roof >= least)).any(1))
        if not len(near):
            return
        by_id = np.argsort(ids, kind="stable")
        ids, labels, found = ids[by_id], labels[by_id], scores(self.slab.vectors[near], x[by_id])
        alike = self.slab.labels[near, None] == labels
        fits = alike & (self.slab.ids[near, None] != ids) if self.slab.same_label else ~alike
        for window in range(self.floor.shape[1]):
            wanted = fits & (found >= self.floor[near, window, None]) & (found <= self.slab.roof[near, window, None])
            hit = wanted.any(1)
            self.merge(near[hit], window, np.where(wanted[hit], found[hit], LEAST), ids)

    def merge(self, rows: np.ndarray, window: int, found: np.ndarray, ids: np.ndarray) -> None:
        first = np.argsort(descending(found), axis=1, kind="stable")[:, : self.k]  # the least id of equal scores
        score = np.concatenate([self.score[rows, window], np.take_along_axis(found, first, 1)], axis=1)
        known = np.concatenate([self.id[rows, window], ids[first]], axis=1)
        order = np.lexsort((known, descending(score)), axis=1)[:, : self.k]
        self.score[rows, window] = score = np.take_along_axis(score, order, 1)
        self.id[rows, window] = np.take_along_axis(known, order, 1)
        self.floor[rows, window] = np.maximum(self.floor[rows, window], score[:, -1])


def descending(score: np.ndarray) -> np.ndarray:
    """Keys that sort the greatest score first and LEAST, which stands for none, last."""
    return np.where(score == LEAST, GREATEST, -score)


def best_of_tasks(blocks: DataFrame, slab: Slab, k: int) -> DataFrame:
    """``(anchor, window, vec_id, score)``: the best of each task that reads ``blocks``, for each
    anchor (by its place in the slab) and window."""
    shared = blocks.sparkSession.sparkContext.broadcast(tuple(slab))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slab = Slab(*shared.value)
        best, step = Best(slab, k), max(64, TILE_SCORES // len(slab.ids))
        for batch in batches:
            ids, labels, x = batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix(batch.column(2), slab.vectors.shape[1])
            for at in range(0, len(ids), step):
                best.offer(ids[at : at + step], labels[at : at + step], x[at : at + step])
        anchor, window, place = np.nonzero(best.score > LEAST)
        found = [pa.array(anchor.astype(np.int32)), pa.array(window.astype(np.int32)), pa.array(best.id[anchor, window, place]), pa.array(best.score[anchor, window, place])]
        yield pa.RecordBatch.from_arrays(found, names=["anchor", "window", "vec_id", "score"])

    return blocks.select("vec_id", "label", "x").mapInArrow(run, "anchor int, window int, vec_id bigint, score bigint")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each anchor and window over all tasks, with their rank from 1."""
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


class Blocks(NamedTuple):
    """Stored vectors, their zone map (``low`` and ``high`` have a row for each block of
    ``numbers``), and the folder that holds them."""

    rows: DataFrame
    numbers: np.ndarray
    low: np.ndarray
    high: np.ndarray
    folder: str

    def of(self, numbers: np.ndarray) -> DataFrame:
        """Only the files of some blocks are read."""
        return self.rows.where(F.col("block").isin(numbers.tolist()))

    def met(self, slab: Slab) -> np.ndarray:
        """Which blocks can hold a score that a window of the slab wants."""
        out = np.zeros(len(self.numbers), bool)
        step = max(1, TILE_SCORES // len(slab.ids))
        for at in range(0, len(out), step):
            least, most = score_bounds(slab.vectors, self.low[at : at + step], self.high[at : at + step])
            out[at : at + step] = np.any([(f[:, None] <= most) & (r[:, None] >= least) for f, r in zip(slab.floor.T, slab.roof.T)], axis=(0, 1))
        return out


def store_blocks(rows: DataFrame, folder: str) -> Blocks:
    """Store ``(vec_id, label, x)`` along a Hilbert curve. Vectors shorter than the longest one
    are filled up with 0. Equal vectors follow their ids, so copies can fill many blocks."""
    spark = rows.sparkSession
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    spread = sorted(rows.select(F.posexplode("x")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).collect())
    center, width = np.array([(r[1], r[2] or 1.0) for r in spread] or [(0.0, 1.0)]).T
    axes = np.argsort(-width, kind="stable")[:CURVE_DIMENSIONS]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(2), len(center))
            cells = np.clip((x[:, axes] - center[axes]) / width[axes] + (1 << CURVE_BITS - 1), 0, (1 << CURVE_BITS) - 1)
            filled = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(center)), pa.array(x.ravel()))
            key = pa.array(hilbert_index(cells, CURVE_BITS))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), filled, key], names=["vec_id", "label", "x", "key"])

    placed = rows.mapInArrow(place, "vec_id bigint, label bigint, x array<bigint>, key bigint")
    n_blocks = min(MOST_BLOCKS, math.ceil(rows.count() / BLOCK_ROWS)) or 1
    ordered = placed.repartitionByRange(n_blocks, "key", "vec_id").sortWithinPartitions("key", "vec_id")
    ordered.withColumn("block", F.spark_partition_id()).drop("key").write.partitionBy("block").parquet(f"{folder}/blocks")
    stored = spark.read.schema("vec_id bigint, label bigint, x array<bigint>, block int").parquet(f"{folder}/blocks")
    zones = stored.select("block", F.posexplode("x")).groupBy("block", "pos").agg(F.min("col"), F.max("col")).toPandas().sort_values(["block", "pos"]).to_numpy(np.int64)
    numbers = np.unique(zones[:, 0])
    return Blocks(stored, numbers, zones[:, 2].reshape(-1, len(center)), zones[:, 3].reshape(-1, len(center)), folder)


def search(blocks: Blocks, home: np.ndarray, slab: Slab, k: int, name: str) -> DataFrame:
    """The ``k`` best rows for each window of the slab, over all blocks. ``home`` are the blocks
    searched first; with what they give, the zone map tells which others can hold better ones."""
    found = best_of_tasks(blocks.of(home), slab, k)
    others = ~np.isin(blocks.numbers, home)
    if others.any():
        spark = found.sparkSession
        found.write.parquet(f"{blocks.folder}/{name}")
        found = spark.read.parquet(f"{blocks.folder}/{name}")
        floor = slab.floor.copy()
        for r in ranked(found, k).where(F.col("rank") == k).select("anchor", "window", "score").collect():
            floor[r.anchor, r.window] = max(floor[r.anchor, r.window], r.score)
        slab = slab._replace(floor=floor)
        more = blocks.numbers[others & blocks.met(slab)]
        if len(more):
            found = found.unionByName(best_of_tasks(blocks.of(more), slab, k))
    return ranked(found, k)


def slabs(blocks: Blocks, anchors: Column) -> Iterator[tuple[np.ndarray, DataFrame]]:
    """Neighbouring blocks with about SLAB_ROWS anchors, and these anchors. A block with more
    anchors gives several slabs."""
    counts = sorted(blocks.rows.where(anchors).groupBy("block").count().collect())
    group: list[int] = []
    total = 0
    for i, (number, n) in enumerate(counts):
        group.append(number)
        total += n
        if i + 1 == len(counts) or total + counts[i + 1][1] > SLAB_ROWS:
            home, pieces = np.array(group), math.ceil(total / SLAB_ROWS)
            own = blocks.of(home).where(anchors)
            for piece in range(pieces):
                yield home, own.where(F.pmod(F.xxhash64("vec_id"), F.lit(pieces)) == piece)
            group, total = [], 0


def share(score: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """``percent`` of whole scores, rounded up or down."""
    whole, rest = np.divmod(score, 100)
    return whole * percent + (-(-rest * percent // 100) if up else rest * percent // 100)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``anchors`` is a condition on ``vec_id``. Positives of an anchor are the best other rows of its
    label, negatives of a positive the best rows of other labels that score between the two
    ``percent`` of its score; there may be fewer. Greater scores come first, then smaller ids.
    :func:`usable_rows` says which rows take part. Works below the session's checkpoint folder."""
    spark = vectors.sparkSession
    folder = f"{checkpoint_root(spark)}/negatives-{uuid.uuid4().hex}"
    blocks = store_blocks(usable_rows(vectors, id_col, label_col, vector_col, scale), folder)
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/negatives/none")
    for i, (home, rows) in enumerate(slabs(blocks, anchors)):
        own = rows.select("vec_id", "label", "x").toArrow().combine_chunks()
        ids, labels = own["vec_id"].to_numpy(), own["label"].to_numpy()
        if not len(ids):
            continue
        x = matrix(own["x"].combine_chunks(), blocks.low.shape[1])
        shape = (len(ids), 1)
        alike = Slab(ids, labels, x, np.full(shape, LEAST + 1), np.full(shape, GREATEST), True)
        search(blocks, home, alike, positives, f"near-positives-{i}").write.parquet(f"{folder}/positives-{i}")
        chosen = spark.read.parquet(f"{folder}/positives-{i}")
        floor, roof = np.full((len(ids), positives), GREATEST), np.full((len(ids), positives), LEAST)
        at = chosen.select("anchor", F.col("rank") - 1, "score").toPandas().to_numpy(np.int64).T
        floor[at[0], at[1]], roof[at[0], at[1]] = share(at[2], percent[0], True), share(at[2], percent[1], False)
        found = search(blocks, home, Slab(ids, labels, x, floor, roof, False), negatives, f"near-negatives-{i}")
        anchor_ids = spark.createDataFrame(pa.table({"anchor": pa.array(np.arange(len(ids), dtype=np.int32)), "anchor_id": ids}))
        named = chosen.select("anchor", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).join(anchor_ids, "anchor")
        found = found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(named, ["anchor", "window"])
        found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.parquet(f"{folder}/negatives/{i}")
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{folder}/negatives")
