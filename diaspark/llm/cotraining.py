"""Quality classifier by co-training on two views of a document.

One classifier sees the text (its words and its style), the other only the page's metadata
(language, source, length). In each round both score unlabelled documents, and each passes the
ones it is surest about to the other as further training rows. Their final scores are calibrated
and combined on labelled documents that neither has seen, and every document is then scored.

Training rows are a bounded sample; scoring is one pass over all documents without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaspark.llm.words import BYTE_VALUES, NOT_SPACE, blocks, hashed_words, mix

#: Weights of one view; feature hashes are taken modulo this.
SIZE = 1 << 18
#: Feature hashes under this one are style features, which words can't take.
STYLES = 256

SYMBOL = np.array([chr(b) in "#*$%&|<>!" for b in range(256)])
UPPER = np.array([65 <= b <= 90 for b in range(256)])


class View(NamedTuple):
    """Documents as sets of feature numbers: those of row i are ids[ends[i - 1]:ends[i]]."""

    ids: np.ndarray
    sizes: np.ndarray

    def rows(self, which: np.ndarray) -> View:
        first = np.cumsum(self.sizes) - self.sizes
        n = self.sizes[which]
        return View(self.ids[np.repeat(first[which] - (np.cumsum(n) - n), n) + np.arange(n.sum())], n)


def text_view(texts: pa.Array) -> View:
    """A text's distinct words, and how many capitals, symbols and repeated words it has."""
    words, offsets = hashed_words(texts, NOT_SPACE)
    n = np.diff(offsets)
    doc = np.repeat(np.arange(len(n)), n)
    pairs = np.unique(doc.astype(np.uint64) << np.uint64(32) | (words % np.uint64(SIZE - STYLES) + np.uint64(STYLES)))
    of, word = (pairs >> np.uint64(32)).astype(int), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int32)
    full = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(full.buffers()[1], np.int64)[full.offset : full.offset + len(full) + 1]
    raw = np.frombuffer(full.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    size = np.maximum(np.diff(bounds), 1)
    share = [np.diff(np.concatenate([[0], np.cumsum(table[raw])])[bounds - bounds[0]]) / size for table in (UPPER, SYMBOL)]
    share += [np.bincount(of, minlength=len(n)) / np.maximum(n, 1), np.minimum(np.log2(1 + n) / 16, 1), np.minimum(size / np.maximum(n, 1) / 16, 1)]
    steps = np.stack([np.minimum(31, (31 * (s**0.5 if k < 2 else s)).astype(np.int32)) + 32 * k for k, s in enumerate(share)], 1)
    order = np.argsort(np.concatenate([of, np.repeat(np.arange(len(n)), steps.shape[1])]), kind="stable")
    return View(np.concatenate([word, steps.ravel().astype(np.int32)])[order], np.bincount(of, minlength=len(n)) + steps.shape[1])


def page_view(columns: list[pa.Array]) -> View:
    """A document's metadata: each value, and each pair of neighbouring values."""
    rows = [[f"{i}={v}" for i, v in enumerate(r)] for r in zip(*(c.to_pylist() for c in columns))]
    names = [r + [a + b for a, b in zip(r, r[1:])] for r in rows]
    hashes = [int(mix(np.array([BYTE_VALUES[list(x.encode())] @ np.arange(1, 2 * len(x.encode()), 2, dtype=np.uint64)], np.uint64))[0]) % SIZE for r in names for x in r]
    return View(np.array(hashes, np.int32), np.array([len(r) for r in names], np.int64))


def log_odds(view: View, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights of each row's features."""
    total = np.concatenate([[0], np.cumsum(weights[view.ids])])
    ends = np.cumsum(view.sizes)
    return total[ends] - total[ends - view.sizes] + weights[-1]


def fit(view: View, good: np.ndarray, steps: int = 80, least: int = 5, penalty: float = 2e-4) -> np.ndarray:
    """Logistic regression in which both classes weigh the same; the last weight is the bias.

    Features of under ``least`` rows get no weight. The penalty on the others is the smaller,
    the more their rows lean to one class, so that a few telling words outweigh many common ones."""
    row = np.repeat(np.arange(len(good)), view.sizes)
    yes, no = (np.bincount(view.ids[c[row]], minlength=SIZE) for c in (good, ~good))
    lean = np.log((yes + 1) / (good.sum() + 2)) - np.log((no + 1) / ((~good).sum() + 2))
    scale = np.append(np.where(yes + no >= least, np.minimum(np.abs(lean), 4), 0), 1.0)
    used, ids = np.unique(view.ids[scale[view.ids] > 0], return_inverse=True)
    row, scale = row[scale[view.ids] > 0], scale[np.append(used, SIZE)]
    value = scale[ids]
    balance = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum()))
    w, pace = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    reach = np.bincount(row, value**2, len(good)).mean() + 1
    for _ in range(steps):  # gradient steps with momentum, no longer than the mean row allows
        score = np.bincount(row, value * w[ids], len(good)) + w[-1]
        miss = balance * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - good)
        slope = np.append(np.bincount(ids, value * miss[row], len(used)), miss.sum()) + penalty * w
        pace = 0.9 * pace - 8 / reach * slope
        w += pace
    out = np.zeros(SIZE + 1)
    out[np.append(used, SIZE)] = w * scale
    return out


class Model(NamedTuple):
    text: np.ndarray
    page: np.ndarray
    mix: np.ndarray  # weights of both views' log-odds and a bias
    threshold: float

    def score(self, text: View, page: View) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds by text and by metadata, and the calibrated probability of being good."""
        a, b = log_odds(text, self.text), log_odds(page, self.page)
        return a, b, 1 / (1 + np.exp(-np.clip(self.mix[0] * a + self.mix[1] * b + self.mix[2], -30, 30)))


def cotrain(text: View, page: View, good: np.ndarray, labelled: np.ndarray, rounds: int = 3, share: float = 0.1, lost: float = 0.01) -> Model:
    """Train on rows whose ``good`` is known where ``labelled``; the others give pseudo-labels.

    In each round a view labels the ``share`` of the unlabelled rows that it is surest about, in
    the classes' proportions, for the other view. A quarter of the labelled rows calibrates, and
    sets the threshold so that at most the share ``lost`` of good rows falls below it."""
    known = np.flatnonzero(labelled)
    held, seen = known[::4], np.setdiff1d(known, known[::4])
    pool = np.flatnonzero(~labelled)
    views, weights = (text, page), [None, None]
    extra = [(np.zeros(0, int), np.zeros(0, bool))] * 2
    for r in range(rounds):
        weights = [fit(v.rows(np.concatenate([seen, x])), np.concatenate([good[seen], y])) for v, (x, y) in zip(views, extra)]
        if r + 1 < rounds and len(pool):
            n = int(len(pool) * share * (r + 1))
            bad = int(n * (~good[seen]).mean())
            for k in (0, 1):
                order = pool[np.argsort(log_odds(views[k].rows(pool), weights[k]), kind="stable")]
                extra[1 - k] = np.concatenate([order[:bad], order[len(order) - (n - bad) :]]), np.arange(n) >= bad
    a, b = (log_odds(v.rows(held), w) for v, w in zip(views, weights))
    inputs, mixed = np.stack([a, b, np.ones(len(held))], 1), np.array([1.0, 0.0, 0.0])
    for _ in range(30):  # Newton's method with a small penalty
        p = 1 / (1 + np.exp(-np.clip(inputs @ mixed, -30, 30)))
        slope = inputs.T @ (p - good[held]) + 0.01 * mixed
        mixed -= np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 0.01 * np.eye(3), slope)
    model = Model(*weights, mixed, 0.5)
    scores = model.score(text.rows(held), page.rows(held))[2][good[held]]
    return model._replace(threshold=float(min(0.5, np.quantile(scores, lost))) if len(scores) else 0.5)


def _views(batch: pa.RecordBatch) -> tuple[View, View]:
    return text_view(batch.column(1)), page_view(batch.columns[2:])


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", page_cols: tuple[str, ...] = ("lang", "source"), training_rows: int = 8000
) -> DataFrame:
    """``(id_col, text_score, page_score, quality, kept)`` of every document: the log-odds of being
    good by each view, their calibrated probability, and whether it reaches the threshold.

    ``labels`` has ``quality`` and ``toxic``, 0 or 1; good is quality 1 and not toxic, and rows
    without a quality are unlabelled. At most ``training_rows`` labelled and as many unlabelled
    documents train, chosen by a hash of their id. Without labels of both kinds every document
    has the quality 1 and is kept. Null texts and metadata are values of their own; repeated
    rows are each returned."""
    spark = docs.sparkSession
    own = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"), *(F.col(c).cast("string") for c in page_cols))
    known = labels.where("quality is not null").select(F.col(id_col).alias("id"), ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(training_rows)
    others = own.select("id").join(known, "id", "left_anti").orderBy(F.xxhash64("id"), "id").limit(training_rows)
    wanted = chosen.unionByName(others.select("id", F.lit(None).cast("boolean").alias("good")))

    def views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1):
            text, page = _views(batch.select(range(batch.num_columns - 1)))
            lists = [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(v.sizes)]), pa.int32()), pa.array(v.ids)) for v in (text, page)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(batch.num_columns - 1), *lists], names=["id", "good", "text", "page"])

    sample = own.join(F.broadcast(wanted), "id").mapInArrow(views, "id bigint, good boolean, text array<int>, page array<int>").toArrow().sort_by("id").combine_chunks()
    flags = [sample["good"].to_pylist(), *(sample[c].combine_chunks() for c in ("text", "page"))]
    good, labelled = np.array([bool(g) for g in flags[0]], bool), np.array([g is not None for g in flags[0]], bool)
    model = None
    if 8 <= labelled.sum() and 0 < good[labelled].mean() < 1:
        text, page = (View(c.flatten().to_numpy(), pc.list_value_length(c).to_numpy().astype(np.int64)) for c in flags[1:])
        model = cotrain(text, page, good, labelled)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in blocks(batches, 1):
            a, b, p = m.score(*_views(batch)) if m else (np.zeros(len(batch)), np.zeros(len(batch)), np.ones(len(batch)))
            kept = p >= (m.threshold if m else 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (a, b, p, kept))], names=["id", "text_score", "page_score", "quality", "kept"])

    return own.mapInArrow(score, "id bigint, text_score double, page_score double, quality double, kept boolean").withColumnRenamed("id", id_col)
