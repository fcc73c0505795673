"""Semi-supervised learning of peak-group sub-score weights (target-decoy discrimination).

Start from the single sub-score that best separates targets from decoys (sign chosen
to favour targets). Each round ranks peak groups within (run, precursor), computes
per-run q-values of the rank 1 peak groups, takes decoy rank 1 peak groups and the
target ones under the FDR cut as training classes, and refits a linear discriminant
(pooled-covariance LDA). Class means and the pooled cross-product matrix are one
aggregation over all rows; only the 12 x 12 solve is on the driver. Weights are
averaged over cross-validation splits of the precursors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaspark.functions.columns import linear_score
from diaspark.operators.fdr import target_decoy_qvalues
from diaspark.operators.peakgroups import rank_in_group
from diaspark.sources.schemas import PEAKGROUP_SUBSCORES

WEIGHTS_SCHEMA = "feature_name string, weight double"


def training_peakgroups(ms2: DataFrame, feats: DataFrame, precursors: DataFrame) -> DataFrame:
    """Sub-score rows of peak groups with their precursor and decoy flag."""
    f = feats.select("run_id", "feature_id", "precursor_id")
    prec = precursors.select(F.col("id").alias("precursor_id"), "decoy")
    return ms2.join(f, ["run_id", "feature_id"]).join(prec, "precursor_id")


def _class_moments(rows: DataFrame, features: list[str]) -> dict:
    """Per class (decoy 0/1): count, sums and cross-product sums of the features."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(c).alias(f"s_{i}") for i, c in enumerate(features)]
    for i in range(len(features)):
        for j in range(i, len(features)):
            aggs.append(F.sum(F.col(features[i]) * F.col(features[j])).alias(f"p_{i}_{j}"))
    out = {}
    for r in rows.groupBy("decoy").agg(*aggs).collect():
        k = len(features)
        s = np.array([r[f"s_{i}"] or 0.0 for i in range(k)])
        p = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                p[i, j] = p[j, i] = r[f"p_{i}_{j}"] or 0.0
        out[int(r["decoy"])] = (int(r["n"]), s, p)
    return out


def lda_weights(moments: dict, k: int, ridge: float = 1e-6) -> np.ndarray | None:
    if 0 not in moments or 1 not in moments or moments[0][0] < 2 or moments[1][0] < 2:
        return None
    (nt, st, pt), (nd, sd, pd) = moments[0], moments[1]
    mt, md = st / nt, sd / nd
    cov = (pt - nt * np.outer(mt, mt) + pd - nd * np.outer(md, md)) / (nt + nd - 2)
    cov += ridge * np.eye(k) * max(1.0, float(np.trace(cov)) / k)
    w = np.linalg.solve(cov, mt - md)
    norm = np.linalg.norm(w)
    return w / norm if norm > 0 else None


def best_single_subscore(rows: DataFrame, features: list[str]) -> tuple[str, float]:
    """The sub-score with the largest standardised target-decoy mean difference, and its sign."""
    aggs = []
    for c in features:
        aggs += [
            F.avg(F.when(F.col("decoy") == 0, F.col(c))).alias(f"{c}__t"),
            F.avg(F.when(F.col("decoy") == 1, F.col(c))).alias(f"{c}__d"),
            F.stddev_pop(c).alias(f"{c}__s"),
        ]
    r = rows.agg(*aggs).first()
    best, best_v, sign = features[0], -1.0, 1.0
    for c in features:
        t, d, s = r[f"{c}__t"], r[f"{c}__d"], r[f"{c}__s"]
        if t is None or d is None or not s:
            continue
        v = abs(t - d) / s
        if v > best_v:
            best, best_v, sign = c, v, (1.0 if t >= d else -1.0)
    return best, sign


def _select_training(rows: DataFrame, weights: list[tuple[str, float]], fdr: float) -> DataFrame:
    scored = rows.withColumn("score", linear_score(weights))
    scored = scored.withColumn("rank", rank_in_group("score", ["run_id", "precursor_id"]))
    top = scored.filter(F.col("rank") == 1)
    q = target_decoy_qvalues(top, ["run_id"], "score", "decoy", out="q")
    return q.filter((F.col("decoy") == 1) | ((F.col("decoy") == 0) & (F.col("q") < F.lit(fdr))))


def learn_weights(
    rows: DataFrame,
    features: list[str] = PEAKGROUP_SUBSCORES,
    xeval_num_iter: int = 3,
    ss_initial_fdr: float = 0.05,
    ss_iteration_fdr: float = 0.01,
    rounds: int = 3,
    seed: int = 11,
    most_missing: float = 0.1,
) -> list[tuple[str, float]]:
    """Weights per sub-score, averaged over ``xeval_num_iter`` precursor splits.

    All peak groups train; one that lacks a sub-score takes the mean of all others there. A model gives
    no score to a peak group that lacks a sub-score it uses, so one that more than ``most_missing``
    of the peak groups lack gets weight 0."""
    means = rows.agg(F.count(F.lit(1)).alias("rows"), *(F.count(c).alias(f"n_{c}") for c in features), *(F.avg(c).alias(c) for c in features)).first()
    usable = [c for c in features if means[f"n_{c}"] > (1 - most_missing) * means["rows"]]
    if not usable:
        return [(c, 0.0) for c in features]
    filled = [F.coalesce(c, F.lit(round(means[c], 12))).alias(c) for c in usable]
    data = rows.select("run_id", "precursor_id", "feature_id", "decoy", *filled).checkpoint()  # read in every round
    first, sign = best_single_subscore(data, usable)
    total = np.zeros(len(usable))
    fits = 0
    for it in range(xeval_num_iter):
        split = F.pmod(F.xxhash64(F.col("precursor_id"), F.lit(seed + it)), F.lit(2)) == 0
        train = data.filter(split)
        w = [(c, sign if c == first else 0.0) for c in usable]
        fdr = ss_initial_fdr
        for _ in range(rounds):
            sel = _select_training(train, w, fdr)
            vec = lda_weights(_class_moments(sel, usable), len(usable))
            if vec is None:
                break
            w = list(zip(usable, [float(x) for x in vec]))
            fdr = ss_iteration_fdr
        vec = np.array([x for _, x in w])
        n = np.linalg.norm(vec)
        if n > 0:
            total += vec / n
            fits += 1
    avg = total / max(fits, 1)
    weights = dict(zip(usable, np.round(avg, 12).tolist()))
    return [(c, float(weights.get(c, 0.0))) for c in features]


def weights_frame(spark, weights: list[tuple[str, float]], intercept: float = 0.0) -> DataFrame:
    return spark.createDataFrame(list(weights) + [("intercept", float(intercept))], WEIGHTS_SCHEMA)


def weights_from_frame(df: DataFrame) -> tuple[list[tuple[str, float]], float]:
    rows = {r["feature_name"]: r["weight"] for r in df.collect()}
    intercept = float(rows.pop("intercept", 0.0) or 0.0)
    return [(c, float(rows.get(c, 0.0) or 0.0)) for c in PEAKGROUP_SUBSCORES], intercept
