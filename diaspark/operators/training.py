"""Training the linear fragment classifier (target against decoy) on the twelve features.

* ``standardize_fit``: per-feature mean and population standard deviation in one
  aggregation over all runs.
* ``fit_fragment_classifier``: MLlib logistic regression on standardised features; the
  result is stored as a model table (mean, scale, weight per feature and an intercept),
  which scoring applies as plain column arithmetic.
* ``cv_probability``: out-of-fold probabilities from one model per run and fold. Fitting
  thousands of small models with a driver loop over runs would not scale, so all of them
  are fitted together by Newton's method: each iteration is one aggregation of gradient
  and Hessian sums grouped by ``(run_id, fold)`` over all rows, and the small 13 x 13
  solves happen on the driver (model-sized data only).
* ``confident_joint`` and ``noise_pruned_model``: confident learning; rows whose given
  label disagrees with a confidently inferred one are dropped before refitting.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diaspark.functions.broadcast import per_run
from diaspark.functions.columns import target_label
from diaspark.operators.fdr import qvalue_points, qvalue_thresholds
from diaspark.operators.metrics import precision_threshold
from diaspark.operators.scoring import LinearModel, with_features
from diaspark.session import stored
from diaspark.sources.schemas import CLASSIFIER_FEATURES

STATS_SCHEMA = "feature_name string, rows long, mean double, scale double"


def feature_rows(training: DataFrame) -> DataFrame:
    """Training rows with ``rt_length`` and the label ``target = 1 - decoy``."""
    return with_features(training).withColumn("target", target_label("decoy"))


def complete(rows: DataFrame, features: list[str] = CLASSIFIER_FEATURES) -> DataFrame:
    """Rows with every feature present."""
    cond = None
    for c in features:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return rows.filter(cond)


def standardize_fit(rows: DataFrame, features: list[str] = CLASSIFIER_FEATURES) -> DataFrame:
    """One row per feature: non-null count, mean, population stddev (1 when 0 or undefined)."""
    aggs = []
    for c in features:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    wide = rows.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("feature_name"),
            F.col(f"{c}__n").alias("rows"),
            F.col(f"{c}__m").alias("mean"),
            F.when(F.coalesce(F.col(f"{c}__s"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col(f"{c}__s")).alias("scale"),
        )
        for c in features
    ]
    return wide.select(F.inline(F.array(*structs)))


def _stats_dict(stats: DataFrame) -> dict[str, tuple[float | None, float]]:
    return {r["feature_name"]: (r["mean"], r["scale"]) for r in stats.collect()}


def fit_fragment_classifier(
    rows: DataFrame,
    stats: DataFrame | None = None,
    reg_param: float = 1e-4,
    max_iter: int = 100,
    features: list[str] = CLASSIFIER_FEATURES,
) -> LinearModel:
    """Logistic regression of target on standardised features (rows with a null feature
    are left out). Deterministic for fixed input."""
    stats = stats if stats is not None else standardize_fit(rows, features)
    st = _stats_dict(stats)
    z = [((F.col(c) - F.lit(st[c][0] or 0.0)) / F.lit(st[c][1])).alias(f"z_{c}") for c in features]
    data = complete(rows, features).select(*z, F.col("target").cast("double").alias("label"))
    vec = VectorAssembler(inputCols=[f"z_{c}" for c in features], outputCol="features").transform(data)
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=reg_param,
        elasticNetParam=0.0,
        maxIter=max_iter,
        standardization=False,
        fitIntercept=True,
    )
    m = lr.fit(vec)
    w = m.coefficients.toArray().tolist()
    terms = [(c, float(w[i]), st[c][0] or 0.0, st[c][1]) for i, c in enumerate(features)]
    return LinearModel(terms, float(m.intercept))


def model_table(model: LinearModel, spark: SparkSession) -> DataFrame:
    return model.to_frame(spark)


# ---- out-of-fold probabilities ----------------------------------------------------

def assign_folds(rows: DataFrame, seed: int = 7) -> DataFrame:
    """Fold 0 or 1 from a seeded hash of the row key: deterministic and balanced."""
    h = F.xxhash64(F.col("run_id"), F.col("feature_id"), F.col("transition_id"), F.lit(seed))
    return rows.withColumn("fold", F.pmod(h, F.lit(2)).cast("int"))


def _dot(beta: list[Column], z: list[Column]) -> Column:
    acc = beta[0]
    for b, x in zip(beta[1:], z):
        acc = acc + b * x
    return acc


def cv_probability(
    rows: DataFrame,
    features: list[str] = CLASSIFIER_FEATURES,
    iterations: int = 8,
    ridge: float = 1.0,
    seed: int = 7,
) -> DataFrame:
    """Per row: P(target) from the logistic model of its run fitted on the other fold, or one half if
    the other fold is empty. ``rows`` is read in every round, so it should be stored."""
    spark = rows.sparkSession
    k = len(features)
    data = assign_folds(complete(rows, features), seed).select(
        "run_id", "feature_id", "transition_id", "fold", "decoy", "target", *features
    )
    # Standardisation statistics of every (run, fold); applied to the fold's own rows
    # when it trains and to the other fold's rows when it scores them.
    st_aggs = []
    for c in features:
        st_aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    stats = data.groupBy("run_id", "fold").agg(*st_aggs)
    for c in features:
        stats = stats.withColumn(f"s_{c}", F.when(F.coalesce(F.col(f"s_{c}"), F.lit(0.0)) == 0, 1.0).otherwise(F.col(f"s_{c}")))
    # Rounded and fixed, so that every round and every rerun standardises alike.
    rounded = [(r["run_id"], r["fold"], *(float(f"{r[n]:.12g}") for n in stats.columns[2:])) for r in stats.collect()]
    stats = spark.createDataFrame(rounded, stats.schema)
    groups = [row[:2] for row in rounded]
    beta = {g: np.zeros(k + 1) for g in groups}

    def with_model(df: DataFrame, model_fold: Column) -> DataFrame:
        b = spark.createDataFrame(
            [(g[0], g[1], [float(x) for x in beta[g]]) for g in groups], "run_id long, mfold int, beta array<double>"
        )
        j = df.withColumn("mfold", model_fold).join(F.broadcast(b), ["run_id", "mfold"], "left").join(
            F.broadcast(stats.withColumnRenamed("fold", "mfold")), ["run_id", "mfold"], "left"
        )
        z = [(F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}") for c in features]
        bcols = [F.col("beta")[i] for i in range(k + 1)]
        return j.select("*", *[zc.alias(f"z{i}") for i, zc in enumerate(z)], F.lit(1.0).alias("z_one")).withColumn(
            "p", F.lit(1.0) / (F.lit(1.0) + F.exp(-_dot(bcols, [F.col(f"z{i}") for i in range(k)])))
        )

    for _ in range(iterations):
        j = with_model(data, F.col("fold"))
        zs = ["z_one"] + [f"z{i}" for i in range(k)]
        aggs = [F.sum((F.col("target") - F.col("p")) * F.col(a)).alias(f"g{i}") for i, a in enumerate(zs)]
        wgt = F.col("p") * (F.lit(1.0) - F.col("p"))
        for i in range(k + 1):
            for jx in range(i, k + 1):
                aggs.append(F.sum(wgt * F.col(zs[i]) * F.col(zs[jx])).alias(f"h{i}_{jx}"))
        sums = j.groupBy("run_id", "mfold").agg(*aggs).collect()
        for r in sums:
            g = (r["run_id"], r["mfold"])
            grad = np.array([r[f"g{i}"] for i in range(k + 1)]) - ridge * np.r_[0.0, beta[g][1:]]
            h = np.zeros((k + 1, k + 1))
            for i in range(k + 1):
                for jx in range(i, k + 1):
                    h[i, jx] = h[jx, i] = r[f"h{i}_{jx}"]
            h += ridge * np.diag(np.r_[1e-6, np.ones(k)])
            step = np.linalg.solve(h, grad)
            # Rounded so that reruns give identical models whatever the summation order.
            beta[g] = np.round(beta[g] + step, 10)
    scored = with_model(data, F.lit(1) - F.col("fold"))
    return scored.select("run_id", "feature_id", "transition_id", "fold", "decoy", F.coalesce("p", F.lit(0.5)).alias("probability"))


def confident_joint_labels(probs: DataFrame) -> DataFrame:
    """Given and confidently inferred label per row (inferred null when no class is confident).

    Thresholds are the mean self-confidence per given class over all rows."""
    p = probs.withColumn("p1", F.col("probability")).withColumn("p0", F.lit(1.0) - F.col("probability"))
    p = p.withColumn("given", (F.lit(1) - F.col("decoy")).cast("int"))
    t = p.agg(
        F.avg(F.when(F.col("given") == 1, F.col("p1"))).alias("t1"),
        F.avg(F.when(F.col("given") == 0, F.col("p0"))).alias("t0"),
    ).first()
    t1, t0 = t["t1"], t["t0"]
    c1 = F.col("p1") >= F.lit(t1) if t1 is not None else F.lit(False)
    c0 = F.col("p0") >= F.lit(t0) if t0 is not None else F.lit(False)
    inferred = (
        F.when(c1 & c0, F.when(F.col("p1") >= F.col("p0"), 1).otherwise(0))
        .when(c1, 1)
        .when(c0, 0)
    )
    return p.withColumn("inferred", inferred.cast("int"))


def confident_joint(labelled: DataFrame) -> DataFrame:
    """2 x 2 counts of given against inferred labels, zeros included."""
    c = labelled.agg(
        *[
            F.count_if((F.col("given") == g) & (F.col("inferred") == i)).alias(f"c{g}{i}")
            for g in (0, 1)
            for i in (0, 1)
        ]
    )
    structs = [
        F.struct(F.lit(g).alias("given"), F.lit(i).alias("inferred"), F.col(f"c{g}{i}").alias("rows"))
        for g in (0, 1)
        for i in (0, 1)
    ]
    return c.select(F.inline(F.array(*structs))).select(
        F.col("given").cast("int"), F.col("inferred").cast("int"), F.col("rows").cast("long")
    )


def noise_pruned_model(rows: DataFrame, probs_labelled: DataFrame) -> tuple[LinearModel, DataFrame]:
    """Refit after dropping the rows given as targets that are confidently inferred as decoys. A
    decoy's label is true by construction, so no decoy is dropped.

    Returns the model and the number of removed rows per run."""
    flagged = probs_labelled.filter((F.col("given") == 1) & (F.col("inferred") == 0)).select(
        "run_id", "feature_id", "transition_id", "given"
    )
    kept = rows.join(flagged, ["run_id", "feature_id", "transition_id"], "left_anti")
    model = fit_fragment_classifier(stored(kept.select("target", *CLASSIFIER_FEATURES)))  # fitting reads it repeatedly
    removed = flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("removed"), F.count_if(F.col("given") == 0).alias("removed_decoys")
    )
    return model, removed


def precise_model(rows: DataFrame, first: LinearModel, min_precision: float = 0.9) -> LinearModel:
    """Refit scaler and model on all decoys and the targets that reach the lowest score of ``first`` at
    which their run's precision is ``min_precision``. A run without such a score adds no target."""
    scored = rows.withColumn("score", first.score())
    lowest = precision_threshold(scored.where("score IS NOT NULL").select("run_id", "decoy", "score"), min_precision).select("run_id", "threshold").checkpoint()
    kept = scored.join(per_run(lowest), "run_id", "left").where((F.col("decoy") == 1) | F.coalesce(F.col("score") >= F.col("threshold"), F.lit(False)))
    return fit_fragment_classifier(kept.drop("score", "threshold"))


def qvalue_filtered_model(rows: DataFrame, max_q: float = 0.01) -> tuple[LinearModel, LinearModel]:
    """Fit, score, keep decoys and the targets under ``max_q``, refit scaler and model.

    Returns (first model, refitted model)."""
    first = fit_fragment_classifier(rows)
    scored = rows.withColumn("_s", first.score())
    # A run's lowest passing score says the same as a q-value on every row, without shuffling the rows.
    lowest = qvalue_thresholds(qvalue_points(scored, ["run_id"], "_s"), ["run_id"], "_s", "qvalue", max_q).checkpoint()
    passes = F.coalesce(F.col("_s") >= F.col("_threshold"), F.lit(False))
    keep = scored.join(per_run(lowest), "run_id", "left").filter((F.col("decoy") == 1) | passes)
    return first, fit_fragment_classifier(keep.drop("_s", "_threshold"))
