"""Models recover a planted signal; out-of-fold scoring never uses a row's own fold."""

import numpy as np
from pyspark.sql import functions as F

from diaspark.operators import training as tr
from diaspark.operators.metrics import score_auc
from diaspark.sources.schemas import CLASSIFIER_FEATURES


def planted(spark, n=3000, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        decoy = int(rng.random() < 0.5)
        x = rng.normal(size=len(CLASSIFIER_FEATURES))
        x[4] += 0.0 if decoy else 1.5  # var_xcorr_shape carries the signal
        x[3] -= 0.0 if decoy else 1.0  # var_xcorr_coelution, lower for targets
        rows.append((1 + i % 3, i, i % 7, decoy, 1 - decoy, *[float(v) for v in x]))
    cols = "run_id long, feature_id long, transition_id long, decoy int, target int, " + ", ".join(
        f"{c} double" for c in CLASSIFIER_FEATURES
    )
    return spark.createDataFrame(rows, cols)


def test_standardize_fit(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,)], "x double")
    r = tr.standardize_fit(df, ["x"]).collect()[0]
    assert (r["rows"], r["mean"], r["scale"]) == (2, 2.0, 1.0)
    const = tr.standardize_fit(spark.createDataFrame([(5.0,), (5.0,)], "x double"), ["x"]).collect()[0]
    assert const["scale"] == 1.0


def test_logistic_model_recovers_signal(spark):
    rows = planted(spark)
    m = tr.fit_fragment_classifier(rows)
    w = {t[0]: t[1] for t in m.terms}
    assert w["var_xcorr_shape"] > 0.5 and w["var_xcorr_coelution"] < -0.3
    auc = score_auc(rows.select("run_id", "decoy", m.score().alias("score"))).collect()
    assert all(r["auc"] > 0.8 for r in auc)
    again = tr.fit_fragment_classifier(rows)
    assert again.terms == m.terms and again.intercept == m.intercept


def test_cv_probability(spark):
    rows = planted(spark)
    p = tr.cv_probability(rows).persist()
    assert p.count() == rows.count()
    assert p.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    folds = {r["fold"] for r in p.select("fold").distinct().collect()}
    assert folds == {0, 1}
    auc = score_auc(p.select("run_id", "decoy", F.col("probability").alias("score"))).collect()
    assert all(r["auc"] > 0.8 for r in auc)
    again = tr.cv_probability(rows)
    a = {(r[0], r[1], r[2]): r[4] for r in p.select("run_id", "feature_id", "transition_id", "fold", "probability").collect()}
    b = {(r[0], r[1], r[2]): r[4] for r in again.select("run_id", "feature_id", "transition_id", "fold", "probability").collect()}
    assert a == b


def test_confident_joint_counts_add_up(spark):
    p = tr.cv_probability(planted(spark))
    lab = tr.confident_joint_labels(p)
    cj = tr.confident_joint(lab).collect()
    assert len(cj) == 4
    assert sum(r["rows"] for r in cj) == lab.filter(F.col("inferred").isNotNull()).count()
