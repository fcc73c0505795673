"""Classification metrics of fragment scores against the target/decoy label.

Inputs are rows with ``run_id``, a non-null ``score`` and ``decoy``. Threshold metrics
are one aggregation (``rollup`` adds the all-runs row with ``run_id`` null); the
ranking metrics (AUC, ROC points, precision thresholds) use the bucketed tail counts
of :mod:`diaspark.operators.fdr`, so no run is ever sorted on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diaspark.operators.fdr import tail_counts


def _counts(rows: DataFrame, threshold: float) -> list[Column]:
    pred = F.col("score") >= F.lit(threshold)
    actual = F.col("decoy") == 0
    return [
        F.count_if(actual & pred).alias("tp"),
        F.count_if(~actual & pred).alias("fp"),
        F.count_if(actual & ~pred).alias("fn"),
        F.count_if(~actual & ~pred).alias("tn"),
    ]


def confusion_matrix(rows: DataFrame, threshold: float = 1.0) -> DataFrame:
    """2 x 2 counts of actual (1 - decoy) against predicted (score >= threshold), zeros included."""
    c = rows.agg(*_counts(rows, threshold))
    return c.select(
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("rows")),
                F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("rows")),
                F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("rows")),
                F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("rows")),
            )
        )
    ).select(F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("rows").cast("long"))


def _safe(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def classification_metrics(rows: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Accuracy, precision, recall and F1 for class 1 (target), per run and overall."""
    c = rows.rollup("run_id").agg(*_counts(rows, threshold))
    p = _safe(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _safe(F.col("tp"), F.col("tp") + F.col("fn"))
    c = c.select("run_id", "tp", "fp", "fn", "tn", p.alias("precision"), r.alias("recall"))
    return c.select(
        "run_id",
        _safe(F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("accuracy"),
        "precision",
        "recall",
        _safe(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")).alias("f1"),
    )


def hard_auc(rows: DataFrame, threshold: float = 1.0) -> DataFrame:
    """AUC of hard 0/1 predictions, (TPR + TNR) / 2, per run and overall."""
    c = rows.rollup("run_id").agg(*_counts(rows, threshold))
    pos = F.col("tp") + F.col("fn")
    neg = F.col("tn") + F.col("fp")
    auc = F.when((pos > 0) & (neg > 0), (F.col("tp") / pos + F.col("tn") / neg) / 2)
    return c.select("run_id", auc.alias("auc"))


def score_points(rows: DataFrame) -> DataFrame:
    """Distinct (run, score) points with target and decoy counts."""
    return rows.groupBy("run_id", "score").agg(
        F.count_if(F.col("decoy") == 0).alias("t"), F.count_if(F.col("decoy") == 1).alias("d")
    )


def score_auc(rows: DataFrame) -> DataFrame:
    """Per run: P(target scores above decoy), ties counting one half; runs with both classes."""
    tc = tail_counts(score_points(rows), ["run_id"])
    # Decoys strictly below x: d_total - d_ge(x); ties at x count half.
    contrib = F.col("t") * (F.col("d_total") - F.col("d_ge") + F.col("d") * 0.5)
    agg = tc.groupBy("run_id").agg(
        F.sum(contrib).alias("_w"), F.first("t_total").alias("targets"), F.first("d_total").alias("decoys")
    )
    return agg.filter((F.col("targets") > 0) & (F.col("decoys") > 0)).select(
        "run_id",
        F.col("targets").cast("long"),
        F.col("decoys").cast("long"),
        (F.col("_w") / (F.col("targets") * F.col("decoys"))).alias("auc"),
    )


def roc_curve(rows: DataFrame) -> DataFrame:
    """One ROC point per run and distinct score: rates of targets and decoys scoring at least it."""
    tc = tail_counts(score_points(rows), ["run_id"])
    return tc.select(
        "run_id",
        F.col("score").alias("threshold"),
        F.when(F.col("d_total") > 0, F.col("d_ge") / F.col("d_total")).alias("fpr"),
        F.when(F.col("t_total") > 0, F.col("t_ge") / F.col("t_total")).alias("tpr"),
    )


def precision_threshold(rows: DataFrame, min_precision: float = 0.9) -> DataFrame:
    """Per run: the lowest score whose precision (targets among rows scoring at least it)
    reaches ``min_precision``, with precision and recall there."""
    tc = tail_counts(score_points(rows), ["run_id"])
    prec = F.col("t_ge") / (F.col("t_ge") + F.col("d_ge"))
    rec = F.when(F.col("t_total") > 0, F.col("t_ge") / F.col("t_total"))
    tc = tc.select("run_id", "score", prec.alias("precision"), rec.alias("recall"))
    ok = F.col("precision") >= F.lit(min_precision)
    best = tc.groupBy("run_id").agg(
        F.min_by(F.struct("score", "precision", "recall"), F.when(ok, F.col("score"))).alias("_b")
    )
    return best.select(
        "run_id",
        F.col("_b.score").alias("threshold"),
        F.col("_b.precision").alias("precision"),
        F.col("_b.recall").alias("recall"),
    )


def score_histogram(rows: DataFrame, lo: float = -10.0, hi: float = 10.0, bins: int = 40) -> DataFrame:
    """Counts of target and decoy scores per run on fixed bins; out-of-range scores fall in the end bins."""
    raw = F.floor((F.col("score") - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins))
    b = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)).cast("int")
    return (
        rows.select("run_id", "decoy", b.alias("bin"))
        .groupBy("run_id", "decoy", "bin")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "run_id",
            "decoy",
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit((hi - lo) / bins)).alias("bin_start"),
            "rows",
        )
    )


def approx_score_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Score deciles per run and class from a bounded-memory quantile sketch."""
    probs = [i / 10 for i in range(1, 10)]
    q = rows.groupBy("run_id", "decoy").agg(F.percentile_approx("score", probs, accuracy).alias("_q"))
    return q.select("run_id", "decoy", F.posexplode("_q").alias("_i", "value")).select(
        "run_id", "decoy", (F.col("_i") + 1).cast("int").alias("decile"), "value"
    )
