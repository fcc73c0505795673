from diaspark.operators import metrics

SCORES = [9, 8, 7, 6, 6, 5, 4, 3]
TARGETS = [1, 1, 0, 1, 1, 0, 0, 1]


def rows(spark):
    return spark.createDataFrame(
        [(1, float(s), 1 - t) for s, t in zip(SCORES, TARGETS)], "run_id long, score double, decoy int"
    )


def test_score_auc(spark):
    r = metrics.score_auc(rows(spark)).collect()[0]
    assert (r["targets"], r["decoys"]) == (5, 3)
    assert abs(r["auc"] - 2 / 3) < 1e-12


def test_threshold_metrics(spark):
    cm = {(r["actual"], r["predicted"]): r["rows"] for r in metrics.confusion_matrix(rows(spark), 6.0).collect()}
    assert cm == {(1, 1): 4, (0, 1): 1, (1, 0): 1, (0, 0): 2}
    m = {r["run_id"]: r for r in metrics.classification_metrics(rows(spark), 6.0).collect()}
    for k in (1, None):
        assert abs(m[k]["accuracy"] - 0.75) < 1e-12
        assert abs(m[k]["precision"] - 0.8) < 1e-12
        assert abs(m[k]["recall"] - 0.8) < 1e-12
        assert abs(m[k]["f1"] - 0.8) < 1e-12
    auc = {r["run_id"]: r["auc"] for r in metrics.hard_auc(rows(spark), 6.0).collect()}
    assert abs(auc[1] - 11 / 15) < 1e-12


def test_roc_curve_laws(spark):
    pts = sorted(metrics.roc_curve(rows(spark)).collect(), key=lambda r: -r["threshold"])
    for a, b in zip(pts, pts[1:]):
        assert b["tpr"] >= a["tpr"] and b["fpr"] >= a["fpr"]
    assert pts[-1]["tpr"] == 1.0 and pts[-1]["fpr"] == 1.0


def test_precision_threshold(spark):
    r = metrics.precision_threshold(rows(spark), 0.8).collect()[0]
    assert r["threshold"] == 6.0 and abs(r["precision"] - 0.8) < 1e-12 and abs(r["recall"] - 0.8) < 1e-12


def test_histogram_clamps_to_end_bins(spark):
    df = spark.createDataFrame([(1, -50.0, 0), (1, 50.0, 1), (1, 0.1, 0)], "run_id long, score double, decoy int")
    got = {(r["decoy"], r["bin"]) for r in metrics.score_histogram(df).collect()}
    assert got == {(0, 0), (1, 39), (0, 20)}
