"""Approximate jobs stay within their stated error of the exact answer, and the
subsample is deterministic and keeps peak groups of a precursor together."""

import os

from pyspark.sql import functions as F

from diaspark.plans import peakgroup_jobs, quantification
from diaspark.sources.tables import Tables


def test_identified_counts_close_to_exact(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    approx = {r["run_id"]: r for r in peakgroup_jobs.approx_identified_counts(spark, sf).collect()}
    t = Tables(spark, sf)
    prec = t["precursor"].filter("decoy = 0").select(F.col("id").alias("precursor_id"), "peptide_id")
    pg = t["score_ms2"].filter(F.col("qvalue") < 0.01).join(
        t["feature"].select("run_id", F.col("id").alias("feature_id"), "precursor_id"), ["run_id", "feature_id"]
    )
    ids = pg.join(prec, "precursor_id").join(t["peptide_protein_mapping"], "peptide_id", "left")
    exact = ids.groupBy("run_id").agg(
        F.countDistinct("precursor_id").alias("precursors"),
        F.countDistinct("peptide_id").alias("peptides"),
        F.countDistinct("protein_id").alias("proteins"),
    ).collect()
    assert set(approx) == {r["run_id"] for r in exact}
    for r in exact:
        for c in ("precursors", "peptides", "proteins"):
            a, e = approx[r["run_id"]][c], r[c]
            assert abs(a - e) <= (2 if e < 40 else 0.05 * e), (c, a, e)


def _rank_ok(values, got, q):
    n = len(values)
    below = sum(1 for v in values if v < got)
    upto = sum(1 for v in values if v <= got)
    target = q * n
    slack = 0.01 * n + 1
    return got in values and below <= target + slack and upto >= target - slack


def test_score_deciles_within_rank_error(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    rows = peakgroup_jobs.metric_rows(Tables(spark, sf)).collect()
    got = peakgroup_jobs.approx_score_quantiles(spark, sf).collect()
    for r in got:
        values = sorted(x["score"] for x in rows if x["run_id"] == r["run_id"] and x["decoy"] == r["decoy"])
        assert _rank_ok(values, r["value"], r["decile"] / 10)


def test_approx_median_matches_exact_nullness(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    approx = {(r[0], r[1], r[2]): r[3] for r in quantification.approx_median_intensity(spark, sf).collect()}
    exact = {}
    t = Tables(spark, sf)
    from diaspark.operators import quantify as qt

    scored, points = quantification.scores_and_points(t)
    kept = qt.confident_rows(qt.allowed_rows(scored, quantification.fr.global_allow_list(t)), points)
    for r in kept.select("run_id", "precursor_id", "apex_intensity").collect():
        exact.setdefault((r[0], r[1]), []).append(r[2])
    for (run, prec, acc), value in approx.items():
        vals = sorted(v for v in exact.get((run, prec), []) if v is not None)
        if not vals:
            assert value is None
        else:
            assert _rank_ok(vals, value, 0.5)


def test_subsample_is_deterministic_and_whole(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    a = peakgroup_jobs.subsample_runs(spark, sf).collect()
    b = peakgroup_jobs.subsample_runs(spark, sf).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    chosen = {(r["run_id"], r["precursor_id"]) for r in a}
    feats = Tables(spark, sf)["feature"].collect()
    for f in feats:
        if (f["run_id"], f["precursor_id"]) in chosen:
            assert (f["run_id"], f["id"], f["precursor_id"]) in {(r[0], r[1], r[2]) for r in a}
    pairs = {(f["run_id"], f["precursor_id"]) for f in feats}
    share = len(chosen) / len(pairs)
    assert 0.08 <= share <= 0.12, share
