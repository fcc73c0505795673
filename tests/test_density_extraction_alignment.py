import os

import numpy as np

from diaspark.operators.alignment import align_features
from diaspark.operators.density import density_qvalues
from diaspark.operators.extraction import near_peaks
from diaspark.plans.spectra_jobs import extract_chromatograms, write_detected_peakgroups
from diaspark.plans.sql import load_sql

from .oracle import duck, spark_rows


def test_density_qvalue_laws(spark):
    rng = np.random.default_rng(3)
    rows = [(1 + i % 2, float(rng.normal(1.5 if i % 3 else 0.0)), 0 if i % 3 else 1) for i in range(2000)]
    df = spark.createDataFrame(rows, "run_id long, score double, decoy int")
    out = density_qvalues(df, "score").collect()
    for run in (1, 2):
        pts = sorted((r["score"], r["qvalue"]) for r in out if r["run_id"] == run)
        assert all(0.0 <= q <= 1.0 for _, q in pts)
        assert all(b[1] <= a[1] + 1e-12 for a, b in zip(pts, pts[1:]))
    assert min(r["qvalue"] for r in out) < 0.05


def test_grid_join_equals_naive(spark):
    rng = np.random.default_rng(5)
    targets = [(1 + t % 2, t, float(300 + 7.3 * t), float(60 * (t % 7))) for t in range(50)]
    offsets = (-40, -15, -14, 0, 10, 15, 16, 60)
    peaks = [(run, s, float(15 * s), float(mz * (1 + rng.choice(offsets) * 1e-6))) for run, _, mz, _ in targets for s in range(-10, 40)]
    p = spark.createDataFrame(peaks, "run_id long, scan_id long, rt double, mz double")
    t = spark.createDataFrame(targets, "run_id long, target long, target_mz double, target_rt double")
    got = sorted(tuple(r) for r in near_peaks(p, t, ["run_id"], 30.0, 90.0).select("target", "scan_id", "mz").collect())
    expect = sorted((i, s, mz) for run, i, x, at in targets for r, s, rt, mz in peaks if r == run and abs(mz - x) <= x * 15e-6 and abs(rt - at) <= 45)
    assert got == expect and len(got) > 100


def test_chromatograms_sum_the_measured_fragment_peaks(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    _, lines = duck(folder, load_sql("calibrate_rt"))
    values = ", ".join(f"({run}, {slope}, {intercept})" for run, _, slope, intercept, _, passed in lines if passed)
    _, expect = duck(folder, f"""
        SELECT p.run_id, t.id, p.scan_id, SUM(p.intensity), COUNT(*)
        FROM (SELECT DISTINCT * FROM read_parquet('{folder}/spectrum_peak.parquet') WHERE ms_level = 2) p
        JOIN (VALUES {values}) c(run_id, slope, intercept) ON c.run_id = p.run_id
        JOIN (SELECT DISTINCT id, isolation_windows FROM run_files) r ON r.id = p.run_id
        JOIN transition t ON abs(p.mz - t.product_mz) <= t.product_mz * 15e-6
        JOIN precursor q ON q.id = t.precursor_id AND abs(p.rt - c.intercept - c.slope * q.library_rt) <= 300
        WHERE isolation_windows[p.window_index]."start" <= q.precursor_mz AND q.precursor_mz < isolation_windows[p.window_index]."end"
        GROUP BY ALL""")
    found = extract_chromatograms(spark, folder).where("status = 'extracted' and ms_level = 2")
    assert expect and spark_rows(found.select("run_id", "transition_id", "scan_id", "intensity", "peaks"))[1] == expect


def test_survey_traces_and_runs_without_calibration(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = extract_chromatograms(spark, folder).collect()
    _, lines = duck(folder, load_sql("calibrate_rt"))
    assert {r.run_id for r in rows if r.status == "no calibration"} == {r[0] for r in lines if not r[5]}
    survey = [r for r in rows if r.ms_level == 1]
    assert survey and all(r.transition_id is None and r.intensity > 0 for r in survey)
    assert len({(r.run_id, r.precursor_id, r.scan_id) for r in survey}) == len(survey)


def test_written_candidates_name_the_runs_left_out(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    write_detected_peakgroups(spark, folder, str(tmp_path))
    kept = {r.run_id for r in spark.read.parquet(f"{tmp_path}/peakgroups").collect()}
    out = {r.run_id for r in spark.read.parquet(f"{tmp_path}/runs_left_out").collect()}
    runs = {r.id for r in spark.read.parquet(f"{folder}/run_files.parquet").collect()}
    assert kept and not kept & out and kept | out <= runs
    assert any(f.name.startswith("run_id=") for f in (tmp_path / "peakgroups").iterdir())


def test_density_keeps_the_mass_of_a_small_run(spark):
    scores = [(1, float(s), int(s % 3 == 0)) for s in range(20)]
    out = {r.score: r.qvalue for r in density_qvalues(spark.createDataFrame(scores, "run_id long, score double, decoy int"), "score").collect()}
    assert abs(out[0.0] - 7 / 13) < 0.02  # from the lowest score on, all mass counts


def test_alignment_recovers_planted_shift(spark):
    # Run 2 elutes everything at 1.1 x reference + 20 s; each precursor also has a wrong
    # candidate 200 s away with a slightly worse q-value.
    cands, rows_id = [], 0
    for p in range(30):
        ref_rt = 600.0 + 40 * p
        for run, rt in ((1, ref_rt), (2, 1.1 * ref_rt + 20)):
            rows_id += 1
            cands.append((run, rows_id, p, rt, 0.001 if run == 1 else 0.005, 1.0))
            rows_id += 1
            cands.append((run, rows_id, p, rt + 200, 0.006, 2.0))
    c = spark.createDataFrame(cands, "run_id long, feature_id long, precursor_id long, rt double, qvalue double, intensity double")
    mapping = spark.createDataFrame([(2, 1 / 1.1, -20 / 1.1)], "run_id long, slope double, intercept double")
    out = align_features(c, mapping, max_rt_diff=30.0).collect()
    assert len(out) == 60
    assert all(r["intensity"] == 1.0 for r in out)
    assert max(r["rt_diff"] for r in out) < 1e-6
