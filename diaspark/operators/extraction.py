"""Signals of library precursors in the measured spectra: chromatograms, candidate peak groups,
and intensities for the gaps of the quantitative matrix.

What is looked for is a table of targets: an m/z and a retention time in one run, from the run's
calibrated line. Peaks and targets meet on a grid over run, time and logarithmic m/z whose cells
are as large as the tolerances, so a target touches two cells each way, and the join is an equi
join with an exact test. Fragment scans also join on their isolation window. A cell holds a small
part of one run, so neither a large run nor a crowded m/z makes a hot key.

Tolerances are full widths. Only runs whose calibration passes have targets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diaspark.functions.broadcast import per_run
from diaspark.operators.fragments import run_names
from diaspark.operators.rt import calibrate_rt
from diaspark.operators.windows import precursor_window_assignment
from diaspark.sources.tables import Tables, spectrum_peaks

PPM, PPM_SURVEY, RT_WINDOW, PEAK_WIDTH = 30.0, 20.0, 600.0, 30.0


def near_peaks(peaks: DataFrame, targets: DataFrame, keys: list[str], ppm: float, rt_width: float) -> DataFrame:
    """Every pair of a peak and a target with equal ``keys``, at most half of ``ppm`` of
    ``target_mz`` and half of ``rt_width`` seconds apart. Both tables have the keys; targets also
    have ``target_mz`` and ``target_rt``, peaks ``mz`` and ``rt``."""
    half_mz, half_rt = ppm * 1e-6 / 2, rt_width / 2
    mz_cell = lambda mz: F.floor(F.log(mz) / math.log1p(ppm * 1e-6))
    rt_cell = lambda rt: F.floor(rt / rt_width)
    edge = 1 + 1e-6  # cells are chosen a little wider than the exact test, which rounds otherwise
    mz, rt = F.col("target_mz"), F.col("target_rt")
    spread = targets.withColumn("mz_cell", F.explode(F.sequence(mz_cell(mz * (1 - half_mz * edge)), mz_cell(mz * (1 + half_mz * edge)))))
    spread = spread.withColumn("rt_cell", F.explode(F.sequence(rt_cell(rt - half_rt * edge), rt_cell(rt + half_rt * edge))))
    placed = peaks.withColumns({"mz_cell": mz_cell(F.col("mz")), "rt_cell": rt_cell(F.col("rt"))})
    pairs = placed.join(spread, [*keys, "mz_cell", "rt_cell"])
    return pairs.where((F.abs(F.col("mz") - mz) <= mz * half_mz) & (F.abs(F.col("rt") - rt) <= half_rt)).drop("mz_cell", "rt_cell")


def precursor_targets(tables: Tables) -> DataFrame:
    """``(run_id, precursor_id, window_index, precursor_mz, target_rt)``: where each library
    precursor, decoys included, is expected in each run whose calibration passes."""
    lines = calibrate_rt(tables).where("passed").select("run_id", "slope", "intercept")
    library = tables["precursor"].select(F.col("id").alias("precursor_id"), "precursor_mz", "library_rt")
    assigned = precursor_window_assignment(tables).select("run_id", "precursor_id", "window_index")
    expected = F.col("intercept") + F.col("slope") * F.col("library_rt")
    return assigned.join(per_run(lines), "run_id").join(library, "precursor_id").select("run_id", "precursor_id", "window_index", "precursor_mz", expected.alias("target_rt"))


def fragment_matches(tables: Tables, targets: DataFrame, ppm: float = PPM, rt_width: float = RT_WINDOW) -> DataFrame:
    """Peaks of fragment scans that a transition of a target can have made: same isolation window,
    product m/z and time."""
    transitions = tables["transition"].select(F.col("id").alias("transition_id"), "precursor_id", F.col("product_mz").alias("target_mz"))
    wanted = targets.drop("precursor_mz").join(transitions, "precursor_id")
    peaks = spectrum_peaks(tables).where("ms_level = 2").select("run_id", "window_index", "scan_id", "rt", "mz", "intensity")
    return near_peaks(peaks, wanted, ["run_id", "window_index"], ppm, rt_width)


def survey_matches(tables: Tables, targets: DataFrame, ppm: float = PPM_SURVEY, rt_width: float = RT_WINDOW) -> DataFrame:
    """Peaks of survey scans at the precursor m/z and time of a target."""
    peaks = spectrum_peaks(tables).where("ms_level = 1").select("run_id", "scan_id", "rt", "mz", "intensity")
    return near_peaks(peaks, targets.withColumnRenamed("precursor_mz", "target_mz"), ["run_id"], ppm, rt_width)


def extract_chromatograms(tables: Tables) -> DataFrame:
    """Summed intensity and number of peaks per trace and scan: fragment traces (``ms_level`` 2) for
    each transition, survey traces (``ms_level`` 1, no transition) for each precursor.

    A run whose calibration fails has one row with status ``no calibration`` instead."""
    targets = precursor_targets(tables)
    signal = (F.first("rt").alias("rt"), F.sum("intensity").alias("intensity"), F.count(F.lit(1)).alias("peaks"))
    fragments = fragment_matches(tables, targets).groupBy("run_id", "precursor_id", "transition_id", "scan_id").agg(*signal)
    once = targets.drop("window_index").distinct()  # overlapping windows list a precursor twice
    survey = survey_matches(tables, once).groupBy("run_id", "precursor_id", "scan_id").agg(*signal)
    found = fragments.withColumn("ms_level", F.lit(2)).unionByName(survey.withColumn("ms_level", F.lit(1)), allowMissingColumns=True)
    out = found.withColumn("status", F.lit("extracted")).unionByName(uncalibrated_runs(tables).select("run_id", F.lit("no calibration").alias("status")), allowMissingColumns=True)
    return out.select("run_id", "precursor_id", "transition_id", "ms_level", "scan_id", "rt", "intensity", "peaks", "status")


def uncalibrated_runs(tables: Tables) -> DataFrame:
    """Runs that are left out, with the number of anchors found and the fit."""
    names = run_names(tables).select("run_id", "run_name")
    return calibrate_rt(tables).where("not passed").join(names, "run_id").select("run_id", "run_name", "anchors", "r2")


def detect_peakgroups(tables: Tables, ppm: float = PPM, ppm_survey: float = PPM_SURVEY, rt_window: float = RT_WINDOW, peak_width: float = PEAK_WIDTH, n: int = 5) -> DataFrame:
    """The ``n`` best candidate peak groups of every library precursor and run.

    A scan's signal is the sum over all transitions. A candidate is a scan without a better one
    within half a peak width; more signal is better, then the earlier scan, then the smaller id.
    Areas sum what lies within half a peak width of the candidate."""
    half = peak_width / 2
    targets = precursor_targets(tables)
    scans = fragment_matches(tables, targets, ppm, rt_window).groupBy("run_id", "precursor_id", "scan_id").agg(
        F.min("rt").alias("rt"), F.sum("intensity").alias("signal"), F.size(F.collect_set("transition_id")).cast("bigint").alias("fragments")
    )
    goodness = "struct(signal, -rt, -scan_id)"
    around = f"OVER (PARTITION BY run_id, precursor_id ORDER BY rt RANGE BETWEEN {half}D PRECEDING AND {half}D FOLLOWING)"
    peaks = scans.where("signal > 0").selectExpr("*", f"max({goodness}) {around} = {goodness} AS best", f"sum(signal) {around} AS area").where("best")
    order = Window.partitionBy("run_id", "precursor_id").orderBy(F.desc("signal"), "rt", "scan_id")
    chosen = peaks.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)
    at_apex = chosen.select("run_id", "precursor_id", "position", F.col("rt").alias("target_rt")).join(targets.select("run_id", "precursor_id", "precursor_mz").distinct(), ["run_id", "precursor_id"])
    survey = survey_matches(tables, at_apex, ppm_survey, peak_width).groupBy("run_id", "precursor_id", "position").agg(F.sum("intensity").alias("ms1_area"))
    return chosen.join(survey, ["run_id", "precursor_id", "position"], "left").select(
        "run_id", "precursor_id", "position", F.col("rt").alias("apex_rt"), F.col("signal").alias("apex_signal"), "fragments", "area", F.coalesce("ms1_area", F.lit(0.0)).alias("ms1_area")
    )


def fill_gaps(matrix: DataFrame, tables: Tables, max_rt_diff: float = 30.0, top: int = 3) -> DataFrame:
    """The long matrix with ``filled`` false, and a row with ``filled`` true for each missing cell that
    the run's spectra can fill: the sum of the precursor's ``top`` strongest fragments near its
    expected time, each at its highest peak. Measured cells stay as they are, and cells without any
    matching peak stay missing. ``matrix`` is read several times."""
    identity = ["protein", "peptide", "precursor", "charge", "rt"]
    targets = precursor_targets(tables)
    runs = targets.select("run_id", F.col("precursor_id").alias("precursor")).distinct()
    missing = matrix.select(*identity).distinct().join(runs, "precursor").join(matrix, ["protein", "peptide", "precursor", "charge", "run_id"], "left_anti")
    gaps = missing.select("run_id", F.col("precursor").alias("precursor_id")).distinct()
    found = fragment_matches(tables, targets.join(gaps, ["run_id", "precursor_id"], "left_semi"), PPM, 2 * max_rt_diff)
    strongest = found.groupBy("run_id", "precursor_id", "transition_id").agg(F.max("intensity").alias("highest"))
    ordered = F.slice(F.sort_array(F.collect_list("highest"), asc=False), 1, top)
    total = strongest.groupBy("run_id", "precursor_id").agg(F.aggregate(ordered, F.lit(0.0), lambda a, x: a + x).alias("intensity"))
    filled = missing.join(total.withColumnRenamed("precursor_id", "precursor"), ["run_id", "precursor"]).join(per_run(run_names(tables).select("run_id", "run_name")), "run_id")
    return matrix.withColumn("filled", F.lit(False)).unionByName(filled.withColumn("filled", F.lit(True)))
