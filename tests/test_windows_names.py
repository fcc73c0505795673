from pyspark.sql import functions as F

from diaspark.functions.columns import run_name
from diaspark.operators.windows import assign_windows


def test_run_names(spark):
    # Made-up file names covering paths, blanks, multiple dots and case.
    names = ["a/s1.scored.tsv", "x/RT1.mzML", " /d/ run7.MZML ", "plain"]
    df = spark.createDataFrame([(n,) for n in names], "filename string")
    got = [r[0] for r in df.select(run_name("filename")).collect()]
    assert got == ["s1", "RT1", "run7", "plain"]


def windows(spark):
    bounds = [(400.0 + 25 * i, 425.0 + 25 * i) for i in range(4)]
    return spark.createDataFrame(
        [(1, i + 1, s, e) for i, (s, e) in enumerate(bounds)],
        "run_id long, window_index int, window_start double, window_end double",
    )


def test_assignment_edges(spark):
    prec = spark.createDataFrame(
        [(1, 430.5), (2, 399.9), (3, 500.0), (4, 450.0), (5, 424.9999)], "precursor_id long, precursor_mz double"
    )
    got = {r["precursor_id"]: r["window_index"] for r in assign_windows(prec, windows(spark)).collect()}
    assert got == {1: 2, 4: 3, 5: 1}
    margin = {r["precursor_id"] for r in assign_windows(prec, windows(spark), 1.0).collect()}
    assert 5 not in margin and 1 in margin


def test_binned_join_equals_naive(spark):
    prec = spark.range(0, 400).select(
        F.col("id").alias("precursor_id"), (F.lit(390.0) + F.col("id") * 0.3).alias("precursor_mz")
    )
    w = windows(spark)
    naive = prec.join(w, (w.window_start <= prec.precursor_mz) & (prec.precursor_mz < w.window_end - 0.5))
    expect = sorted((r["precursor_id"], r["window_index"]) for r in naive.collect())
    got = sorted((r["precursor_id"], r["window_index"]) for r in assign_windows(prec, w, 0.5).collect())
    assert got == expect
