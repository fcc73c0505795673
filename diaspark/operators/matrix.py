"""The precursor-by-run quantitative matrix.

Kept long: one row per matrix row and run with a non-null intensity, plus the
precursor's consensus retention time (median over runs). The wide form (one
intensity column per run) is produced only at the sink, by a pivot with an explicit,
sorted list of run names: the number of columns is the number of runs, which is why
only run names ever reach the driver.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diaspark.functions.broadcast import per_run
MATRIX_COLUMNS = ["protein", "peptide", "precursor", "charge", "rt", "run_id", "run_name", "intensity"]


def quant_matrix(quant: DataFrame, names: DataFrame) -> DataFrame:
    """Long matrix from per-run quantities; matrix rows null in every run disappear.

    The consensus RT is the median of a precursor's per-run RTs. A precursor has as many rows in each
    run as it has accessions, all with one RT, which leaves the median as it is."""
    consensus = F.median("rt").over(Window.partitionBy("precursor_id"))
    present = quant.withColumn("consensus_rt", consensus).filter(F.col("intensity").isNotNull())
    return (
        present.join(per_run(names.select("run_id", "run_name")), "run_id", "left")
        .select(
            F.col("protein_accession").alias("protein"),
            F.col("modified_sequence").alias("peptide"),
            F.col("precursor_id").alias("precursor"),
            F.col("precursor_charge").alias("charge"),
            F.col("consensus_rt").alias("rt"),
            "run_id",
            "run_name",
            "intensity",
        )
    )


def consensus_rt(quant: DataFrame) -> DataFrame:
    """Per (precursor, run): the run's RT, the median over runs and the deviation."""
    per_run = quant.filter(F.col("rt").isNotNull()).select("run_id", "precursor_id", "rt").distinct()
    stats = per_run.groupBy("precursor_id").agg(
        F.median("rt").alias("consensus_rt"), F.count(F.lit(1)).alias("runs")
    )
    return per_run.join(stats, "precursor_id").select(
        "precursor_id",
        "run_id",
        "rt",
        "consensus_rt",
        (F.col("rt") - F.col("consensus_rt")).alias("deviation"),
        "runs",
    )


FIXED_COLUMNS = ("protein", "peptide", "precursor", "charge", "rt")


def matrix_column_names(names: DataFrame) -> list[tuple[int, str]]:
    """(run_id, column name) per run, sorted by name. Column names ignore case, so a name that
    equals another run's or a fixed column's gets the run id appended, again if need be, until
    all differ. One row per run reaches the driver."""
    rows = names.select("run_id", "run_name", "name_collision").distinct().collect()
    names = {r["run_id"]: f"{r['run_name']}_{r['run_id']}" if r["name_collision"] else r["run_name"] for r in rows}
    while True:
        uses = Counter([*FIXED_COLUMNS, *(n.lower() for n in names.values())])
        clashes = [i for i, n in names.items() if uses[n.lower()] > 1]
        if not clashes:
            break
        names |= {i: f"{names[i]}_{i}" for i in clashes}
    cols = list(names.items())
    return sorted(cols, key=lambda x: (x[1], x[0]))


def wide_matrix(matrix: DataFrame, names: DataFrame) -> DataFrame:
    """Pivot the long matrix: protein, peptide, precursor, charge, rt, one column per run."""
    cols = matrix_column_names(names)
    spark = matrix.sparkSession
    colmap = spark.createDataFrame(cols, "run_id long, _col string")
    keyed = matrix.join(F.broadcast(colmap), "run_id")
    wide = (
        keyed.groupBy("protein", "peptide", "precursor", "charge", "rt")
        .pivot("_col", [c for _, c in cols])
        .agg(F.first("intensity"))
    )
    return wide.select("protein", "peptide", "precursor", "charge", "rt", *[F.col(f"`{c}`") for _, c in cols])


def write_wide_matrix(matrix: DataFrame, names: DataFrame, path: str) -> None:
    """Tab-separated wide matrix with a header and no index column, rows sorted by
    protein, peptide, precursor and charge."""
    wide = wide_matrix(matrix, names).orderBy("protein", "peptide", "precursor", "charge")
    wide.write.mode("overwrite").option("sep", "\t").option("header", True).csv(path)


def matrix_completeness(matrix: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: matrix rows quantified and missing; plus an overall row (run_id null)
    counting rows quantified in every run and rows missing in at least one.

    The two experiment-wide numbers (matrix rows, runs) are single scalars."""
    key = ["protein", "peptide", "precursor", "charge"]
    run_ids = runs.select("run_id").distinct()
    n_runs = run_ids.count()
    per_row = matrix.groupBy(*key).agg(F.countDistinct("run_id").alias("runs_q"))
    summary = per_row.agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.when(F.col("runs_q") >= F.lit(n_runs), 1).otherwise(0)).alias("every"),
    ).first()
    total = int(summary["total"] or 0)
    every = int(summary["every"] or 0)
    per_run = matrix.groupBy("run_id").agg(F.countDistinct(*key).alias("quantified"))
    run_rows = run_ids.join(per_run, "run_id", "left").select(
        "run_id", F.coalesce("quantified", F.lit(0)).cast("long").alias("quantified")
    )
    all_row = matrix.sparkSession.createDataFrame([(None, every)], "run_id long, quantified long")
    both = run_rows.unionByName(all_row)
    return both.select(
        "run_id",
        "quantified",
        (F.lit(total) - F.col("quantified")).cast("long").alias("missing"),
        (F.col("quantified") / F.lit(total)).alias("share") if total > 0 else F.lit(None).cast("double").alias("share"),
    )
