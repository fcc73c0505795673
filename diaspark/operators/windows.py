"""Isolation windows: per-run window tables and the assignment of precursors to windows.

The assignment is a range condition (``start <= mz < end - margin``). Rather than a
nested-loop join of the library against every window of every run, both sides are
put on integer m/z bins: a window is exploded to the bins it spans and a precursor
lands in one bin, so the join is an equi join on ``bin`` plus the exact residual
condition. Output size is the number of assignments, not library x windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diaspark.functions.columns import DEFAULT_FDR
from diaspark.operators.peakgroups import detected
from diaspark.sources.tables import Tables


def run_isolation_windows(tables: Tables) -> DataFrame:
    """One row per run and window in list order, flagged invalid when an end is missing,
    start >= end, or the window does not start where the previous one ended."""
    rf = tables["run_files"].select("id", "isolation_windows").distinct()
    w = rf.select(F.col("id").alias("run_id"), F.posexplode("isolation_windows").alias("_pos", "_w"))
    w = w.select(
        "run_id",
        (F.col("_pos") + 1).cast("int").alias("window_index"),
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
    )
    order = Window.partitionBy("run_id").orderBy("window_index")
    prev_end = F.lag("window_end").over(order)
    ok = (
        F.col("window_start").isNotNull()
        & F.col("window_end").isNotNull()
        & (F.col("window_start") < F.col("window_end"))
        & ((F.col("window_index") == 1) | F.coalesce(F.col("window_start") == prev_end, F.lit(False)))
    )
    return w.select("run_id", "window_index", "window_start", "window_end", F.coalesce(ok, F.lit(False)).alias("valid"))


def assign_windows(
    precursors: DataFrame, windows: DataFrame, min_upper_edge_dist: float = 0.0, bin_width: float = 1.0
) -> DataFrame:
    """Binned range join: (run, precursor, window) for ``start <= mz < end - margin``."""
    upper = F.col("window_end") - F.lit(min_upper_edge_dist)
    wb = windows.filter(
        F.col("window_start").isNotNull() & F.col("window_end").isNotNull() & (upper > F.col("window_start"))
    ).select(
        "run_id",
        "window_index",
        "window_start",
        "window_end",
        F.explode(
            F.sequence(
                F.floor(F.col("window_start") / bin_width).cast("long"),
                F.floor(upper / bin_width).cast("long"),
            )
        ).alias("_bin"),
    )
    pb = precursors.select("precursor_id", "precursor_mz", F.floor(F.col("precursor_mz") / bin_width).cast("long").alias("_bin"))
    joined = pb.join(wb, "_bin").filter(
        (F.col("window_start") <= F.col("precursor_mz")) & (F.col("precursor_mz") < F.col("window_end") - F.lit(min_upper_edge_dist))
    )
    return joined.select("run_id", "precursor_id", "window_index", "window_start", "window_end")


def precursor_window_assignment(tables: Tables, min_upper_edge_dist: float = 0.0) -> DataFrame:
    prec = tables["precursor"].select(F.col("id").alias("precursor_id"), "precursor_mz")
    return assign_windows(prec, run_isolation_windows(tables), min_upper_edge_dist)


def window_identification_load(tables: Tables, max_qvalue: float = DEFAULT_FDR) -> DataFrame:
    """Per run and window (empty ones included): target precursors in it, how many were
    identified in that run, and the share."""
    windows = run_isolation_windows(tables)
    prec = tables["precursor"].filter(F.col("decoy") == 0).select(F.col("id").alias("precursor_id"), "precursor_mz")
    assigned = assign_windows(prec, windows)
    ident = detected(tables, max_qvalue).withColumn("_id", F.lit(1))
    per = (
        assigned.join(ident, ["run_id", "precursor_id"], "left")
        .groupBy("run_id", "window_index")
        .agg(F.countDistinct("precursor_id").alias("library_targets"), F.countDistinct(F.when(F.col("_id") == 1, F.col("precursor_id"))).alias("identified"))
    )
    out = windows.select("run_id", "window_index").join(per, ["run_id", "window_index"], "left")
    lt = F.coalesce("library_targets", F.lit(0)).cast("long")
    idn = F.coalesce("identified", F.lit(0)).cast("long")
    return out.select(
        "run_id",
        "window_index",
        lt.alias("library_targets"),
        idn.alias("identified"),
        F.when(lt > 0, idn / lt).alias("share"),
    )
