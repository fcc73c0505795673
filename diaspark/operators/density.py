"""q-values from smoothed target and decoy score densities instead of counts.

Each run's scores are first placed between its own quantiles, which a mergeable sketch gives, so a
place says what share of the run scores lower. One extreme score then moves no other one, and no cell
of the grid holds more than its share unless scores are equal. Target and decoy histograms over these
places are smoothed with a Gaussian kernel (bandwidth by Silverman's rule per run and class), and
the smoothed tail masses replace the counts ``T(x)`` and ``D(x)`` of the counting estimator. The grid
has ``bins`` cells per run whatever the data size, so smoothing and tail sums stay small; rows get
their q-value by a join on (run, cell).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diaspark.functions.broadcast import per_run

QUANTILES = 100


def place(score: str) -> Column:
    """Where a score lies among the ascending quantiles ``_edges`` of its run, from 0 to 1. Equal
    quantiles count as the first of them."""
    below = F.size(F.filter("_edges", lambda e: e < F.col(score)))
    low, high = F.try_element_at("_edges", F.greatest(below, F.lit(1))), F.try_element_at("_edges", below + 1)
    inside = F.coalesce((F.col(score) - low) / (high - low), F.lit(0.0))
    return F.when(below == 0, 0.0).otherwise((below - 1 + inside) / F.lit(QUANTILES))


def density_qvalues(rows: DataFrame, score: str, decoy: str = "decoy", bins: int = 512, out: str = "qvalue") -> DataFrame:
    """``rows`` with the q-value of each score; null scores get null and don't count."""
    names, scored = rows.columns, rows.filter(F.col(score).isNotNull())
    edges = scored.groupBy("run_id").agg(F.percentile_approx(score, [i / QUANTILES for i in range(QUANTILES + 1)], 10000).alias("_edges"))
    width = F.lit(1 / bins)
    cell = F.least(F.floor(F.col("_place") * bins), F.lit(bins - 1)).cast("int")
    with_cell = scored.join(per_run(edges), "run_id").withColumn("_place", place(score)).withColumn("_cell", cell)
    hist = with_cell.groupBy("run_id", decoy, "_cell").agg(F.count(F.lit(1)).alias("_n"))
    # Silverman bandwidth in grid cells, per run and class.
    bw = (
        with_cell.groupBy("run_id", decoy)
        .agg(F.stddev_pop("_place").alias("_sd"), F.count(F.lit(1)).alias("_cnt"), F.first(width).alias("_w"))
        .select(
            "run_id",
            decoy,
            F.greatest(
                F.lit(1.0), F.lit(1.06) * F.coalesce(F.col("_sd"), F.lit(0.0)) * F.pow(F.col("_cnt"), F.lit(-0.2)) / F.col("_w")
            ).alias("_h"),
        )
    )
    reach = math.ceil(1.6 * bins)  # 3 bandwidths: a deviation is at most half the range, so none exceeds this
    offsets = rows.sparkSession.range(-reach, reach + 1).select(F.col("id").cast("int").alias("_off"))
    smooth = (
        hist.join(bw, ["run_id", decoy])
        .join(F.broadcast(offsets), F.abs(F.col("_off")) <= F.ceil(F.lit(3.0) * F.col("_h")))
        .select(
            "run_id",
            decoy,
            # mass smoothed past an end of the grid stays in its last cell
            F.greatest(F.lit(0), F.least(F.lit(bins - 1), F.col("_cell") + F.col("_off"))).alias("_cell"),
            (F.col("_n") * F.exp(-0.5 * F.pow(F.col("_off") / F.col("_h"), 2)) / F.col("_h")).alias("_m"),
        )
        .groupBy("run_id", "_cell")
        .agg(
            F.sum(F.when(F.col(decoy) == 0, F.col("_m")).otherwise(0.0)).alias("_t"),
            F.sum(F.when(F.col(decoy) == 1, F.col("_m")).otherwise(0.0)).alias("_d"),
        )
    )
    # One run's grid (at most `bins` rows) per window partition.
    w_desc = Window.partitionBy("run_id").orderBy(F.col("_cell").desc()).rowsBetween(Window.unboundedPreceding, 0)
    w_asc = Window.partitionBy("run_id").orderBy("_cell").rowsBetween(Window.unboundedPreceding, 0)
    tails = smooth.select("run_id", "_cell", F.sum("_t").over(w_desc).alias("_tg"), F.sum("_d").over(w_desc).alias("_dg"))
    fdr = F.when(F.col("_tg") <= 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.col("_dg") / F.col("_tg")))
    q = tails.select("run_id", "_cell", fdr.alias("_fdr")).select(
        "run_id", "_cell", F.min("_fdr").over(w_asc).alias(out)
    )
    joined = rows.join(per_run(edges), "run_id", "left").withColumn("_place", F.when(F.col(score).isNotNull(), place(score))).withColumn("_cell", cell)
    return joined.join(per_run(q), ["run_id", "_cell"], "left").select(*names, out)
