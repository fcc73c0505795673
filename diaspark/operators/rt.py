"""Retention-time calibration, run-to-reference mapping and per-run quality metrics.

Fits are least-squares lines computed with Spark's ``regr_*`` aggregates, one group
per run; no run's points are ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diaspark.functions.columns import DEFAULT_FDR, strictly_below
from diaspark.operators.fragments import run_names
from diaspark.operators.peakgroups import scored_peakgroups
from diaspark.sources.tables import Tables


def best_confident_points(tables: Tables, max_qvalue: float = DEFAULT_FDR) -> DataFrame:
    """Per run and precursor, the rank 1 peak group under the limit (ties: smallest
    feature id): run_id, precursor_id, exp_rt."""
    pg = scored_peakgroups(tables).filter((F.col("rank") == 1) & strictly_below("qvalue", max_qvalue))
    return pg.groupBy("run_id", "precursor_id").agg(F.min_by("exp_rt", "feature_id").alias("exp_rt"))


def _fit(y: str, x: str) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("_n"),
        F.regr_slope(F.col(y), F.col(x)).alias("_slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("_intercept"),
        F.regr_r2(F.col(y), F.col(x)).alias("_r2"),
        F.var_pop(F.col(x)).alias("_vx"),
    ]


def _usable() -> Column:
    return (F.col("_n") >= 2) & (F.col("_vx") > 0)


def calibrate_rt(tables: Tables, min_rsq: float = 0.7, anchor_prefix: str = "RTKIT_STANDARD") -> DataFrame:
    """Per run: line exp_rt = intercept + slope * library_rt over anchor peptides and
    whether its r2 reaches ``min_rsq``."""
    prot = tables["protein"].filter(F.col("protein_accession").startswith(anchor_prefix)).select(
        F.col("id").alias("protein_id")
    )
    anchor_peptides = tables["peptide_protein_mapping"].join(prot, "protein_id").select("peptide_id").distinct()
    anchors = (
        tables["precursor"]
        .filter(F.col("decoy") == 0)
        .select(F.col("id").alias("precursor_id"), "peptide_id", "library_rt")
        .join(anchor_peptides, "peptide_id", "left_semi")
    )
    pts = best_confident_points(tables).join(anchors, "precursor_id")
    fit = pts.groupBy("run_id").agg(*_fit("exp_rt", "library_rt"))
    runs = tables["run_files"].select(F.col("id").alias("run_id")).distinct()
    out = runs.join(fit, "run_id", "left")
    good = F.coalesce(_usable(), F.lit(False))
    r2 = F.when(good, F.col("_r2"))
    return out.select(
        "run_id",
        F.coalesce("_n", F.lit(0)).cast("long").alias("anchors"),
        F.when(good, F.col("_slope")).alias("slope"),
        F.when(good, F.col("_intercept")).alias("intercept"),
        r2.alias("r2"),
        F.coalesce(r2 >= F.lit(min_rsq), F.lit(False)).alias("passed"),
    )


def run_rt_mapping(tables: Tables, reference_run: str = "POOL_REF_long_gradient") -> DataFrame:
    """Per run other than the reference: line reference_rt = intercept + slope * run_rt
    over target precursors confidently found in both."""
    names = run_names(tables)
    ref_ids = names.filter(F.col("run_name") == reference_run).select("run_id")
    prec = tables["precursor"].filter(F.col("decoy") == 0).select(F.col("id").alias("precursor_id"))
    pts = best_confident_points(tables).join(prec, "precursor_id", "left_semi")
    ref = pts.join(ref_ids, "run_id", "left_semi").select("precursor_id", F.col("exp_rt").alias("reference_rt"))
    others = pts.join(ref_ids, "run_id", "left_anti")
    fit = others.join(ref, "precursor_id").groupBy("run_id").agg(*_fit("reference_rt", "exp_rt"))
    runs = names.select("run_id").join(ref_ids, "run_id", "left_anti")
    out = runs.join(fit, "run_id", "left")
    good = F.coalesce(_usable(), F.lit(False))
    return out.select(
        "run_id",
        F.coalesce("_n", F.lit(0)).cast("long").alias("shared"),
        F.when(good, F.col("_slope")).alias("slope"),
        F.when(good, F.col("_intercept")).alias("intercept"),
        F.when(good, F.col("_r2")).alias("r2"),
    )


def run_qc_metrics(tables: Tables, max_qvalue: float = DEFAULT_FDR) -> DataFrame:
    """Per run: peak groups, confidently identified target and decoy precursors, and the
    median |delta_rt| of the confident target peak groups."""
    prec = tables["precursor"].select(F.col("id").alias("precursor_id"), "decoy")
    pg = scored_peakgroups(tables).join(prec, "precursor_id")
    conf = (F.col("rank") == 1) & strictly_below("qvalue", max_qvalue)
    stats = pg.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("peak_groups"),
        F.countDistinct(F.when(conf & (F.col("decoy") == 0), F.col("precursor_id"))).alias("target_ids"),
        F.countDistinct(F.when(conf & (F.col("decoy") == 1), F.col("precursor_id"))).alias("decoy_ids"),
        F.median(F.when(conf & (F.col("decoy") == 0), F.abs("delta_rt"))).alias("median_abs_delta_rt"),
    )
    names = run_names(tables).select("run_id", "run_name")
    return names.join(stats, "run_id", "left").select(
        "run_id",
        "run_name",
        F.coalesce("peak_groups", F.lit(0)).cast("long").alias("peak_groups"),
        F.coalesce("target_ids", F.lit(0)).cast("long").alias("target_ids"),
        F.coalesce("decoy_ids", F.lit(0)).cast("long").alias("decoy_ids"),
        "median_abs_delta_rt",
    )


def approx_identified_counts(tables: Tables, max_qvalue: float = DEFAULT_FDR, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct identified precursors, peptides and proteins per run (HyperLogLog++)."""
    prec = tables["precursor"].filter(F.col("decoy") == 0).select(F.col("id").alias("precursor_id"), "peptide_id")
    pg = scored_peakgroups(tables).filter(strictly_below("qvalue", max_qvalue)).select("run_id", "precursor_id")
    ids = pg.join(prec, "precursor_id").join(tables["peptide_protein_mapping"], "peptide_id", "left")
    return ids.groupBy("run_id").agg(
        F.approx_count_distinct("precursor_id", rsd).alias("precursors"),
        F.approx_count_distinct("peptide_id", rsd).alias("peptides"),
        F.approx_count_distinct("protein_id", rsd).alias("proteins"),
    )
