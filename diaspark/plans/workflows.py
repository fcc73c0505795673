"""End-to-end workflows as function composition over all runs.

* optimized: apply peak-group weights -> best peak group per run -> experiment-wide
  peptide and protein q-values -> backpropagation into the fragment table -> fragment
  scoring and per-run q-values -> quantitative matrix.
* baseline: subsample -> learn peak-group weights -> apply them -> global inference ->
  export confident peak groups -> align runs -> precursor-by-run matrix.

Re-scored peak groups and global scores replace the given ``score_ms2``,
``score_peptide`` and ``score_protein`` tables for the later steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diaspark.functions.columns import DEFAULT_PEAKGROUP_WEIGHTS
from diaspark.operators import alignment as al
from diaspark.operators import peakgroups as pg
from diaspark.operators import rt
from diaspark.operators.audit import require_valid_library
from diaspark.operators.fragments import run_names
from diaspark.plans.quantification import matrix_long
from diaspark.operators.scoring import Scorer
from diaspark.plans.training_jobs import fragment_classifier, learned_peakgroup_weights
from diaspark.sources.tables import Tables


def rescored_tables(
    spark: SparkSession,
    sf_dir: str,
    weights: Sequence[tuple[str, float]],
    group_id: str,
) -> Tables:
    """Tables whose peak-group scores and global peptide/protein scores come from the
    given sub-score weights."""
    base = Tables(spark, sf_dir)
    scored = pg.apply_peakgroup_weights(base, weights, group_id=group_id)
    reduced = pg.reduce_runs(scored)
    pep = pg.global_score_table(pg.peptide_qvalues(reduced, base), "peptide_id")
    prot = pg.global_score_table(pg.protein_qvalues(reduced, base), "protein_id")
    score_ms2 = scored.select(
        "feature_id",
        "run_id",
        "score",
        F.lit(None).cast("double").alias("pvalue"),
        "qvalue",
        F.lit(None).cast("double").alias("pep"),
        "rank",
    )
    # The re-scored tables feed several later joins; writing them to the checkpoint
    # folder keeps the later plans small and the scoring from being recomputed.
    score_ms2, pep, prot = (df.checkpoint(eager=True) for df in (score_ms2, pep, prot))
    t = Tables(spark, sf_dir)
    t.override("score_ms2", score_ms2, cleaned=True)
    t.override("score_peptide", pep, cleaned=True)
    t.override("score_protein", prot, cleaned=True)
    return t


def optimized_workflow(spark: SparkSession, sf_dir: str, model: Scorer | None = None, continue_on_invalid_library: bool = False) -> DataFrame:
    """Classifier-side workflow with the default peak-group weights; long matrix (top3).

    Fragments are scored by ``model``, for example one that ``load_model`` read, or else by a
    classifier trained on these runs. Stops first when the assay library fails its checks, unless
    told to continue."""
    tables = Tables(spark, sf_dir)
    require_valid_library(tables, continue_on_invalid_library)
    model = model or fragment_classifier(tables)
    return matrix_long(rescored_tables(spark, sf_dir, DEFAULT_PEAKGROUP_WEIGHTS, "feature_id"), model=model)


def candidates(tables: Tables, names: DataFrame) -> DataFrame:
    """Confident target peak groups (run, peptide and protein limits) as alignment input."""
    return pg.export_peakgroups(tables, names).select(
        "run_id", "feature_id", "precursor_id", "rt", F.col("m_score").alias("qvalue"), "intensity"
    )


def aligned(tables: Tables) -> DataFrame:
    names = run_names(tables)
    return al.align_features(candidates(tables, names), rt.run_rt_mapping(tables))


def align_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One peak group per precursor and run, RT-consistent with the precursor's best one."""
    return aligned(Tables(spark, sf_dir))


def alignment_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aligned intensities: one row per precursor, one column per run."""
    tables = Tables(spark, sf_dir)
    return al.wide_alignment(aligned(tables), run_names(tables), {"intensity": ""})


def write_alignment_matrix(spark: SparkSession, sf_dir: str, out_path: str) -> None:
    """Write the aligned intensities as tab-separated text."""
    al.write_wide(alignment_matrix(spark, sf_dir), out_path)


def run_rt_alignment_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aligned peak groups with their seed run and retention-time deviation, for review."""
    return al.run_rt_alignment(Tables(spark, sf_dir))


def write_run_rt_alignment_matrix(spark: SparkSession, sf_dir: str, out_path: str) -> None:
    """Write the review table: per run an intensity and a deviation column."""
    tables = Tables(spark, sf_dir)
    wide = al.wide_alignment(al.run_rt_alignment(tables), run_names(tables), {"intensity": "", "rt_deviation": "_rt_deviation"}, ("precursor_id", "modified_sequence", "charge", "seed_run_id"))
    al.write_wide(wide, out_path)


def baseline_workflow(spark: SparkSession, sf_dir: str, continue_on_invalid_library: bool = False) -> DataFrame:
    """Learned weights on a subsample, applied to all runs, then global inference,
    export, alignment and the matrix. Stops first when the library fails its checks."""
    require_valid_library(Tables(spark, sf_dir), continue_on_invalid_library)
    weights = learned_peakgroup_weights(Tables(spark, sf_dir))
    tables = rescored_tables(spark, sf_dir, weights, "precursor")
    return al.wide_alignment(aligned(tables), run_names(tables), {"intensity": ""})
