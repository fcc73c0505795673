"""Choosing a fragment classifier: all of them are trained on the same runs and compared by what each
lets pass.

Every fragment is scored by all models in one pass. From then on a model's view of a run counts as a
run of its own, so q-values and quantities of all models come from one plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diaspark.functions.broadcast import per_run
from diaspark.functions.columns import DEFAULT_FDR
from diaspark.operators import training as tr
from diaspark.operators.fdr import qvalue_thresholds
from diaspark.operators.fragments import fragment_table, global_allow_list, run_names
from diaspark.operators.matrix import write_wide_matrix
from diaspark.operators.metrics import score_auc
from diaspark.operators.quantify import quantify_precursors
from diaspark.operators.scoring import LinearModel, fragment_qvalue_points, save_model, with_features
from diaspark.plans.quantification import matrix_long
from diaspark.plans.training_jobs import noise_pruned_from, stored_rows
from diaspark.session import stored
from diaspark.sources.schemas import CLASSIFIER_FEATURES
from diaspark.sources.tables import Tables

#: What scoring and quantifying need of a fragment row.
SCORED = [
    "run_id", "feature_id", "transition_id", "protein_id", "precursor_id", "protein_accession", "modified_sequence", "precursor_charge",
    "apex_intensity", "rt_apex", "peakgroup_qvalue", "decoy", "allowed", *CLASSIFIER_FEATURES,
]


def trained_models(rows: DataFrame) -> dict[str, LinearModel]:
    """The default score and the four trained classifiers, by name."""
    first, filtered = tr.qvalue_filtered_model(rows)
    return {
        "default": LinearModel.default_fragment(), "initial": first, "precision_90": tr.precise_model(rows, first),
        "qvalue_cutoff": filtered, "lnl": noise_pruned_from(rows)[0],
    }


def numbered_views(tables: Tables, models: dict[str, LinearModel]) -> DataFrame:
    """``(view, model, of_run)`` with an array ``views`` of the numbers of a run's views, in the order of
    the models. One row per run and model."""
    runs = tables["run_files"].select(F.col("id").alias("of_run")).distinct()
    first = (F.row_number().over(Window.orderBy("of_run")) * len(models)).cast("bigint")  # a row per run
    runs = runs.withColumn("views", F.array(*(first + k for k in range(len(models)))))
    return runs.select("of_run", "views", F.posexplode(F.array(*map(F.lit, models))).alias("k", "model")).withColumn("view", F.col("views")[F.col("k")]).drop("k")


def in_views(rows: DataFrame, models: dict[str, LinearModel], numbered: DataFrame) -> DataFrame:
    """Each row once per model, with the model's ``fragment_score`` and the view's number as ``run_id``."""
    kept = [c for c in rows.columns if c != "run_id"]
    runs = numbered.select(F.col("of_run").alias("run_id"), "views").distinct()
    scores = F.array(*(m.score() for m in models.values()))
    pairs = F.inline(F.arrays_zip(F.col("views").alias("run_id"), scores.alias("fragment_score")))
    return with_features(rows).join(per_run(runs), "run_id").select(*kept, pairs)


def compare_models(tables: Tables, training: DataFrame, models: dict[str, LinearModel]) -> DataFrame:
    """Per model and run: how well scores tell targets from decoys, the confident target fragments, and
    the precursors that get an intensity."""
    numbered = numbered_views(tables, models)
    scored = in_views(stored(with_features(fragment_table(tables, flag_allowed=True)).select(*SCORED)), models, numbered)
    # Only confident scores decide here, a small part of all distinct ones.
    points = stored(fragment_qvalue_points(scored).where(F.col("fragment_qvalue") < DEFAULT_FDR))
    lowest = qvalue_thresholds(points, ["run_id"], "fragment_score", "fragment_qvalue", DEFAULT_FDR)
    confident = scored.where("decoy = 0").join(per_run(lowest), "run_id").where("fragment_score >= _threshold")
    fragments = confident.groupBy("run_id").agg(F.count(F.lit(1)).alias("confident_fragments"))
    quantities = quantify_precursors(scored, global_allow_list(tables), points=points).where("intensity IS NOT NULL")
    precursors = quantities.groupBy("run_id").agg(F.count_distinct("precursor_id").alias("quantified_precursors"))
    auc = score_auc(in_views(training, models, numbered).where("fragment_score IS NOT NULL").select("run_id", "decoy", F.col("fragment_score").alias("score")))
    out = numbered.select("of_run", "model", F.col("view").alias("run_id"))
    for found in (auc, fragments, precursors):  # a few rows per run
        out = out.join(per_run(found), "run_id", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return out.select("model", F.col("of_run").alias("run_id"), "auc", count("confident_fragments"), count("quantified_precursors"))


def compare_classifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the fragment classifiers, score and quantify all runs with each, and report what each keeps."""
    tables = Tables(spark, sf_dir)
    rows = stored_rows(tables)
    return compare_models(tables, rows, trained_models(rows))


def write_compared_classifiers(spark: SparkSession, sf_dir: str, out_dir: str) -> None:
    """Store the comparison, each model with its means and scales, and each model's wide matrix."""
    tables = Tables(spark, sf_dir)
    rows = stored_rows(tables)
    models, names = trained_models(rows), run_names(tables)
    compare_models(tables, rows, models).write.mode("overwrite").parquet(f"{out_dir}/comparison")
    for name, model in models.items():
        save_model(model, spark, f"{out_dir}/models/{name}")
        write_wide_matrix(matrix_long(tables, model=model), names, f"{out_dir}/matrices/{name}")
