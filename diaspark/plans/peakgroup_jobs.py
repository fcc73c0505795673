"""Jobs over peak groups, global inference, isolation windows, retention time and QC.

Each job takes a Spark session and the directory of input tables and returns a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diaspark.functions.columns import default_fragment_score
from diaspark.operators import audit, metrics, peakgroups as pg, rt, windows
from diaspark.operators.fragments import run_names, training_set
from diaspark.sources.tables import Tables


def reduce_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Best-scoring peak group per precursor and run."""
    return pg.reduce_runs(pg.scored_peakgroups(Tables(spark, sf_dir)))


def top_peakgroups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five best candidate peak groups per precursor and run."""
    return pg.top_peakgroups(Tables(spark, sf_dir))


def peakgroup_qvalues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-run peak-group q-values from the given scores, counting rank 1 peak groups."""
    return pg.peakgroup_qvalues_from_scores(Tables(spark, sf_dir))


def apply_peakgroup_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Default peak-group weights applied to every peak group (each its own group)."""
    return pg.apply_peakgroup_weights(Tables(spark, sf_dir)).select("run_id", "feature_id", "score", "rank", "qvalue")


def write_peakgroup_scores(scores: DataFrame, path: str) -> None:
    """Store per-run peak-group scores, partitioned by run."""
    scores.write.mode("overwrite").partitionBy("run_id").parquet(path)


def peptide_qvalues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Experiment-wide peptide q-values from each peptide's best peak group over all runs."""
    tables = Tables(spark, sf_dir)
    return pg.peptide_qvalues(pg.reduce_runs(pg.scored_peakgroups(tables)), tables)


def protein_qvalues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Experiment-wide protein q-values from each protein's best peak group over all runs."""
    tables = Tables(spark, sf_dir)
    return pg.protein_qvalues(pg.reduce_runs(pg.scored_peakgroups(tables)), tables)


def write_global_scores(qvalues: DataFrame, key: str, path: str) -> None:
    """Store a global score table (context 'global')."""
    pg.global_score_table(qvalues, key).write.mode("overwrite").parquet(path)


def backpropagate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Experiment-wide peptide and protein q-values on every peak group."""
    return pg.backpropagate(Tables(spark, sf_dir))


def precursor_detection_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs in which each library precursor is confidently detected."""
    return pg.precursor_detection_frequency(Tables(spark, sf_dir))


def subsample_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About a tenth of each run's precursors with all their peak groups."""
    return pg.subsample_runs(Tables(spark, sf_dir))


def export_peakgroups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Confident target peak groups per run with proteins and fragment ids."""
    tables = Tables(spark, sf_dir)
    return pg.export_peakgroups(tables, run_names(tables))


def metric_rows(tables: Tables) -> DataFrame:
    """Training rows with the default fragment score; rows without a score are left out."""
    return (
        training_set(tables)
        .select("run_id", "decoy", default_fragment_score().alias("score"))
        .filter(F.col("score").isNotNull())
    )


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fixed-threshold target/decoy classification counts."""
    return metrics.confusion_matrix(metric_rows(Tables(spark, sf_dir)))


def classification_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 per run and overall."""
    return metrics.classification_metrics(metric_rows(Tables(spark, sf_dir)))


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """AUC of hard predictions per run and overall."""
    return metrics.hard_auc(metric_rows(Tables(spark, sf_dir)))


def score_auc_per_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """AUC of the continuous default score per run."""
    return metrics.score_auc(metric_rows(Tables(spark, sf_dir)))


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ROC points of the default score per run."""
    return metrics.roc_curve(metric_rows(Tables(spark, sf_dir)))


def precision_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lowest score threshold reaching 90% target precision per run."""
    tables = Tables(spark, sf_dir)
    runs = tables["run_files"].select(F.col("id").alias("run_id")).distinct()
    return runs.join(metrics.precision_threshold(metric_rows(tables)), "run_id", "left")


def score_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Target and decoy score histograms per run."""
    return metrics.score_histogram(metric_rows(Tables(spark, sf_dir)))


def approx_score_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate score deciles per run and class."""
    return metrics.approx_score_quantiles(metric_rows(Tables(spark, sf_dir)))


def zero_column_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classifier feature columns that are 0 in every row of a run."""
    return audit.zero_column_audit(training_set(Tables(spark, sf_dir)))


def repeated_row_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exactly repeated rows per per-run table and run."""
    return audit.repeated_row_audit(Tables(spark, sf_dir))


def orphan_row_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows the fragment-table joins would lose, counted per run and reason."""
    return audit.orphan_row_audit(audit.orphan_rows(Tables(spark, sf_dir)))


def library_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Failing library checks per check and table."""
    return audit.library_validation(Tables(spark, sf_dir))


def sub_score_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-run profile of every classifier feature."""
    return audit.sub_score_profile(Tables(spark, sf_dir))


def shared_peptide_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Peptides shared by several proteins."""
    return audit.shared_peptide_report(Tables(spark, sf_dir))


def run_isolation_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validated isolation windows per run."""
    return windows.run_isolation_windows(Tables(spark, sf_dir))


def precursor_window_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Isolation window(s) of each run holding each precursor's m/z."""
    return windows.precursor_window_assignment(Tables(spark, sf_dir))


def window_identification_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Library and identified target precursors per run and window."""
    return windows.window_identification_load(Tables(spark, sf_dir))


def calibrate_rt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-run RT calibration on anchor peptides."""
    return rt.calibrate_rt(Tables(spark, sf_dir))


def run_rt_mapping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-run RT line onto the pooled reference run."""
    return rt.run_rt_mapping(Tables(spark, sf_dir))


def run_qc_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identification depth and RT agreement per run."""
    return rt.run_qc_metrics(Tables(spark, sf_dir))


def approx_identified_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate identified precursors, peptides and proteins per run."""
    return rt.approx_identified_counts(Tables(spark, sf_dir))


def apply_stored_weights(spark: SparkSession, sf_dir: str, weights_path: str, group_id: str = "precursor") -> DataFrame:
    """Apply a stored peak-group weight table (as written by the weight-learning job)."""
    from diaspark.operators.peakgroup_model import WEIGHTS_SCHEMA, weights_from_frame

    weights, intercept = weights_from_frame(spark.read.schema(WEIGHTS_SCHEMA).parquet(weights_path))
    return pg.apply_peakgroup_weights(Tables(spark, sf_dir), weights, intercept, group_id)
