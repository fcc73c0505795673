"""Jobs that train and apply models: fragment classifier variants, out-of-fold
probabilities, confident learning, learned peak-group weights, and the quantitative
matrix built from a trained classifier's q-values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diaspark.operators import training as tr
from diaspark.operators.fragments import training_set
from diaspark.operators.peakgroup_model import learn_weights, training_peakgroups, weights_frame
from diaspark.operators.peakgroups import subsample_runs
from diaspark.operators.scoring import LinearModel, load_model, save_model
from diaspark.plans.quantification import matrix_long, scored_fragments
from diaspark.session import stored
from diaspark.sources.schemas import CLASSIFIER_FEATURES
from diaspark.sources.tables import Tables


TRAINING = ["run_id", "feature_id", "transition_id", "decoy", "target", *CLASSIFIER_FEATURES]


def _rows(tables: Tables) -> DataFrame:
    return tr.feature_rows(training_set(tables))


def stored_rows(tables: Tables) -> DataFrame:
    """The training rows, joined once and stored, for methods that read them in many rounds."""
    return stored(_rows(tables).select(*TRAINING))


def standardize_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean and population scale of the twelve classifier features over all runs."""
    return tr.standardize_fit(_rows(Tables(spark, sf_dir)))


def fragment_classifier(tables: Tables) -> LinearModel:
    return tr.fit_fragment_classifier(stored_rows(tables))


def train_fragment_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Model table of the logistic fragment classifier."""
    return fragment_classifier(Tables(spark, sf_dir)).to_frame(spark)


def train_and_save_fragment_classifier(spark: SparkSession, sf_dir: str, path: str) -> LinearModel:
    """Train, store the model table, and read it back as the model used for scoring."""
    save_model(fragment_classifier(Tables(spark, sf_dir)), spark, path)
    return load_model(spark, path)


def cv_probabilities(tables: Tables) -> DataFrame:
    return stored(tr.cv_probability(stored_rows(tables)))


def cv_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Out-of-fold target probability per fragment row, two folds per run."""
    return cv_probabilities(Tables(spark, sf_dir)).select(
        "run_id", "feature_id", "transition_id", "fold", "probability"
    )


def confident_joint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Given against confidently inferred labels."""
    return tr.confident_joint(tr.confident_joint_labels(cv_probabilities(Tables(spark, sf_dir))))


def noise_pruned(tables: Tables) -> tuple[LinearModel, DataFrame]:
    return noise_pruned_from(stored_rows(tables))


def noise_pruned_from(rows: DataFrame) -> tuple[LinearModel, DataFrame]:
    return tr.noise_pruned_model(rows, tr.confident_joint_labels(stored(tr.cv_probability(rows))))


def train_noise_pruned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Model table refitted after dropping rows with likely wrong labels."""
    model, _ = noise_pruned(Tables(spark, sf_dir))
    return model.to_frame(spark)


def write_noise_pruned(spark: SparkSession, sf_dir: str, out_dir: str) -> LinearModel:
    """Store the pruned model and the removed-row counts per run."""
    model, removed = noise_pruned(Tables(spark, sf_dir))
    save_model(model, spark, f"{out_dir}/model")
    removed.write.mode("overwrite").parquet(f"{out_dir}/removed_rows")
    return model


def train_qvalue_filtered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Model table refitted on decoys and the targets under 1% FDR."""
    _, model = tr.qvalue_filtered_model(stored_rows(Tables(spark, sf_dir)))
    return model.to_frame(spark)


def classifier_quant_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantitative matrix (top3, 1% limits) from the confident-learning classifier's q-values."""
    tables = Tables(spark, sf_dir)
    model, _ = noise_pruned(tables)
    return matrix_long(tables, "top3", model)


def write_classifier_quant_matrix(spark: SparkSession, sf_dir: str, out_dir: str) -> None:
    """Save the model, the scored fragment table and the wide matrix."""
    from diaspark.operators.fragments import run_names
    from diaspark.operators.matrix import write_wide_matrix

    tables = Tables(spark, sf_dir)
    model = write_noise_pruned(spark, sf_dir, f"{out_dir}/classifier")
    scored_fragments(tables, model).write.mode("overwrite").partitionBy("run_id").parquet(f"{out_dir}/scored_fragments")
    m = matrix_long(tables, "top3", model).persist()
    write_wide_matrix(m, run_names(tables), f"{out_dir}/matrix")
    m.unpersist()


def peakgroup_training_rows(tables: Tables, ratio: float = 0.1) -> DataFrame:
    chosen = subsample_runs(tables, ratio).select("run_id", "feature_id")
    rows = training_peakgroups(tables["feature_ms2"], tables["feature"].withColumnRenamed("id", "feature_id"), tables["precursor"])
    return rows.join(chosen, ["run_id", "feature_id"], "left_semi")


def learned_peakgroup_weights(tables: Tables) -> list[tuple[str, float]]:
    return learn_weights(peakgroup_training_rows(tables))


def learn_peakgroup_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learned peak-group sub-score weights plus an intercept row."""
    return weights_frame(spark, learned_peakgroup_weights(Tables(spark, sf_dir)))


def write_peakgroup_weights(spark: SparkSession, sf_dir: str, path: str) -> None:
    """Store the learned weights as the model table read by the weight-applying job."""
    learn_peakgroup_weights(spark, sf_dir).coalesce(1).write.mode("overwrite").parquet(path)


def removed_per_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows removed by confident learning per run."""
    _, removed = noise_pruned(Tables(spark, sf_dir))
    return removed.select("run_id", F.col("removed").cast("long"), F.col("removed_decoys").cast("long"))
