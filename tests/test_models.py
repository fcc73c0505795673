"""Trained models in the jobs that use them, and odd input for those that train."""

import os

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from diaspark.operators.density import density_qvalues
from diaspark.operators.peakgroup_model import learn_weights
from diaspark.operators.scoring import load_model, save_model
from diaspark.plans import peakgroup_jobs, quantification, training_jobs, workflows
from diaspark.sources.schemas import CLASSIFIER_FEATURES
from diaspark.sources.tables import Tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_any_pipeline_scores_fragments_and_runs_the_workflow(spark, folder, tmp_path):
    tables = Tables(spark, folder)
    rows = training_jobs.stored_rows(tables).dropna(subset=CLASSIFIER_FEATURES)
    steps = [VectorAssembler(inputCols=CLASSIFIER_FEATURES, outputCol="features"), LogisticRegression(labelCol="target", regParam=0.01)]
    model = Pipeline(stages=steps).fit(rows)
    save_model(model, spark, f"{tmp_path}/model")
    scored = quantification.scored_fragments(tables, model).select("run_id", "feature_id", "transition_id", "protein_id", "fragment_score", "fragment_qvalue")
    again = quantification.scored_fragments(tables, load_model(spark, f"{tmp_path}/model")).select(*scored.columns)
    assert scored.where("fragment_score IS NOT NULL").count() > 0 and scored.exceptAll(again).count() == 0
    assert scored.count() == quantification.fragment_table(spark, folder).count()
    weights = model.stages[1].coefficients.toArray()
    row = rows.first()
    first = scored.where((F.col("run_id") == row.run_id) & (F.col("feature_id") == row.feature_id) & (F.col("transition_id") == row.transition_id)).first()
    assert first is None or np.isclose(first.fragment_score, weights @ [row[c] for c in CLASSIFIER_FEATURES] + model.stages[1].intercept)
    matrix = workflows.optimized_workflow(spark, folder, model)
    assert matrix.columns == quantification.quant_matrix(spark, folder).columns and matrix.where("intensity IS NULL").count() == 0


def test_workflows_end_in_their_matrices(spark, folder):
    matrix = workflows.optimized_workflow(spark, folder)
    assert 0 < matrix.count() == matrix.select("protein", "precursor", "run_id").distinct().count()
    names = {r.run_name for r in quantification.run_names(spark, folder).where("NOT name_collision").collect()}
    wide = workflows.baseline_workflow(spark, folder)
    assert names < set(wide.columns) and wide.count() == wide.select("precursor_id").distinct().count() > 0
    aligned = {(r.precursor_id, r.run_id): r.intensity for r in workflows.align_features(spark, folder).collect()}
    cells = [v for r in workflows.alignment_matrix(spark, folder).collect() for v in r[1:] if v is not None]
    assert sorted(cells) == sorted(v for v in aligned.values() if v is not None)


def test_an_outlier_moves_no_other_qvalue(spark):
    rng = np.random.default_rng(4)
    rows = [(1, float(rng.normal(2.0 if i % 2 else 0.0)), 1 - i % 2) for i in range(2000)]
    q = lambda extra: {r.score: r.qvalue for r in density_qvalues(spark.createDataFrame(rows + extra, "run_id long, score double, decoy int"), "score").collect()}
    before, after = q([]), q([(1, 1e9, 0)])
    assert sum(v < 0.05 for v in before.values()) > 100
    assert max(abs(after[s] - v) for s, v in before.items()) < 0.01


def test_a_missing_sub_score_does_not_stop_learning(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(1500):
        decoy = i % 2
        a, b = rng.normal(0 if decoy else 2, 1, size=2)
        rows.append((1, i // 2, i, decoy, float(a), float(b) if rng.random() < 0.95 else None, 1.0 if i % 100 == 0 else None))
    df = spark.createDataFrame(rows, "run_id long, precursor_id long, feature_id long, decoy int, a double, b double, c double")
    weights = dict(learn_weights(df, ["a", "b", "c"]))
    assert weights["a"] > 0.3 and weights["b"] > 0.3 and weights["c"] == 0.0


def test_runs_without_any_score_keep_their_row(spark, folder, monkeypatch):
    everything = peakgroup_jobs.metric_rows
    runs = sorted(r.id for r in spark.read.parquet(f"{folder}/run_files.parquet").select("id").distinct().collect())
    monkeypatch.setattr(peakgroup_jobs, "metric_rows", lambda tables: everything(tables).where(F.col("run_id") != runs[0]))
    found = {r.run_id: r.threshold for r in peakgroup_jobs.precision_threshold(spark, folder).collect()}
    assert sorted(found) == runs and found[runs[0]] is None


def test_filtered_training_keeps_what_it_should(spark, folder):
    rows = training_jobs.stored_rows(Tables(spark, folder))
    first, again = training_jobs.train_qvalue_filtered(spark, folder), training_jobs.train_qvalue_filtered(spark, folder)
    assert first.exceptAll(again).count() == 0
    _, removed = training_jobs.noise_pruned_from(rows)
    assert all(r.removed_decoys == 0 for r in removed.collect())
