"""Fitting and comparing read their rows many times, so these must be stored, not joined anew."""

import os

from diaspark.operators import training
from diaspark.operators.scoring import LinearModel
from diaspark.plans import comparison_jobs, training_jobs
from diaspark.sources.tables import Tables


def shuffles_of_fits(monkeypatch, job):
    """Shuffles in the plan of the rows of each fit."""
    seen, fit = [], training.fit_fragment_classifier

    def spied(rows, *args, **kwargs):
        seen.append(rows._jdf.queryExecution().executedPlan().toString().count("hashpartitioning"))
        return fit(rows, *args, **kwargs)

    monkeypatch.setattr(training, "fit_fragment_classifier", spied)
    job()
    return seen


def test_filtering_by_qvalue_shuffles_no_rows(spark, data_dir, monkeypatch):
    rows = training_jobs.stored_rows(Tables(spark, os.path.join(data_dir, "sf0.001")))
    assert shuffles_of_fits(monkeypatch, lambda: training.qvalue_filtered_model(rows)) == [0, 0]


def test_pruned_rows_are_joined_once(spark, data_dir, monkeypatch):
    rows = training_jobs.stored_rows(Tables(spark, os.path.join(data_dir, "sf0.001")))
    assert shuffles_of_fits(monkeypatch, lambda: training_jobs.noise_pruned_from(rows)) == [0]


def test_compared_models_share_one_fragment_table(spark, data_dir):
    tables = Tables(spark, os.path.join(data_dir, "sf0.001"))
    compared = comparison_jobs.compare_models(tables, training_jobs.stored_rows(tables), {"default": LinearModel.default_fragment()})
    assert not [f for f in compared.inputFiles() if "feature_transition" in f]
