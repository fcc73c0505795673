"""Run names that clash as columns, stored models, and missing sub-scores."""

from pyspark.sql import functions as F

from diaspark.sources.schemas import PEAKGROUP_SUBSCORES
from diaspark.operators.matrix import matrix_column_names
from diaspark.operators.peakgroup_model import learn_weights
from diaspark.operators.scoring import LinearModel, load_model, save_model


def test_column_names_differ_whatever_their_case(spark):
    runs = [(1, "S1", False), (2, "s1", False), (3, "RT", False), (4, "a", True), (5, "a", True), (6, "A_4", False)]
    names = [n.lower() for _, n in matrix_column_names(spark.createDataFrame(runs, "run_id long, run_name string, name_collision boolean"))]
    assert len({*names, "protein", "peptide", "precursor", "charge", "rt"}) == len(runs) + 5


def test_stored_model_keeps_the_order_of_terms(spark, tmp_path):
    model = LinearModel.default_fragment()
    save_model(model, spark, str(tmp_path / "model"))
    assert load_model(spark, str(tmp_path / "model")) == model


def test_one_null_in_every_sub_score_does_not_stop_training(spark):
    cols = list(PEAKGROUP_SUBSCORES)
    rows = spark.range(1200).select(
        (F.col("id") % 2).alias("run_id"), F.col("id").alias("precursor_id"), F.col("id").alias("feature_id"), (F.col("id") % 3 == 0).cast("int").alias("decoy"),
        *[F.when(F.col("id") != i, F.rand(i) + F.when(F.col("id") % 3 > 0, 1.0 + (i == 0)).otherwise(0.0)).alias(c) for i, c in enumerate(cols)],
    )
    weights = dict(learn_weights(rows, cols, xeval_num_iter=1, rounds=1))
    assert set(weights) == set(cols) and sum(w != 0 for w in weights.values()) == len(cols)
