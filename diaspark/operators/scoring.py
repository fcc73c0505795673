"""Scoring fragment rows with a linear model and attaching per-run q-values.

A model is a small table: one row per classifier feature with ``mean``, ``scale`` and
``weight``, plus a row ``intercept`` holding the weight only. The score of a row is
``intercept + sum(weight * (x - mean) / scale)``; it is null when a feature with a
non-zero weight is null. The model is tiny and is read into the plan as literals, so
scoring stays a whole-stage-codegen projection.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from diaspark.functions.columns import DEFAULT_FRAGMENT_WEIGHTS, linear_score, rt_length
from diaspark.operators.fdr import qvalue_points
from diaspark.session import path_exists
from diaspark.sources.schemas import CLASSIFIER_FEATURES

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("feature_name", T.StringType(), False),
        T.StructField("mean", T.DoubleType(), True),
        T.StructField("scale", T.DoubleType(), True),
        T.StructField("weight", T.DoubleType(), True),
    ]
)


@dataclass
class LinearModel:
    """Intercept and per-feature ``(name, weight, mean, scale)`` terms, in summation order."""

    terms: list[tuple[str, float, float | None, float | None]] = field(default_factory=list)
    intercept: float = 0.0

    @classmethod
    def default_fragment(cls) -> LinearModel:
        """The default fragment score, as a model over unstandardised features."""
        used = dict(DEFAULT_FRAGMENT_WEIGHTS)
        terms = [(n, w, 0.0, 1.0) for n, w in DEFAULT_FRAGMENT_WEIGHTS]
        terms += [(n, 0.0, 0.0, 1.0) for n in CLASSIFIER_FEATURES if n not in used]
        return cls(terms, 0.0)

    def score(self):
        return linear_score(self.terms, self.intercept)

    def to_rows(self) -> list[tuple]:
        rows = [(n, m, s, w) for n, w, m, s in self.terms]
        rows.append(("intercept", None, None, float(self.intercept)))
        return rows

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.to_rows(), MODEL_SCHEMA)

    @classmethod
    def from_frame(cls, df: DataFrame, order: list[str] | None = None) -> LinearModel:
        """Read a model table (a handful of rows) back into a model."""
        rows = {r["feature_name"]: r for r in df.collect()}
        intercept = float(rows["intercept"]["weight"] or 0.0) if "intercept" in rows else 0.0
        names = order or [n for n in CLASSIFIER_FEATURES if n in rows]
        terms = [(n, float(rows[n]["weight"] or 0.0), rows[n]["mean"], rows[n]["scale"]) for n in names if n in rows]
        return cls(terms, intercept)


#: What can score fragments: a model table, or any fitted classification pipeline.
Scorer = LinearModel | PipelineModel


def save_model(model: Scorer, spark: SparkSession, path: str) -> None:
    """Store a model at ``path``, in place of what is there.

    A pipeline has its own form. A linear model is a table in one small file, with the position of
    each term, as the order of summation decides the last bits of a score."""
    if isinstance(model, PipelineModel):
        model.write().overwrite().save(path)
        return
    rows = [(i, *row) for i, row in enumerate(model.to_rows())]
    stored = T.StructType([T.StructField("position", T.IntegerType(), False), *MODEL_SCHEMA])
    spark.createDataFrame(rows, stored).coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> Scorer:
    """The model that :func:`save_model` stored."""
    if path_exists(spark, path, "text", "metadata"):  # only a pipeline has this part
        return PipelineModel.load(path)
    rows = spark.read.parquet(path)
    order = [r["feature_name"] for r in rows.orderBy("position").collect() if r["feature_name"] != "intercept"]
    return LinearModel.from_frame(rows, order)


def with_features(rows: DataFrame) -> DataFrame:
    """Add ``rt_length`` (peak width) to rows carrying ``rt_start`` and ``rt_end``."""
    if "rt_length" in rows.columns:
        return rows
    return rows.withColumn("rt_length", rt_length())


def pipeline_scores(rows: DataFrame, model: PipelineModel, score_col: str) -> DataFrame:
    """Rows with the margin for class 1 of any fitted classification pipeline over the twelve features.
    A row that lacks a feature has no score."""
    known = reduce(Column.__and__, (F.col(c).isNotNull() for c in CLASSIFIER_FEATURES))
    given = F.struct(*rows.columns).alias("_row")
    found = model.transform(rows.select(given, *(F.coalesce(c, F.lit(0.0)).alias(c) for c in CLASSIFIER_FEATURES), known.alias("_known")))
    margin = vector_to_array("rawPrediction")[1]
    return found.select("_row.*", F.when(F.col("_known"), margin).alias(score_col))


def fragment_scores(fragments: DataFrame, model: Scorer | None = None, score_col: str = "fragment_score") -> DataFrame:
    """Rows with the model's score (no q-values)."""
    model = model or LinearModel.default_fragment()
    rows = with_features(fragments)
    scored = pipeline_scores(rows, model, score_col) if isinstance(model, PipelineModel) else rows.withColumn(score_col, model.score())
    return scored if "rt_length" in fragments.columns else scored.drop("rt_length")


def fragment_qvalue_points(scored: DataFrame, score_col: str = "fragment_score", qvalue_col: str = "fragment_qvalue") -> DataFrame:
    """Per-run q-value of every distinct fragment score, counted over all rows."""
    return qvalue_points(scored, ["run_id"], score_col, "decoy", out=qvalue_col)
