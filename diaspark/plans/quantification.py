"""Jobs of the quantification path: each takes a Spark session and the directory of
input tables and returns the job's result as a DataFrame (lazy; nothing is collected).

fragment table -> scoring and per-run q-values -> allow-list filter -> roll-up per
precursor and run -> long matrix with consensus retention time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diaspark.functions.broadcast import in_slices
from diaspark.functions.columns import DEFAULT_FDR
from diaspark.operators import fragments as fr
from diaspark.operators import matrix as mx
from diaspark.operators import quantify as qt
from diaspark.operators.scoring import LinearModel, Scorer, fragment_qvalue_points, fragment_scores, save_model
from diaspark.operators.fdr import attach_qvalues
from diaspark.sources.tables import Tables


def run_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run name per run file, with a flag for names shared by several runs."""
    return fr.run_names(Tables(spark, sf_dir))


def fragment_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The flat fragment table over all runs."""
    return fr.fragment_table(Tables(spark, sf_dir))


def global_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Proteins, peptides, global q-values and precursor ids."""
    return fr.global_table(Tables(spark, sf_dir))


def global_allow_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Confident target (accession, sequence) pairs at 1% protein and peptide FDR."""
    return fr.global_allow_list(Tables(spark, sf_dir))


def training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unscored fragment rows of all runs, tagged by run name."""
    return fr.training_set(Tables(spark, sf_dir))


def scored_fragments(tables: Tables, model: Scorer | None = None) -> DataFrame:
    """All fragment-table columns plus ``fragment_score`` and per-run ``fragment_qvalue``.

    The scored rows feed both the q-value points and the rows they are joined back to."""
    return _score_points(fragment_scores(fr.fragment_table(tables), model))


def _score_points(scored: DataFrame) -> DataFrame:
    points = fragment_qvalue_points(scored)
    return attach_qvalues(scored, points, ["run_id"], "fragment_score", "fragment_qvalue")


def scored_fragments_by_run(tables: Tables) -> DataFrame:
    """The rows of :func:`scored_fragments` under the default model, dealt to tasks by run for storing.

    A fragment has many measured columns, so these are moved only once. Annotations and q-values are
    found for rows of a few columns, which then meet the fragments of their peak group."""
    key, score = ["run_id", "feature_id"], LinearModel.default_fragment().score()
    fragments = tables["feature_transition"].where("feature_id IS NOT NULL").withColumn("fragment_score", score)
    groups = fr.scored_features(tables).join(fr.precursor_info(tables), "precursor_id")
    # An id that the library has several times gives as many rows.
    nth = F.row_number().over(Window.partitionBy("id").orderBy("annotation"))
    names = tables["transition"].select(F.col("id").alias("transition_id"), F.col("annotation").alias("transition_annotation"), nth.alias("nth"))
    known = fragments.select(*key, "transition_id", (F.col("fragment_score") + 0.0).alias("fragment_score")).join(names, "transition_id")  # no -0.0
    points = fragment_qvalue_points(known.join(groups.select(*key, "decoy"), key))
    known = attach_qvalues(known, points, ["run_id"], "fragment_score", "fragment_qvalue")

    parts = {"fragment": fragments, "peakgroup": groups, "known": known}
    packed = [rows.select(*key, F.struct(*(c for c in rows.columns if c not in key)).alias(name)) for name, rows in parts.items()]
    together = in_slices(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), packed), fragments, "feature_id")
    peakgroup = Window.partitionBy("run_id", "slice", "feature_id")
    met = together.select(*key, "fragment", F.collect_list("peakgroup").over(peakgroup).alias("peakgroups"), F.collect_set("known").over(peakgroup).alias("known"))
    own = F.filter("known", lambda k: (k.transition_id == F.col("fragment.transition_id")) & k.fragment_score.eqNullSafe(F.col("fragment.fragment_score")))
    own = F.transform(own, lambda k: F.struct(k.transition_annotation.alias("transition_annotation"), k.fragment_qvalue.alias("fragment_qvalue")))
    rows = met.where("fragment IS NOT NULL").select(*key, "fragment", "peakgroups", F.inline(own))
    rows = rows.select(*key, "fragment.*", "transition_annotation", "fragment_qvalue", F.inline("peakgroups"))
    return rows.select(*fr.FRAGMENT_TABLE_COLUMNS, "fragment_score", "fragment_qvalue")


def score_fragments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Default-model fragment scores and per-run q-values, one row per fragment-table row."""
    return scored_fragments(Tables(spark, sf_dir)).select(
        "run_id", "feature_id", "transition_id", "protein_id", "fragment_score", "fragment_qvalue"
    )


def fragment_qvalues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-run q-values of the fixed default fragment score over all fragment rows."""
    return scored_fragments(Tables(spark, sf_dir)).select(
        "run_id",
        "feature_id",
        "transition_id",
        "protein_id",
        F.col("fragment_score").alias("score"),
        F.col("fragment_qvalue").alias("qvalue"),
    )


def write_scored_fragments(
    spark: SparkSession, sf_dir: str, out_dir: str, model: Scorer | None = None
) -> None:
    """Write the scored fragment table partitioned by run, and the model beside it."""
    model = model or LinearModel.default_fragment()
    scored_fragments(Tables(spark, sf_dir), model).write.mode("overwrite").partitionBy("run_id").parquet(
        f"{out_dir}/scored_fragments"
    )
    save_model(model, spark, f"{out_dir}/model")


def write_fragment_table(spark: SparkSession, sf_dir: str, out_dir: str, max_rows: int = 5_000_000) -> None:
    """Write the fragment table partitioned by run, in files of at most ``max_rows`` rows.

    Rows are ordered by precursor and retention time over all files of a run, so a large run is
    written by many tasks, and reading one precursor skips all files but those that hold it."""
    order = ["run_id", "precursor_id", "rt_apex"]
    rows = fr.fragment_table(Tables(spark, sf_dir)).repartitionByRange(*order).sortWithinPartitions(*order)
    rows.write.mode("overwrite").option("maxRecordsPerFile", max_rows).partitionBy("run_id").parquet(f"{out_dir}/fragment_table")


def precursor_quantities(
    tables: Tables,
    method: str = "top3",
    model: Scorer | None = None,
    max_peakgroup_qvalue: float = DEFAULT_FDR,
    max_fragment_qvalue: float = DEFAULT_FDR,
    dedupe_shared: bool = False,
) -> DataFrame:
    qt.parse_method(method)
    scored, points = scores_and_points(tables, model)
    return qt.quantify_precursors(
        scored,
        fr.global_allow_list(tables),
        method,
        max_peakgroup_qvalue,
        max_fragment_qvalue,
        dedupe_shared,
        points=points,
    )


def scores_and_points(tables: Tables, model: Scorer | None = None) -> tuple[DataFrame, DataFrame]:
    """Scored fragment rows (without q-values) and the per-run q-value of every distinct score."""
    scored = fragment_scores(fr.fragment_table(tables, flag_allowed=True), model)
    return scored, fragment_qvalue_points(scored)


def quantify_precursors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top-3 intensity and RT per precursor-list entry at 1% peak-group and fragment FDR."""
    return precursor_quantities(Tables(spark, sf_dir))


def quantify_dedupe_shared(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As quantify_precursors, counting a shared peptide's fragments once."""
    return precursor_quantities(Tables(spark, sf_dir), dedupe_shared=True).select(
        "run_id", "precursor_id", "protein_accession", "intensity", "rt"
    )


def quantify_all_methods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """top1, top3, sum, mean and median side by side per precursor-list entry."""
    tables = Tables(spark, sf_dir)
    scored, points = scores_and_points(tables)
    return qt.quantify_all_methods(scored, fr.global_allow_list(tables), points=points)


def approx_median_intensity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Median roll-up with a quantile sketch (bounded memory per group)."""
    tables = Tables(spark, sf_dir)
    scored, points = scores_and_points(tables)
    return qt.approx_median(scored, fr.global_allow_list(tables), points=points)


def matrix_long(
    tables: Tables,
    method: str = "top3",
    model: Scorer | None = None,
    max_peakgroup_qvalue: float = DEFAULT_FDR,
    max_fragment_qvalue: float = DEFAULT_FDR,
) -> DataFrame:
    quant = precursor_quantities(tables, method, model, max_peakgroup_qvalue, max_fragment_qvalue)
    return mx.quant_matrix(quant, fr.run_names(tables))


def quant_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The precursor-by-run matrix in long form (top3, 1% limits)."""
    return matrix_long(Tables(spark, sf_dir))


def write_quant_matrix(spark: SparkSession, sf_dir: str, out_path: str, method: str = "top3") -> None:
    """Write the wide tab-separated matrix."""
    tables = Tables(spark, sf_dir)
    m = matrix_long(tables, method).persist()
    mx.write_wide_matrix(m, fr.run_names(tables), out_path)
    m.unpersist()


def consensus_rt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consensus RT per quantified precursor and each run's deviation from it."""
    return mx.consensus_rt(precursor_quantities(Tables(spark, sf_dir)))


def matrix_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantified and missing matrix rows per run and overall."""
    tables = Tables(spark, sf_dir)
    runs = tables["run_files"].select(F.col("id").alias("run_id"))
    return mx.matrix_completeness(matrix_long(tables), runs)


def write_training_set(spark: SparkSession, sf_dir: str, path: str) -> None:
    """Write the stacked training table as comma-separated text with a header."""
    from diaspark.sources.files import write_csv

    write_csv(fr.training_set(Tables(spark, sf_dir)), path)


def fragment_qvalues_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-run fragment q-values from smoothed target and decoy score densities."""
    from diaspark.functions.columns import default_fragment_score
    from diaspark.operators.density import density_qvalues

    rows = fr.fragment_table(Tables(spark, sf_dir)).withColumn("score", default_fragment_score())
    return density_qvalues(rows, "score").select("run_id", "feature_id", "transition_id", "protein_id", "score", "qvalue")
