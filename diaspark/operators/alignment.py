"""Cross-run alignment of peak groups and the baseline workflow's matrix.

For each precursor the best confident peak group over all runs is the seed. Every run's
retention times are mapped onto the reference run with its fitted line (identity for
the reference itself or when no line could be fitted), and in each run the candidate
peak group closest to the seed in mapped RT, within ``max_rt_diff``, is chosen. The
seed is one row per precursor, so the candidate-to-seed join is an equi join on the
precursor with a residual RT condition, never a pairing of all peak groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diaspark.functions.broadcast import per_run
from diaspark.functions.columns import DEFAULT_FDR, strictly_below
from diaspark.operators.fragments import run_names
from diaspark.operators.matrix import matrix_column_names
from diaspark.operators.peakgroups import export_peakgroups
from diaspark.operators.rt import run_rt_mapping
from diaspark.sources.files import write_tsv
from diaspark.sources.tables import Tables


def mapped_rt(rows: DataFrame, mapping: DataFrame, rt: str = "rt") -> DataFrame:
    """Add ``ref_rt``: the RT on the reference run's scale."""
    m = mapping.select("run_id", F.col("slope").alias("_a"), F.col("intercept").alias("_b"))
    j = rows.join(per_run(m), "run_id", "left")
    ok = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    return j.withColumn("ref_rt", F.when(ok, F.col("_b") + F.col("_a") * F.col(rt)).otherwise(F.col(rt))).drop("_a", "_b")


def align_features(
    candidates: DataFrame,
    mapping: DataFrame,
    max_rt_diff: float = 30.0,
    fdr_cutoff: float = DEFAULT_FDR,
    max_fdr_quality: float = DEFAULT_FDR,
) -> DataFrame:
    """One peak group per (run, precursor) consistent in RT with the precursor's seed.

    ``candidates``: run_id, feature_id, precursor_id, rt, qvalue, intensity. The seed is
    the lowest-q candidate under ``fdr_cutoff`` over all runs (ties: smaller run id, then
    feature id); a run's candidate qualifies with q under ``max_fdr_quality`` and mapped
    RT within ``max_rt_diff`` of the seed's."""
    c = mapped_rt(candidates, mapping)
    order = F.struct("qvalue", "run_id", "feature_id")
    seeds = (
        c.filter(strictly_below("qvalue", fdr_cutoff))
        .groupBy("precursor_id")
        .agg(F.min_by(F.struct("run_id", "feature_id", "ref_rt"), order).alias("_s"))
        .select(
            "precursor_id",
            F.col("_s.run_id").alias("seed_run_id"),
            F.col("_s.feature_id").alias("seed_feature_id"),
            F.col("_s.ref_rt").alias("seed_rt"),
        )
    )
    near = (
        c.filter(strictly_below("qvalue", max_fdr_quality))
        .join(seeds, "precursor_id")
        .withColumn("rt_diff", F.abs(F.col("ref_rt") - F.col("seed_rt")))
        .filter(F.col("rt_diff") <= F.lit(max_rt_diff))
    )
    w = Window.partitionBy("run_id", "precursor_id").orderBy("rt_diff", "qvalue", "feature_id")
    return (
        near.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select(
            "run_id",
            "precursor_id",
            "feature_id",
            "rt",
            "ref_rt",
            "rt_diff",
            "qvalue",
            "intensity",
            "seed_run_id",
            "seed_feature_id",
        )
    )


def run_rt_alignment(tables: Tables, max_rt_diff: float = 30.0) -> DataFrame:
    """For review: each run's best confident peak group of a precursor near the precursor's seed.

    Better is the lower run q-value, then the higher score, then the smaller run and feature id. The
    seed is the best one over all runs. Times are compared on the reference run's scale; runs
    without a line to it take no part. ``rt_deviation`` is signed."""
    names, mapping = run_names(tables), run_rt_mapping(tables)
    line = names.select("run_id").join(mapping.withColumn("other", F.lit(True)), "run_id", "left")
    own = F.col("other").isNull()  # the reference run itself, which has no line
    line = line.select("run_id", F.when(own, 0.0).otherwise(F.col("intercept")).alias("_b"), F.when(own, 1.0).otherwise(F.col("slope")).alias("_a")).where("_a IS NOT NULL")
    scores = tables["score_ms2"].select("run_id", "feature_id", "score")
    groups = export_peakgroups(tables, names).join(scores, ["run_id", "feature_id"]).join(per_run(line), "run_id")
    groups = groups.withColumn("aligned_rt", F.col("_b") + F.col("_a") * F.col("rt"))
    better = F.struct("m_score", -F.col("score"), "run_id", "feature_id")
    seeds = groups.groupBy("precursor_id").agg(F.min_by(F.struct(F.col("run_id").alias("seed_run_id"), F.col("aligned_rt").alias("seed_rt")), better).alias("seed")).select("precursor_id", "seed.*")
    near = groups.join(seeds, "precursor_id").withColumn("rt_deviation", F.col("aligned_rt") - F.col("seed_rt")).where(F.abs("rt_deviation") <= max_rt_diff)
    columns = ["modified_sequence", "charge", "seed_run_id", "run_name", "feature_id", "rt", "rt_deviation", "intensity"]
    chosen = near.groupBy("precursor_id", "run_id").agg(F.min_by(F.struct(*columns), better).alias("best")).select("precursor_id", "run_id", "best.*")
    return chosen.select("precursor_id", "modified_sequence", "charge", "seed_run_id", "run_id", "run_name", "feature_id", "rt", "rt_deviation", "intensity")


def wide_alignment(aligned: DataFrame, names: DataFrame, values: dict[str, str], keys: tuple[str, ...] = ("precursor_id",)) -> DataFrame:
    """One row per ``keys``, and for each run, in the order of their names, one column for each of
    ``values``: column to pivot, and what is put behind the run's name in its heading."""
    cols = matrix_column_names(names)
    headings = aligned.sparkSession.createDataFrame(cols, "run_id long, heading string")
    cells = aligned.join(per_run(headings), "run_id").groupBy(*keys).pivot("heading", [c for _, c in cols])
    wide = cells.agg(*(F.first(v).alias(v) for v in values))
    one = len(values) == 1  # Spark then names a column by its heading alone
    picked = [F.col(f"`{c}`" if one else f"`{c}_{v}`").alias(f"{c}{behind}") for _, c in cols for v, behind in values.items()]
    return wide.select(*keys, *picked)


def write_wide(wide: DataFrame, path: str) -> None:
    """Tab-separated text with a header, in the order of the first column."""
    write_tsv(wide.orderBy(wide.columns[0]), path)
