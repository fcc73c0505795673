"""Peak-group statistics: ranks, per-run q-values, best peak group per run, experiment-wide
peptide and protein q-values, backpropagation, subsampling and export.

Peak groups are ``feature`` rows; their scores come from ``score_ms2`` (an external
scorer) or from ``apply_peakgroup_weights`` (a linear model over ``feature_ms2``
sub-scores). Per-run tables always join on ``(run_id, feature_id)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diaspark.functions.broadcast import per_run
from diaspark.functions.columns import DEFAULT_FDR, DEFAULT_PEAKGROUP_WEIGHTS, linear_score, strictly_below
from diaspark.operators.fdr import target_decoy_qvalues
from diaspark.sources.tables import Tables


def features(tables: Tables) -> DataFrame:
    return tables["feature"].withColumnRenamed("id", "feature_id")


def scored_peakgroups(tables: Tables) -> DataFrame:
    """score_ms2 rows joined to their feature: run_id, feature_id, precursor_id, score, qvalue, rank, exp_rt."""
    f = features(tables).select("run_id", "feature_id", "precursor_id", "exp_rt", "delta_rt")
    s = tables["score_ms2"].select("run_id", "feature_id", "score", "qvalue", "rank")
    return s.join(f, ["run_id", "feature_id"])


def with_decoy(rows: DataFrame, tables: Tables) -> DataFrame:
    prec = tables["precursor"].select(F.col("id").alias("precursor_id"), "decoy")
    return rows.join(prec, "precursor_id")


def rank_in_group(score: str, group: Sequence[str]) -> Column:
    """Rank by score descending within the group, equal scores sharing the lowest rank;
    null for a null score."""
    w = Window.partitionBy(*group).orderBy(F.col(score).desc_nulls_last())
    return F.when(F.col(score).isNotNull(), F.rank().over(w)).cast("int")


def peakgroup_qvalues(rows: DataFrame, score: str = "score", rank: str = "rank") -> DataFrame:
    """Per-run q-values counting only rank 1 peak groups; every row gets q at its score
    (1 when no rank 1 score lies at or below it), null for a null score."""
    return target_decoy_qvalues(
        rows, ["run_id"], score, "decoy", counted=F.col(rank) == 1, out="qvalue", none_value=1.0
    )


def peakgroup_qvalues_from_scores(tables: Tables) -> DataFrame:
    rows = with_decoy(scored_peakgroups(tables).drop("qvalue", "rank"), tables)
    rows = rows.withColumn("rank", rank_in_group("score", ["run_id", "precursor_id"]))
    return peakgroup_qvalues(rows).select("run_id", "feature_id", "rank", "qvalue")


def apply_peakgroup_weights(
    tables: Tables,
    weights: Sequence[tuple[str, float]] = DEFAULT_PEAKGROUP_WEIGHTS,
    intercept: float = 0.0,
    group_id: str = "feature_id",
) -> DataFrame:
    """Score every peak group with a linear model over feature_ms2 sub-scores, rank it in
    its group and attach per-run q-values.

    ``group_id='feature_id'`` makes every peak group its own group (rank 1);
    ``'precursor'`` ranks within run and precursor."""
    if group_id not in ("feature_id", "precursor"):
        raise ValueError("group_id must be 'feature_id' or 'precursor'")
    ms2 = tables["feature_ms2"]
    f = features(tables).select("run_id", "feature_id", "precursor_id")
    rows = with_decoy(ms2.join(f, ["run_id", "feature_id"]), tables)
    rows = rows.withColumn("score", linear_score(list(weights), intercept))
    if group_id == "feature_id":
        rows = rows.withColumn("rank", F.when(F.col("score").isNotNull(), F.lit(1)).cast("int"))
    else:
        rows = rows.withColumn("rank", rank_in_group("score", ["run_id", "precursor_id"]))
    return peakgroup_qvalues(rows).select("run_id", "feature_id", "precursor_id", "decoy", "score", "rank", "qvalue")


def reduce_runs(peakgroups: DataFrame) -> DataFrame:
    """Best-scoring peak group per (run, precursor); ties go to the smallest feature id."""
    best = F.min_by(F.struct("feature_id", "score"), F.struct((-F.col("score")).alias("s"), "feature_id"))
    return (
        peakgroups.filter(F.col("score").isNotNull())
        .groupBy("run_id", "precursor_id")
        .agg(best.alias("_b"))
        .select("run_id", "precursor_id", "_b.feature_id", "_b.score")
    )


def global_qvalues(entities: DataFrame, key: str) -> DataFrame:
    """Experiment-wide q-values over entities (one row each, with score and decoy)."""
    return target_decoy_qvalues(entities, [], "score", "decoy").select(key, "decoy", "score", "qvalue")


def peptide_qvalues(reduced: DataFrame, tables: Tables) -> DataFrame:
    """Best score per peptide over all runs and its precursors, then global q-values."""
    prec = tables["precursor"].select(F.col("id").alias("precursor_id"), "peptide_id")
    pep = tables["peptide"].select(F.col("id").alias("peptide_id"), "decoy")
    best = reduced.join(prec, "precursor_id").groupBy("peptide_id").agg(F.max("score").alias("score"))
    return global_qvalues(best.join(pep, "peptide_id"), "peptide_id")


def protein_qvalues(reduced: DataFrame, tables: Tables) -> DataFrame:
    """Best score per protein over all runs and the precursors of its peptides."""
    prec = tables["precursor"].select(F.col("id").alias("precursor_id"), "peptide_id")
    prot = tables["protein"].select(F.col("id").alias("protein_id"), "decoy")
    per_peptide = reduced.join(prec, "precursor_id").groupBy("peptide_id").agg(F.max("score").alias("score"))
    best = (
        per_peptide.join(tables["peptide_protein_mapping"], "peptide_id")
        .groupBy("protein_id")
        .agg(F.max("score").alias("score"))
    )
    return global_qvalues(best.join(prot, "protein_id"), "protein_id")


def global_score_table(qvalues: DataFrame, key: str) -> DataFrame:
    """A global score table (context 'global') in the shape of score_peptide/score_protein."""
    return qvalues.select(
        key,
        F.lit("global").alias("context"),
        "score",
        F.lit(None).cast("double").alias("pvalue"),
        "qvalue",
        F.lit(None).cast("double").alias("pep"),
    )


def backpropagate(
    tables: Tables, peptide_scores: DataFrame | None = None, protein_scores: DataFrame | None = None
) -> DataFrame:
    """Every peak group of every run with the experiment-wide q-values of its peptide and
    of each protein of it; a missing score row leaves a null."""
    spep = peptide_scores if peptide_scores is not None else tables.global_scores("score_peptide")
    sprot = protein_scores if protein_scores is not None else tables.global_scores("score_protein")
    f = features(tables).select("run_id", "feature_id", "precursor_id")
    prec = tables["precursor"].select(F.col("id").alias("precursor_id"), "peptide_id")
    rows = f.join(prec, "precursor_id").join(tables["peptide_protein_mapping"], "peptide_id")
    return (
        rows.join(spep.select("peptide_id", F.col("qvalue").alias("peptide_qvalue")), "peptide_id", "left")
        .join(sprot.select("protein_id", F.col("qvalue").alias("protein_qvalue")), "protein_id", "left")
        .select("run_id", "feature_id", "peptide_id", "protein_id", "peptide_qvalue", "protein_qvalue")
    )


def detected(tables: Tables, max_qvalue: float = DEFAULT_FDR) -> DataFrame:
    """(run_id, precursor_id) pairs with a rank 1 peak group under the q-value limit."""
    pg = scored_peakgroups(tables)
    return (
        pg.filter((F.col("rank") == 1) & strictly_below("qvalue", max_qvalue))
        .select("run_id", "precursor_id")
        .distinct()
    )


def precursor_detection_frequency(tables: Tables, max_qvalue: float = DEFAULT_FDR) -> DataFrame:
    """Per library precursor: in how many runs it is detected, and its best rank 1 q-value."""
    pg = scored_peakgroups(tables).filter(F.col("rank") == 1)
    stats = pg.groupBy("precursor_id").agg(
        F.countDistinct(F.when(strictly_below("qvalue", max_qvalue), F.col("run_id"))).alias("runs_detected"),
        F.min("qvalue").alias("best_qvalue"),
    )
    prec = tables["precursor"].select(F.col("id").alias("precursor_id"), "decoy")
    return prec.join(stats, "precursor_id", "left").select(
        "precursor_id",
        "decoy",
        F.coalesce("runs_detected", F.lit(0)).cast("long").alias("runs_detected"),
        "best_qvalue",
    )


def top_peakgroups(tables: Tables, n: int = 5) -> DataFrame:
    """The n best candidate peak groups per run and precursor by score."""
    pg = scored_peakgroups(tables).filter(F.col("score").isNotNull())
    w = Window.partitionBy("run_id", "precursor_id").orderBy(F.col("score").desc(), F.col("feature_id"))
    return (
        pg.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= n)
        .select("run_id", "precursor_id", "feature_id", F.col("position").cast("int"), "score")
    )


def subsample_runs(tables: Tables, ratio: float = 0.1, seed: int = 42) -> DataFrame:
    """About ``ratio`` of each run's precursors, chosen by a seeded hash of
    (run_id, precursor_id), with all their peak groups."""
    f = features(tables).select("run_id", "feature_id", "precursor_id")
    u = F.pmod(F.xxhash64(F.col("run_id"), F.col("precursor_id"), F.lit(seed)), F.lit(1 << 40)) / F.lit(
        float(1 << 40)
    )
    return f.filter(u < F.lit(ratio))


def export_peakgroups(
    tables: Tables,
    names: DataFrame,
    max_run_qvalue: float = DEFAULT_FDR,
    max_peptide_qvalue: float = DEFAULT_FDR,
    max_protein_qvalue: float = DEFAULT_FDR,
) -> DataFrame:
    """One flat row per confident target peak group per run, with its passing proteins
    and its fragment ids."""
    pg = scored_peakgroups(tables).filter(strictly_below("qvalue", max_run_qvalue))
    prec = tables["precursor"].filter(F.col("decoy") == 0).select(
        F.col("id").alias("precursor_id"), "peptide_id", "charge"
    )
    pep = tables["peptide"].select(F.col("id").alias("peptide_id"), "modified_sequence")
    spep = tables.global_scores("score_peptide").filter(strictly_below("qvalue", max_peptide_qvalue))
    prot = tables["protein"].select(F.col("id").alias("protein_id"), "protein_accession")
    sprot = tables.global_scores("score_protein").filter(strictly_below("qvalue", max_protein_qvalue))
    # Passing proteins per peptide: a handful of accessions each.
    proteins = (
        tables["peptide_protein_mapping"]
        .join(sprot.select("protein_id"), "protein_id")
        .join(prot, "protein_id")
        .groupBy("peptide_id")
        .agg(F.array_join(F.array_sort(F.collect_set("protein_accession")), ";").alias("protein_accessions"))
    )
    ms2 = tables["feature_ms2"].select("run_id", "feature_id", F.col("area_intensity").alias("intensity"))
    rows = (
        pg.join(prec, "precursor_id")
        .join(spep.select("peptide_id"), "peptide_id")
        .join(proteins, "peptide_id")
        .join(pep, "peptide_id")
        .join(ms2, ["run_id", "feature_id"], "left")
        .join(per_run(names.select("run_id", "run_name")), "run_id", "left")
    )
    # Fragment ids per confident peak group: bounded by the transitions of one precursor.
    fragments = tables["feature_transition"].select("run_id", "feature_id", "transition_id")
    listed = fragments.join(rows.select("run_id", "feature_id"), ["run_id", "feature_id"], "left_semi").groupBy("run_id", "feature_id").agg(
        F.array_sort(F.collect_set("transition_id")).alias("transition_ids")
    )
    return rows.join(listed, ["run_id", "feature_id"], "left").select(
        "run_id",
        "run_name",
        "feature_id",
        "precursor_id",
        "modified_sequence",
        "charge",
        "protein_accessions",
        F.col("exp_rt").alias("rt"),
        "intensity",
        F.col("qvalue").alias("m_score"),
        F.coalesce("transition_ids", F.array().cast("array<bigint>")).alias("transition_ids"),
    )


def write_peakgroup_exports(exports: DataFrame, path: str) -> None:
    """One tab-separated export per run (a folder per run_id)."""
    exports.withColumn("transition_ids", F.array_join(F.col("transition_ids").cast("array<string>"), ";")).write.mode(
        "overwrite"
    ).partitionBy("run_id").option("sep", "\t").option("header", True).csv(path)
