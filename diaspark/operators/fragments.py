"""Flattening the normalised per-run tables: fragment table, global table, training table.

The library side (precursor, peptide, mapping, protein, global scores) is joined first:
it is sized with the assay library, not with the runs, so Spark's size-checked
broadcast (``autoBroadcastJoinThreshold``, re-checked at runtime by AQE) usually
ships it to the fact side; when a library outgrows the threshold the same plan falls
back to a shuffle join. The fact side joins on ``(run_id, feature_id)``: feature ids
only mean something within their run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diaspark.functions.broadcast import per_run
from diaspark.functions.columns import DEFAULT_FDR, run_name, strictly_below
from diaspark.sources.schemas import FRAGMENT_SUBSCORES
from diaspark.sources.tables import Tables

FRAGMENT_TABLE_COLUMNS = [
    "run_id",
    "feature_id",
    "transition_id",
    "protein_id",
    "precursor_id",
    "peptide_id",
    "apex_intensity",
    "var_intensity_score",
    "rt_apex",
    "rt_start",
    "rt_end",
    "peakgroup_score",
    "peakgroup_qvalue",
    "peakgroup_rank",
    "transition_annotation",
    "precursor_charge",
    "decoy",
    "modified_sequence",
    "protein_accession",
    "peptide_qvalue",
    "protein_qvalue",
    *[c for c in FRAGMENT_SUBSCORES if c != "var_intensity_score"],
    "area_intensity",
    "total_area_intensity",
    "total_mi",
    "precursor_mz",
    "unmodified_sequence",
]


def run_names(tables: Tables) -> DataFrame:
    """One row per run: its name from the file name and whether another run shares it.

    Name: last path component, trimmed, cut before its first dot, case kept. Two runs
    with one name (a re-injection) would become one matrix column, so they are flagged.
    """
    rf = tables["run_files"].select("id", "filename", "acquired_at").distinct()
    named = rf.select(F.col("id").alias("run_id"), run_name("filename").alias("run_name"), "acquired_at")
    # run_files has one row per run: grouping by name is a small aggregate.
    counts = named.groupBy("run_name").agg(F.countDistinct("run_id").alias("_ids"))
    return named.join(counts, "run_name").select(
        "run_id", "run_name", (F.col("_ids") > 1).alias("name_collision"), "acquired_at"
    )


def precursor_info(tables: Tables) -> DataFrame:
    """Library rows per (precursor, protein) with the experiment-wide peptide and protein
    q-values. Inner joins: a precursor whose peptide or protein lacks a global score
    row has no entry."""
    prec = tables["precursor"].select(
        F.col("id").alias("precursor_id"),
        "peptide_id",
        F.col("charge").alias("precursor_charge"),
        "precursor_mz",
        "decoy",
    )
    pep = tables["peptide"].select(F.col("id").alias("peptide_id"), "unmodified_sequence", "modified_sequence")
    mapping = tables["peptide_protein_mapping"]
    prot = tables["protein"].select(F.col("id").alias("protein_id"), "protein_accession")
    spep = tables.global_scores("score_peptide").select("peptide_id", F.col("qvalue").alias("peptide_qvalue"))
    sprot = tables.global_scores("score_protein").select("protein_id", F.col("qvalue").alias("protein_qvalue"))
    return (
        prec.join(pep, "peptide_id")
        .join(mapping, "peptide_id")
        .join(prot, "protein_id")
        .join(spep, "peptide_id")
        .join(sprot, "protein_id")
    )


def scored_features(tables: Tables) -> DataFrame:
    """Peak groups with their peak-group score row, on (run_id, feature_id)."""
    feat = tables["feature"].select(
        "run_id",
        F.col("id").alias("feature_id"),
        "precursor_id",
        F.col("exp_rt").alias("rt_apex"),
        F.col("left_width").alias("rt_start"),
        F.col("right_width").alias("rt_end"),
    )
    sc = tables["score_ms2"].select(
        "run_id",
        "feature_id",
        F.col("score").alias("peakgroup_score"),
        F.col("qvalue").alias("peakgroup_qvalue"),
        F.col("rank").alias("peakgroup_rank"),
    )
    return feat.join(sc, ["run_id", "feature_id"])


def fragment_table(tables: Tables, flag_allowed: bool = False) -> DataFrame:
    """One row per fragment of a scored peak group and protein of its peptide.

    Inner joins throughout, so rows lacking any partner vanish (see the orphan audit
    for what is lost). A peptide mapped to k proteins yields k rows per fragment.
    Decoys and all peak-group ranks are kept. ``flag_allowed`` adds ``allowed``: whether the row's
    protein and peptide are on the global allow-list, found on the library's tables.
    """
    ft = tables["feature_transition"]
    trans = tables["transition"].select(
        F.col("id").alias("transition_id"), F.col("annotation").alias("transition_annotation")
    )
    info, columns = precursor_info(tables), FRAGMENT_TABLE_COLUMNS
    if flag_allowed:
        listed = global_allow_list(tables).withColumn("allowed", F.lit(True))
        info = info.join(listed, ["protein_accession", "modified_sequence"], "left").withColumn("allowed", F.coalesce("allowed", F.lit(False)))
        columns = [*columns, "allowed"]
    features = scored_features(tables).join(info, "precursor_id")
    rows = ft.join(features, ["run_id", "feature_id"]).join(trans, "transition_id")
    return rows.select(*columns)


def global_table(tables: Tables) -> DataFrame:
    """Proteins, peptides, their experiment-wide q-values and precursor ids.

    One row per (protein, peptide, precursor) that has all partners; decoy is the
    peptide's flag."""
    prot = tables["protein"].select(F.col("id").alias("protein_id"), "protein_accession")
    sprot = tables.global_scores("score_protein").select("protein_id", F.col("qvalue").alias("protein_qvalue"))
    spep = tables.global_scores("score_peptide").select("peptide_id", F.col("qvalue").alias("peptide_qvalue"))
    pep = tables["peptide"].select(F.col("id").alias("peptide_id"), "modified_sequence", "decoy")
    prec = tables["precursor"].select(F.col("id").alias("precursor_id"), "peptide_id")
    return (
        prot.join(sprot, "protein_id")
        .join(tables["peptide_protein_mapping"], "protein_id")
        .join(spep, "peptide_id")
        .join(pep, "peptide_id")
        .join(prec, "peptide_id")
        .select(
            "protein_id",
            "protein_accession",
            "protein_qvalue",
            "peptide_id",
            "modified_sequence",
            "peptide_qvalue",
            "decoy",
            "precursor_id",
        )
    )


def global_allow_list(
    tables: Tables, max_protein_qvalue: float = DEFAULT_FDR, max_peptide_qvalue: float = DEFAULT_FDR
) -> DataFrame:
    """Distinct (protein_accession, modified_sequence) pairs of confident target rows of
    the global table. Strict limits; a missing q-value fails. The pair is compared as two
    strings, never concatenated."""
    g = global_table(tables)
    return (
        g.filter(
            (F.col("decoy") == 0)
            & strictly_below("protein_qvalue", max_protein_qvalue)
            & strictly_below("peptide_qvalue", max_peptide_qvalue)
        )
        .select("protein_accession", "modified_sequence")
        .distinct()
    )


TRAINING_COLUMNS = [
    "run_id",
    "feature_id",
    "transition_id",
    "precursor_id",
    "area_intensity",
    "total_area_intensity",
    "apex_intensity",
    "total_mi",
    *FRAGMENT_SUBSCORES,
    "rt_apex",
    "rt_start",
    "rt_end",
    "charge",
    "precursor_mz",
    "decoy",
    "file_id",
]


def training_set(tables: Tables) -> DataFrame:
    """Unscored fragment rows of all runs with peak-group and precursor columns.

    Needs no scores: fragment rows joined to their peak group and precursor. Tagged
    with the run's name as ``file_id``."""
    feat = tables["feature"].select(
        "run_id",
        F.col("id").alias("feature_id"),
        "precursor_id",
        F.col("exp_rt").alias("rt_apex"),
        F.col("left_width").alias("rt_start"),
        F.col("right_width").alias("rt_end"),
    )
    prec = tables["precursor"].select(F.col("id").alias("precursor_id"), "charge", "precursor_mz", "decoy")
    names = run_names(tables).select("run_id", F.col("run_name").alias("file_id"))
    rows = (
        tables["feature_transition"]
        .join(feat, ["run_id", "feature_id"])
        .join(prec, "precursor_id")
        .join(per_run(names), "run_id", "left")
    )
    return rows.select(*TRAINING_COLUMNS)
