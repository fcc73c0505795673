"""Declared schemas of the input tables.

Every table is read with its schema; nothing is inferred. Ids are bigint, flags
int 0/1, retention times, m/z, intensities and scores double.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 11 fragment-level sub-scores, in table order.
FRAGMENT_SUBSCORES = [
    "var_intensity_score",
    "var_intensity_ratio_score",
    "var_log_intensity",
    "var_xcorr_coelution",
    "var_xcorr_shape",
    "var_log_sn_score",
    "var_massdev_score",
    "var_mi_score",
    "var_mi_ratio_score",
    "var_isotope_correlation_score",
    "var_isotope_overlap_score",
]

# The 12 classifier features: the fragment sub-scores, then the peak width.
CLASSIFIER_FEATURES = FRAGMENT_SUBSCORES + ["rt_length"]

# Peak-group sub-scores, in table order.
PEAKGROUP_SUBSCORES = [
    "var_bseries_score",
    "var_dotprod_score",
    "var_intensity_score",
    "var_isotope_correlation_score",
    "var_isotope_overlap_score",
    "var_library_corr",
    "var_library_rmsd",
    "var_log_sn_score",
    "var_massdev_score",
    "var_norm_rt_score",
    "var_xcorr_coelution",
    "var_xcorr_shape",
]

WINDOW = T.StructType([T.StructField("start", _D, True), T.StructField("end", _D, True)])

SCHEMAS: dict[str, T.StructType] = {
    "run_files": _struct(
        ("id", _L),
        ("filename", _S),
        ("instrument", _S),
        ("acquired_at", _TS),
        ("ingested_at", _TS),
        ("gradient_minutes", _I),
        ("isolation_windows", T.ArrayType(WINDOW, True)),
        ("sample_label", _S),
    ),
    "feature": _struct(
        ("id", _L),
        ("run_id", _L),
        ("precursor_id", _L),
        ("exp_rt", _D),
        ("norm_rt", _D),
        ("delta_rt", _D),
        ("left_width", _D),
        ("right_width", _D),
    ),
    "feature_ms2": _struct(
        ("feature_id", _L),
        ("run_id", _L),
        ("area_intensity", _D),
        ("apex_intensity", _D),
        *[(c, _D) for c in PEAKGROUP_SUBSCORES],
    ),
    "feature_transition": _struct(
        ("run_id", _L),
        ("feature_id", _L),
        ("transition_id", _L),
        ("area_intensity", _D),
        ("total_area_intensity", _D),
        ("apex_intensity", _D),
        ("total_mi", _D),
        *[(c, _D) for c in FRAGMENT_SUBSCORES],
    ),
    "score_ms2": _struct(
        ("feature_id", _L),
        ("run_id", _L),
        ("score", _D),
        ("pvalue", _D),
        ("qvalue", _D),
        ("pep", _D),
        ("rank", _I),
    ),
    "transition": _struct(
        ("id", _L),
        ("precursor_id", _L),
        ("annotation", _S),
        ("product_mz", _D),
        ("product_charge", _L),
        ("library_intensity", _D),
        ("quantifying", _I),
        ("decoy", _I),
    ),
    "precursor": _struct(
        ("id", _L),
        ("peptide_id", _L),
        ("charge", _L),
        ("precursor_mz", _D),
        ("library_rt", _D),
        ("decoy", _I),
    ),
    "peptide": _struct(
        ("id", _L),
        ("unmodified_sequence", _S),
        ("modified_sequence", _S),
        ("decoy", _I),
    ),
    "peptide_protein_mapping": _struct(("peptide_id", _L), ("protein_id", _L)),
    "protein": _struct(("id", _L), ("protein_accession", _S), ("decoy", _I)),
    "score_peptide": _struct(
        ("peptide_id", _L),
        ("context", _S),
        ("score", _D),
        ("pvalue", _D),
        ("qvalue", _D),
        ("pep", _D),
    ),
    "score_protein": _struct(
        ("protein_id", _L),
        ("context", _S),
        ("score", _D),
        ("pvalue", _D),
        ("qvalue", _D),
        ("pep", _D),
    ),
}

# Centroided peaks of the runs' spectra. They are read where chromatograms are extracted and
# are not part of the stored results.
SPECTRUM_PEAK = _struct(
    ("run_id", _L),
    ("scan_id", _L),
    ("ms_level", _I),
    ("window_index", _I),
    ("rt", _D),
    ("mz", _D),
    ("intensity", _D),
)

# Columns that quantification needs of a run's scored fragments when they are handed on as text.
RUN_EXPORT = _struct(
    ("run_id", _L),
    ("feature_id", _L),
    ("transition_id", _L),
    ("protein_id", _L),
    ("precursor_id", _L),
    ("protein_accession", _S),
    ("modified_sequence", _S),
    ("precursor_charge", _L),
    ("rt_apex", _D),
    ("apex_intensity", _D),
    ("peakgroup_qvalue", _D),
    ("fragment_qvalue", _D),
)

# Tables whose rows belong to one run; they carry run_id and grow with the runs.
RUN_TABLES = ["feature", "feature_ms2", "feature_transition", "score_ms2"]

# Library and experiment-wide tables; sized with the assay library.
LIBRARY_TABLES = [
    "transition",
    "precursor",
    "peptide",
    "peptide_protein_mapping",
    "protein",
    "score_peptide",
    "score_protein",
]

# Natural key of each per-run table. Rows equal on the key are exact copies
# (re-delivered runs), so deduplicating on the key equals deduplicating on all columns.
RUN_TABLE_KEYS = {
    "feature": ["run_id", "id"],
    "feature_ms2": ["run_id", "feature_id"],
    "feature_transition": ["run_id", "feature_id", "transition_id"],
    "score_ms2": ["run_id", "feature_id"],
}
