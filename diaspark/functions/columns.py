"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the default fragment score, in the order the terms are added.
DEFAULT_FRAGMENT_WEIGHTS: list[tuple[str, float]] = [
    ("var_xcorr_shape", 1.0),
    ("var_isotope_correlation_score", 1.0),
    ("var_mi_ratio_score", 1.0),
    ("var_log_sn_score", 1.0),
    ("var_xcorr_coelution", -1.0),
    ("var_massdev_score", -0.1),
]

# Weights of the default peak-group score over feature_ms2 sub-scores.
DEFAULT_PEAKGROUP_WEIGHTS: list[tuple[str, float]] = [
    ("var_xcorr_shape", 1.0),
    ("var_library_corr", 1.0),
    ("var_log_sn_score", 0.5),
    ("var_xcorr_coelution", -0.3),
    ("var_norm_rt_score", -0.02),
]

# FDR limit used for proteins, peptides, peak groups and fragments alike.
DEFAULT_FDR = 0.01


def target_label(decoy: str | Column = "decoy") -> Column:
    """1 for a target, 0 for a decoy."""
    d = F.col(decoy) if isinstance(decoy, str) else decoy
    return F.abs(d - F.lit(1)).cast("int")


def rt_length(start: str = "rt_start", end: str = "rt_end") -> Column:
    return F.col(end) - F.col(start)


def linear_score(
    terms: Sequence[tuple[str, float]] | Sequence[tuple[str, float, float, float]],
    intercept: float = 0.0,
    source: dict[str, Column] | None = None,
) -> Column:
    """``intercept + sum(w * (x - mean) / scale)`` added term by term in the given order.

    ``terms`` holds ``(feature, weight)`` or ``(feature, weight, mean, scale)``. Terms of
    weight 0 are left out, so only used features can make the score null. A mean of 0
    and a scale of 1 are not applied, which keeps the default score bit-identical to
    its plain sum of sub-scores.
    """
    source = source or {}
    acc: Column | None = None if intercept == 0 else F.lit(float(intercept))
    for term in terms:
        name, w = term[0], float(term[1])
        mean = float(term[2]) if len(term) > 2 and term[2] is not None else 0.0
        scale = float(term[3]) if len(term) > 3 and term[3] is not None else 1.0
        if w == 0:
            continue
        x = source.get(name, F.col(name))
        if mean != 0:
            x = x - F.lit(mean)
        if scale != 1:
            x = x / F.lit(scale)
        if acc is None:
            acc = x if w == 1 else (-x if w == -1 else F.lit(w) * x)
        elif w == 1:
            acc = acc + x
        elif w == -1:
            acc = acc - x
        elif w < 0:
            acc = acc - F.lit(-w) * x
        else:
            acc = acc + F.lit(w) * x
    return acc if acc is not None else F.lit(float(intercept))


def default_fragment_score() -> Column:
    """The default fragment score: a fixed signed sum of six fragment sub-scores."""
    return linear_score(DEFAULT_FRAGMENT_WEIGHTS)


def run_name(filename: str | Column = "filename") -> Column:
    """Run name of a file: last path component, trimmed, cut before its first dot."""
    f = F.col(filename) if isinstance(filename, str) else filename
    last = F.substring_index(f, "/", -1)
    trimmed = F.regexp_replace(last, r"^\s+|\s+$", "")
    return F.substring_index(trimmed, ".", 1)


def strictly_below(c: str | Column, limit: float) -> Column:
    """``c < limit`` where a missing value fails."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col < F.lit(limit), F.lit(False))
