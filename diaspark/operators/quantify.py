"""Rolling confident fragments up to one intensity and retention time per precursor and run.

Rows are the scored fragment table restricted to the confident (protein, peptide)
allow-list. A fragment is kept when both its peak-group and fragment q-values are
strictly below their limits. Within ``(run, precursor)`` kept rows are ordered by
``(fragment_qvalue, feature_id, transition_id, protein_id)``: "top" means lowest
q-value, and the full key makes ties reproducible.

Methods: ``top<N>`` sums the first N intensities (0 when all are null) with the median
RT of those rows; ``top1`` takes the first non-null intensity and the first non-null
RT separately; ``sum`` adds all (0 when all null); ``mean`` and ``median`` skip nulls.
Except for ``top<N>`` and ``top1`` the RT is the median over all kept rows.

Every ``(run, precursor)`` group is one aggregation key; top-N uses a window whose
row-number filter Spark turns into a per-partition group limit before the shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diaspark.functions.broadcast import per_run
from diaspark.functions.columns import DEFAULT_FDR, strictly_below
from diaspark.operators.fdr import attach_qvalues, qvalue_thresholds

METHODS = ("top1", "sum", "mean", "median")
_TOPN = re.compile(r"^top([0-9]+)$")

QUANT_COLUMNS = [
    "run_id",
    "precursor_id",
    "protein_accession",
    "modified_sequence",
    "precursor_charge",
    "intensity",
    "rt",
]


def parse_method(method: str) -> tuple[str, int | None]:
    """Validate a roll-up method up front. Returns ``(kind, N)``."""
    if method == "top1":
        return "top1", 1
    if method in METHODS:
        return method, None
    m = _TOPN.match(method or "")
    if m:
        n = int(m.group(1))
        if n < 1:
            raise ValueError(f"top-N needs N >= 1, got {method!r}")
        return "topn", n
    raise ValueError(f"unknown quantification method {method!r}; use top<N>, top1, sum, mean or median")


def allowed_rows(scored: DataFrame, allow: DataFrame) -> DataFrame:
    """Scored fragment rows whose (accession, sequence) pair is on the allow-list. Rows that carry
    ``allowed`` from the library need no join."""
    if "allowed" in scored.columns:
        return scored.where("allowed")
    return scored.join(allow, ["protein_accession", "modified_sequence"], "left_semi")


def precursor_list(rows: DataFrame) -> DataFrame:
    """Distinct (run, precursor, accession, sequence, charge), taken before the q-value filters."""
    return rows.select(
        "run_id", "precursor_id", "protein_accession", "modified_sequence", "precursor_charge"
    ).distinct()


def _order_key(dedupe_shared: bool) -> list[str]:
    key = ["fragment_qvalue", "feature_id", "transition_id"]
    return key if dedupe_shared else key + ["protein_id"]


def _first_non_null(value: str, order: Column) -> Column:
    """Value of the first row (by ``order``) where ``value`` is not null."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), order))


def rollup(kept: DataFrame, kind: str, n: int | None, dedupe_shared: bool = False) -> DataFrame:
    """Per (run_id, precursor_id): ``intensity`` and ``rt`` of one method."""
    if dedupe_shared:
        kept = kept.dropDuplicates(["run_id", "feature_id", "transition_id"])
    keys = ["run_id", "precursor_id"]
    order_cols = _order_key(dedupe_shared)
    if kind == "topn":
        w = Window.partitionBy(*keys).orderBy(*order_cols)
        top = kept.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
        return top.groupBy(*keys).agg(
            F.coalesce(F.sum("apex_intensity"), F.lit(0.0)).alias("intensity"),
            F.median("rt_apex").alias("rt"),
        )
    order = F.struct(*order_cols)
    if kind == "top1":
        aggs = [_first_non_null("apex_intensity", order).alias("intensity"), _first_non_null("rt_apex", order).alias("rt")]
    elif kind == "sum":
        aggs = [F.coalesce(F.sum("apex_intensity"), F.lit(0.0)).alias("intensity"), F.median("rt_apex").alias("rt")]
    elif kind == "mean":
        aggs = [F.avg("apex_intensity").alias("intensity"), F.median("rt_apex").alias("rt")]
    else:
        aggs = [F.median("apex_intensity").alias("intensity"), F.median("rt_apex").alias("rt")]
    return kept.groupBy(*keys).agg(*aggs)


def marked_rows(rows: DataFrame, points: DataFrame | None, max_peakgroup_qvalue: float = DEFAULT_FDR, max_fragment_qvalue: float = DEFAULT_FDR) -> DataFrame:
    """All rows, with ``fragment_qvalue`` only where both limits are met and null elsewhere.

    ``points`` has the q-value of every distinct score of a run. Rows are first held against the run's
    lowest confident score (one number per run), so others need no q-value. Without ``points`` the rows
    have their q-values already."""
    if points is None:
        passes = strictly_below("peakgroup_qvalue", max_peakgroup_qvalue) & strictly_below("fragment_qvalue", max_fragment_qvalue)
        return rows.withColumn("fragment_qvalue", F.when(passes, F.col("fragment_qvalue")))
    thr = qvalue_thresholds(points, ["run_id"], "fragment_score", "fragment_qvalue", max_fragment_qvalue)
    passes = strictly_below("peakgroup_qvalue", max_peakgroup_qvalue) & F.coalesce(F.col("fragment_score") >= F.col("_threshold"), F.lit(False))
    cut = rows.join(per_run(thr), "run_id", "left").withColumn("fragment_score", F.when(passes, F.col("fragment_score"))).drop("_threshold")
    return attach_qvalues(cut, points, ["run_id"], "fragment_score", "fragment_qvalue")


def confident_rows(rows: DataFrame, points: DataFrame | None, max_peakgroup_qvalue: float = DEFAULT_FDR, max_fragment_qvalue: float = DEFAULT_FDR) -> DataFrame:
    """Rows within both limits, with their ``fragment_qvalue``."""
    return marked_rows(rows, points, max_peakgroup_qvalue, max_fragment_qvalue).where("fragment_qvalue IS NOT NULL")


def summarised(marked: DataFrame, *values: Column) -> DataFrame:
    """``values`` per precursor-list entry, from rows of :func:`marked_rows`, in one grouping by run and
    precursor. The columns of rows that aren't confident are null, and ``place`` counts a precursor's
    confident rows from its lowest q-value on."""
    keys = ["run_id", "precursor_id"]
    order = Window.partitionBy(*keys).orderBy(F.col("fragment_qvalue").asc_nulls_last(), *_order_key(False)[1:])
    confident = F.col("fragment_qvalue").isNotNull()
    rows = marked.withColumn("place", F.when(confident, F.row_number().over(order)))
    rows = rows.withColumns({c: F.when(confident, F.col(c)) for c in ("apex_intensity", "rt_apex")})
    entry = F.collect_set(F.struct("protein_accession", "modified_sequence", "precursor_charge"))
    grouped = rows.groupBy(*keys).agg(entry.alias("_entries"), *values)
    return grouped.select(*grouped.columns, F.inline("_entries")).drop("_entries")


def _or_zero(total: Column) -> Column:
    """A sum over confident rows: 0 if all their values are missing, null without such rows."""
    return F.when(F.count("place") > 0, F.coalesce(total, F.lit(0.0)))


def quantify_precursors(
    scored: DataFrame,
    allow: DataFrame,
    method: str = "top3",
    max_peakgroup_qvalue: float = DEFAULT_FDR,
    max_fragment_qvalue: float = DEFAULT_FDR,
    dedupe_shared: bool = False,
    points: DataFrame | None = None,
) -> DataFrame:
    """One row per precursor-list entry with the method's intensity and RT.

    Entries with no kept fragment keep a row of nulls. With ``dedupe_shared`` a shared
    peptide's fragment counts once instead of once per protein. When ``points`` (the
    per-run q-value of every distinct score) is given, ``scored`` needs only
    ``fragment_score``."""
    kind, n = parse_method(method)
    rows = marked_rows(allowed_rows(scored, allow), points, max_peakgroup_qvalue, max_fragment_qvalue)
    if kind == "topn" and not dedupe_shared:
        top = F.col("place") <= n
        values = _or_zero(F.sum(F.when(top, F.col("apex_intensity")))).alias("intensity"), F.median(F.when(top, F.col("rt_apex"))).alias("rt")
        return summarised(rows, *values).select(*QUANT_COLUMNS)
    values = rollup(rows.where("fragment_qvalue IS NOT NULL"), kind, n, dedupe_shared)
    return precursor_list(rows).join(values, ["run_id", "precursor_id"], "left").select(*QUANT_COLUMNS)


def quantify_all_methods(
    scored: DataFrame,
    allow: DataFrame,
    max_peakgroup_qvalue: float = DEFAULT_FDR,
    max_fragment_qvalue: float = DEFAULT_FDR,
    top_n: int = 3,
    points: DataFrame | None = None,
) -> DataFrame:
    """top1, top<N>, sum, mean and median side by side, in one pass. Without a kept fragment all are null."""
    marked = marked_rows(allowed_rows(scored, allow), points, max_peakgroup_qvalue, max_fragment_qvalue)
    out = summarised(
        marked,
        F.count("place").alias("fragment_count"),
        F.min_by("apex_intensity", F.when(F.col("apex_intensity").isNotNull(), F.col("place"))).alias("top1"),
        _or_zero(F.sum(F.when(F.col("place") <= top_n, F.col("apex_intensity")))).alias(f"top{top_n}"),
        _or_zero(F.sum("apex_intensity")).alias("sum"),
        F.avg("apex_intensity").alias("mean"),
        F.median("apex_intensity").alias("median"),
    )
    return out.select("run_id", "precursor_id", "protein_accession", "fragment_count", "top1", f"top{top_n}", "sum", "mean", "median")


def approx_median(
    scored: DataFrame,
    allow: DataFrame,
    max_peakgroup_qvalue: float = DEFAULT_FDR,
    max_fragment_qvalue: float = DEFAULT_FDR,
    accuracy: int = 10000,
    points: DataFrame | None = None,
) -> DataFrame:
    """Median roll-up with a bounded-memory quantile sketch instead of buffering each
    group: every value is an actual value whose rank is within ``n / accuracy``."""
    marked = marked_rows(allowed_rows(scored, allow), points, max_peakgroup_qvalue, max_fragment_qvalue)
    out = summarised(marked, F.percentile_approx("apex_intensity", 0.5, accuracy).alias("intensity"), F.percentile_approx("rt_apex", 0.5, accuracy).alias("rt"))
    return out.select("run_id", "precursor_id", "protein_accession", "intensity", "rt")
