"""Target-decoy error rates over ordered scores, computed without a single-task window.

All score statistics here need running sums over a group's scores in order: the
number of targets and decoys scoring at least ``x``, and the running minimum of the
FDR for q-values. A window partitioned by run alone would put a whole run (or, for
experiment-wide statistics, everything) on one task. Instead:

1. rows are pre-aggregated to distinct ``(group, score)`` points with target and decoy
   counts (map-side partial aggregation absorbs ties and hot scores);
2. each point gets an ordered bucket from its score alone (a signed logarithmic grid,
   ``buckets`` steps per octave), so no data pass places the buckets;
3. running sums and minima run inside ``(group, bucket)`` windows, and the totals of
   the buckets above or below are added from a small bucket-level table.

The result is exact; the buckets only split the work. The bucket-level tables (a few
thousand rows per group) join back with whatever strategy AQE picks for their size.

Estimator (counting): with ``T(x)``, ``D(x)`` the targets and decoys scoring at least
``x``, ``FDR(x) = min(1, D/T)``, or 1 when ``T = 0``; ``q(x)`` is the least ``FDR(y)``
over counted scores ``y <= x``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_BUCKETS = 64

_G = "_grp"


def _group_cols(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(_G, F.lit(0)), [_G]


def _bucketed(points: DataFrame, gcols: list[str], score: str, buckets: int) -> DataFrame:
    """Attach ``_bucket``, an order-preserving integer key of the score.

    Buckets are ``buckets`` steps per octave of ``|score|`` (a logarithmic grid, signed),
    so no pass over the data is needed to place them and each holds scores within about
    ``1/buckets`` relative of each other. The bucket tables hold at most a few thousand
    rows per group."""
    if buckets < 2:
        return points.withColumn("_bucket", F.lit(0))
    x = F.col(score)
    offset = 1100 * buckets  # keeps every finite magnitude positive
    mag = F.floor(F.log2(F.abs(x)) * F.lit(float(buckets))) + F.lit(offset)
    inf = float("inf")
    b = (
        F.when(x == F.lit(inf), F.lit(3000 * buckets))
        .when(x == F.lit(-inf), F.lit(-3000 * buckets))
        .when(x == F.lit(0.0), F.lit(0))
        .otherwise(F.signum(x) * F.greatest(mag, F.lit(1)))
    )
    return points.withColumn("_bucket", b.cast("long"))


def tail_counts(
    points: DataFrame,
    group_cols: Sequence[str],
    score: str = "score",
    t: str = "t",
    d: str = "d",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """For points unique on ``(group, score)`` with counts ``t``, ``d``, add
    ``t_ge``/``d_ge`` (counts scoring at least the point), ``t_total``/``d_total``
    and ``_bucket``."""
    points, gcols = _group_cols(points, group_cols)
    # Read twice (bucket totals, then the scan inside buckets): persisted once. Points
    # are distinct scores, already far fewer than rows.
    pts = _bucketed(points, gcols, score, buckets)

    bt = pts.groupBy(*gcols, "_bucket").agg(F.sum(t).alias("_bt"), F.sum(d).alias("_bd"))
    wb = Window.partitionBy(*gcols).orderBy("_bucket")
    wb_all = Window.partitionBy(*gcols)
    bt = bt.select(
        *gcols,
        "_bucket",
        "_bt",
        "_bd",
        # Counts in the buckets above this one.
        (F.sum("_bt").over(wb_all) - F.sum("_bt").over(wb.rowsBetween(Window.unboundedPreceding, 0))).alias(
            "_t_above"
        ),
        (F.sum("_bd").over(wb_all) - F.sum("_bd").over(wb.rowsBetween(Window.unboundedPreceding, 0))).alias(
            "_d_above"
        ),
        F.sum("_bt").over(wb_all).alias("t_total"),
        F.sum("_bd").over(wb_all).alias("d_total"),
    )

    w = Window.partitionBy(*gcols, "_bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, 0)
    out = pts.join(bt, [*gcols, "_bucket"]).select(
        *pts.columns,
        (F.col("_bt") - F.sum(t).over(w) + F.col(t) + F.col("_t_above")).alias("t_ge"),
        (F.col("_bd") - F.sum(d).over(w) + F.col(d) + F.col("_d_above")).alias("d_ge"),
        "t_total",
        "d_total",
    )
    if not group_cols:
        out = out.drop(_G)
    return out


def fdr_expr(t_ge: Column, d_ge: Column) -> Column:
    return F.when(t_ge == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), d_ge.cast("double") / t_ge))


def point_qvalues(
    points: DataFrame,
    group_cols: Sequence[str],
    score: str = "score",
    t: str = "t",
    d: str = "d",
    counted: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
    none_value: float | None = None,
) -> DataFrame:
    """q-value of every point unique on ``(group, score)``.

    ``counted`` names a column > 0 at points that carry counted rows; the FDR curve is
    only defined there and ``q(x)`` is the least FDR at counted scores ``y <= x``
    (``none_value`` when there is none). By default every point is counted.
    """
    tc = tail_counts(points, group_cols, score, t, d, buckets)
    tc, gcols = _group_cols(tc, group_cols)
    is_counted = F.lit(True) if counted is None else (F.col(counted) > 0)
    tc = tc.withColumn("_fdr", F.when(is_counted, fdr_expr(F.col("t_ge"), F.col("d_ge"))))

    wb = Window.partitionBy(*gcols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    below = (
        tc.groupBy(*gcols, "_bucket")
        .agg(F.min("_fdr").alias("_bmin"))
        .select(*gcols, "_bucket", F.min("_bmin").over(wb).alias("_below"))
    )
    w = Window.partitionBy(*gcols, "_bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, 0)
    q = F.least(F.min("_fdr").over(w), F.col("_below"))
    if none_value is not None:
        q = F.coalesce(q, F.lit(float(none_value)))
    keep = [c for c in points.columns if c != _G]
    out = tc.join(below, [*gcols, "_bucket"]).select(*keep, q.alias("qvalue"))
    return out


def qvalue_points(
    rows: DataFrame,
    group_cols: Sequence[str],
    score: str,
    decoy: str = "decoy",
    counted: Column | None = None,
    out: str = "qvalue",
    none_value: float | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """q-value of every distinct ``(group, score)`` of the rows (null scores left out).

    ``counted`` (a boolean column, default all rows) selects the rows that make up T and
    D; every distinct score still gets ``q`` at that score."""
    c = F.lit(True) if counted is None else F.coalesce(counted, F.lit(False))
    scored = rows.filter(F.col(score).isNotNull())
    points = scored.groupBy(*group_cols, score).agg(
        F.sum(F.when(c & (F.col(decoy) == 0), 1).otherwise(0)).alias("t"),
        F.sum(F.when(c & (F.col(decoy) == 1), 1).otherwise(0)).alias("d"),
        F.sum(F.when(c, 1).otherwise(0)).alias("_c"),
    )
    return point_qvalues(
        points,
        group_cols,
        score,
        counted=None if counted is None else "_c",
        buckets=buckets,
        none_value=none_value,
    ).select(*group_cols, score, F.col("qvalue").alias(out))


def attach_qvalues(rows: DataFrame, points: DataFrame, group_cols: Sequence[str], score: str, out: str) -> DataFrame:
    """Left-join point q-values onto rows by (group, score); null scores get null. Rows without a
    score match nothing, and a salt in their key spreads a group's over many tasks."""
    q = points.select(
        *[F.col(g).alias(f"_qg{i}") for i, g in enumerate(group_cols)],
        F.col(score).alias("_qscore"),
        F.col(out),
    )
    cond = [F.col(g) == F.col(f"_qg{i}") for i, g in enumerate(group_cols)]
    cond.append(F.col(score) == F.col("_qscore"))
    salt = F.when(F.col(score).isNull(), F.pmod(F.xxhash64(*rows.columns), F.lit(256)) + 1).otherwise(F.lit(0))
    cond.append(salt == F.col("_qsalt"))
    return rows.join(q.withColumn("_qsalt", F.lit(0).cast("bigint")), cond, "left").select(*rows.columns, out)


def qvalue_thresholds(points: DataFrame, group_cols: Sequence[str], score: str, qvalue: str, limit: float) -> DataFrame:
    """Per group, the lowest score whose q-value is below ``limit``. As q never rises
    with the score, ``q(x) < limit`` exactly when ``x`` reaches this threshold; rows can
    be filtered by it before any q-value is joined to them."""
    return (
        points.filter(F.col(qvalue) < F.lit(limit))
        .groupBy(*group_cols)
        .agg(F.min(score).alias("_threshold"))
    )


def target_decoy_qvalues(
    rows: DataFrame,
    group_cols: Sequence[str],
    score: str,
    decoy: str = "decoy",
    counted: Column | None = None,
    out: str = "qvalue",
    none_value: float | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Attach the per-group target-decoy q-value of each row's score as column ``out``.

    Rows with a null score get a null q-value and are not counted. ``counted`` (a
    boolean column, default all rows) selects the rows that make up T and D; every row
    with a score still gets ``q`` at its score.
    """
    points = qvalue_points(rows, group_cols, score, decoy, counted, out, none_value, buckets)
    return attach_qvalues(rows, points, group_cols, score, out)
