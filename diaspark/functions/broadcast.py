"""Broadcast hints for tables whose size is bounded by the number of runs.

A table with one row per run (run names, per-run thresholds, per-run RT lines) is sized
by the acquisitions of an experiment, thousands at most, never by the fragment rows.
Joining fact rows to it by ``run_id`` without a broadcast would shuffle the facts by run,
and a run holding a large share of all rows would land on one task; broadcasting the
small side keeps the join local to each fact partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_run(df: DataFrame) -> DataFrame:
    """Mark a table of a bounded number of rows per run for broadcasting."""
    return F.broadcast(df)


def in_slices(rows: DataFrame, sizes: DataFrame, *key: str, most: int = 200_000) -> DataFrame:
    """Rows dealt to tasks by run and ``slice``: a run has a slice for every ``most`` rows that it has in
    ``sizes``, and rows of one ``key`` share theirs. So a run goes to few files, and a large one to many tasks.
    Groupings by run, slice and key need no further shuffle."""
    slices = sizes.groupBy(F.col("run_id").alias("_run")).agg(F.ceil(F.count(F.lit(1)) / most).alias("_slices"))
    dealt = rows.join(per_run(slices), F.col("run_id").eqNullSafe(F.col("_run")))
    return dealt.withColumn("slice", F.pmod(F.xxhash64(*key), "_slices")).drop("_run", "_slices").repartition("run_id", "slice")
