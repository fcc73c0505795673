"""Merging deliveries of per-run tables that overlap: parts of a data set, or a run sent again.

All distinct rows ever delivered are kept by run, and rows that share a key but differ are marked
as conflicts. So the outcome doesn't depend on the order of deliveries, a repeated delivery changes
nothing, and none of several conflicting rows is picked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diaspark.session import path_exists
from diaspark.sources.schemas import RUN_TABLE_KEYS, SCHEMAS
from diaspark.sources.tables import nan_as_null


def delivered_rows(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """All distinct rows, with ``conflicting``."""
    path = f"{store_dir}/{name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCHEMAS[name]).withColumn("conflicting", F.lit(False))
    rows = spark.read.parquet(path)
    return rows.select(*(F.col(f.name).cast(f.dataType) for f in SCHEMAS[name]), "conflicting")


def merge_delivery(spark: SparkSession, store_dir: str, name: str, delivery: DataFrame) -> DataFrame:
    """Merge one delivery and return the conflicts of the runs in it. Only their partitions are
    read and replaced."""
    columns = SCHEMAS[name].fieldNames()
    delivery = nan_as_null(delivery.select(*columns))
    runs = [r.run_id for r in delivery.select("run_id").distinct().collect()]
    stored = delivered_rows(spark, store_dir, name).where(F.col("run_id").isin(runs)).select(*columns)
    of_key = Window.partitionBy(*RUN_TABLE_KEYS[name])
    merged = stored.unionByName(delivery).distinct().withColumn("conflicting", F.count(F.lit(1)).over(of_key) > 1)
    merged = merged.checkpoint()  # the partitions that it reads are replaced next
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(f"{store_dir}/{name}")
    return merged.where("conflicting").drop("conflicting")


def merged_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rows per run of the merged tables, without conflicting ones."""
    tables = {"feature": "feature_rows", "feature_transition": "feature_transition_rows", "score_ms2": "score_ms2_rows"}
    counts = [delivered_rows(spark, store_dir, n).where("NOT conflicting").groupBy("run_id").agg(F.count(F.lit(1)).alias(c)) for n, c in tables.items()]
    out = counts[0].join(counts[1], "run_id", "full").join(counts[2], "run_id", "full")
    return out.select("run_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in tables.values()))
