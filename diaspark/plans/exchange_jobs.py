"""Jobs that hand scored runs on as text, and read such text back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diaspark.plans.quantification import scored_fragments
from diaspark.sources.files import read_typed, write_tsv
from diaspark.sources.schemas import RUN_EXPORT
from diaspark.sources.tables import Tables


def write_run_exports(spark: SparkSession, sf_dir: str, out_dir: str) -> None:
    """Write each run's scored fragment table as tab-separated files in a folder of its own."""
    rows = scored_fragments(Tables(spark, sf_dir)).withColumn("run", F.col("run_id"))
    write_tsv(rows, out_dir, partition_by="run")


def import_run_exports(spark: SparkSession, exports_dir: str) -> DataFrame:
    """The scored fragments of all text exports below a folder, typed, as quantification needs them.

    Files may order their columns as they like. Files that lack a needed column, and rows whose
    values don't fit their type, are left out; :func:`write_imported_runs` stores them with reasons."""
    return read_typed(spark, exports_dir, RUN_EXPORT)[0]


def write_imported_runs(spark: SparkSession, exports_dir: str, out_dir: str) -> None:
    """Store the imported rows partitioned by run, and what was left out in ``left_out``."""
    rows, left_out = read_typed(spark, exports_dir, RUN_EXPORT)
    rows.write.mode("overwrite").partitionBy("run_id").parquet(f"{out_dir}/scored_fragments")
    left_out.write.mode("overwrite").parquet(f"{out_dir}/left_out")
