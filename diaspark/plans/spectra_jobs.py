"""Jobs that go back to the measured spectra (``spectrum_peak``). Each takes a session and the
folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from diaspark.operators import extraction
from diaspark.operators.fragments import run_names
from diaspark.operators.matrix import write_wide_matrix
from diaspark.plans.quantification import matrix_long
from diaspark.sources.tables import Tables


def extract_chromatograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chromatograms of every library transition and precursor from the measured spectra."""
    return extraction.extract_chromatograms(Tables(spark, sf_dir))


def detect_peakgroups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best candidate peak groups of every library precursor in each run's spectra."""
    return extraction.detect_peakgroups(Tables(spark, sf_dir))


def write_detected_peakgroups(spark: SparkSession, sf_dir: str, out_dir: str) -> None:
    """Write the candidates partitioned by run, and the runs left out for lack of a calibration."""
    tables = Tables(spark, sf_dir)
    extraction.detect_peakgroups(tables).write.mode("overwrite").partitionBy("run_id").parquet(f"{out_dir}/peakgroups")
    extraction.uncalibrated_runs(tables).write.mode("overwrite").parquet(f"{out_dir}/runs_left_out")


def complete_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quantitative matrix with its gaps filled from the spectra (long form)."""
    tables = Tables(spark, sf_dir)
    # the matrix is far smaller than what it is made from, and is read four times
    return extraction.fill_gaps(matrix_long(tables).checkpoint(), tables)


def write_complete_matrix(spark: SparkSession, sf_dir: str, out_path: str) -> None:
    """Write the wide tab-separated matrix with its gaps filled."""
    write_wide_matrix(complete_matrix(spark, sf_dir).drop("filled"), run_names(Tables(spark, sf_dir)), out_path)
