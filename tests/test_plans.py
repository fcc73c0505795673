"""Physical plans stay distributed: no exchange to a single partition over fact rows,
no Python evaluation in the main path, and the parquet scans read only what they use."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from diaspark.plans import peakgroup_jobs, quantification

JOBS = [
    quantification.fragment_table,
    quantification.score_fragments,
    quantification.quantify_precursors,
    quantification.quant_matrix,
    quantification.quantify_all_methods,
    peakgroup_jobs.peakgroup_qvalues,
    peakgroup_jobs.peptide_qvalues,
    peakgroup_jobs.protein_qvalues,
    peakgroup_jobs.score_auc_per_run,
    peakgroup_jobs.roc_curve,
    peakgroup_jobs.export_peakgroups,
    peakgroup_jobs.precursor_window_assignment,
]


def plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def single_partition_inputs(text):
    """Input lines of the exchanges that gather everything into one partition."""
    out = []
    for section in text.split("\n\n"):
        if "Arguments: SinglePartition" in section:
            out += [line for line in section.splitlines() if line.startswith("Input")]
    return out


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_is_distributed(spark, data_dir, job):
    text = plan(job(spark, os.path.join(data_dir, "sf0.001")))
    # Only the bucket table of an experiment-wide statistic (one row per score bucket,
    # bounded by the bucket grid, not by the data) may be gathered into one partition.
    for line in single_partition_inputs(text):
        assert "_bucket" in line and ("_bmin" in line or "_bt" in line), line
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_fragment_scan_is_pruned(spark, data_dir):
    text = plan(peakgroup_jobs.precursor_detection_frequency(spark, os.path.join(data_dir, "sf0.001")))
    # score_ms2 is read without its pvalue and pep columns.
    assert "ReadSchema: struct<feature_id:bigint,run_id:bigint,qvalue:double,rank:int>" in text


def test_a_large_run_spreads_over_ordered_files(spark, data_dir, tmp_path):
    quantification.write_fragment_table(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path), max_rows=50)
    stored = spark.read.parquet(f"{tmp_path}/fragment_table")
    assert stored.count() == quantification.fragment_table(spark, os.path.join(data_dir, "sf0.001")).count()
    files = stored.groupBy("run_id", "_metadata.file_path").agg(F.count("*").alias("n"), F.min("precursor_id").alias("low"), F.max("precursor_id").alias("high")).orderBy("run_id", "low", "high").collect()
    assert max(f.n for f in files) <= 50 and len(files) > 2 * len({f.run_id for f in files})
    assert all(a.high <= b.low for a, b in zip(files, files[1:]) if a.run_id == b.run_id)
