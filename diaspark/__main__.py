"""Command line: ``python -m diaspark JOB TABLES_DIR OUTPUT``.

Runs one job over the tables in TABLES_DIR and stores its result as Parquet at OUTPUT
(writer jobs such as ``write-matrix`` write their own format there)."""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from diaspark.plans import comparison_jobs, exchange_jobs, peakgroup_jobs, quantification, spectra_jobs, store_jobs, training_jobs, workflows
from diaspark.session import configure

MODULES = [quantification, peakgroup_jobs, training_jobs, store_jobs, spectra_jobs, comparison_jobs, workflows]

WRITERS = {
    "write-matrix": quantification.write_quant_matrix,
    "write-fragment-table": quantification.write_fragment_table,
    "write-scored-fragments": quantification.write_scored_fragments,
    "write-training-set": quantification.write_training_set,
    "write-classifier-matrix": training_jobs.write_classifier_quant_matrix,
    "write-run-exports": exchange_jobs.write_run_exports,
    "write-imported-runs": exchange_jobs.write_imported_runs,
    "write-alignment-matrix": workflows.write_alignment_matrix,
    "write-run-rt-alignment-matrix": workflows.write_run_rt_alignment_matrix,
    "write-compared-classifiers": comparison_jobs.write_compared_classifiers,
    "write-complete-matrix": spectra_jobs.write_complete_matrix,
    "write-detected-peakgroups": spectra_jobs.write_detected_peakgroups,
    "write-peakgroup-weights": training_jobs.write_peakgroup_weights,
}


def jobs() -> dict:
    out = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            sig = inspect.signature(fn).parameters.values()
            required = [p.name for p in sig if p.default is inspect.Parameter.empty]
            if fn.__module__ == m.__name__ and required == ["spark", "sf_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    known = jobs()
    p = argparse.ArgumentParser(prog="diaspark", description=__doc__)
    p.add_argument("job", choices=sorted([*known, *WRITERS]))
    p.add_argument("tables_dir")
    p.add_argument("output")
    a = p.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"diaspark-{a.job}")).getOrCreate()
    if a.job in WRITERS:
        WRITERS[a.job](spark, a.tables_dir, a.output)
    else:
        known[a.job](spark, a.tables_dir).write.mode("overwrite").parquet(a.output)


if __name__ == "__main__":
    main()
