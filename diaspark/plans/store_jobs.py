"""Jobs that keep an experiment's store: ingest alone, and ingest with all results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diaspark.operators import alignment, matrix, quantify, rt
from diaspark.operators.audit import require_valid_library
from diaspark.operators.fragments import global_allow_list, run_names
from diaspark.plans.quantification import scored_fragments_by_run
from diaspark.session import state_dir
from diaspark.sources.store import Store, store_tables, stored_counts


def ingest_run_results(spark: SparkSession, sf_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load, clean and store all tables, by default below the shared checkpoint folder; rows kept
    and quarantined per table and run. Rerunning it stores nothing twice."""
    return stored_counts(store_tables(Store(spark, store_dir or state_dir(spark, "store", sf_dir)), sf_dir))


def refresh_experiment(spark: SparkSession, sf_dir: str, store_dir: str | None = None, continue_on_invalid_library: bool = False) -> DataFrame:
    """Store newly delivered tables, check the library, and make and publish all results from the
    store; rows per result and run. Readers see the previous results until all new ones are there.

    A refresh that was stopped goes on where it was, and one without new files changes nothing.
    Results are read with ``Store(spark, store_dir).read(name)``."""
    store = Store(spark, store_dir or state_dir(spark, "store", sf_dir))
    tables = store_tables(store, sf_dir)
    require_valid_library(tables, continue_on_invalid_library)
    names, made = run_names(tables), {}

    def result(name: str, make, partition_by: tuple[str, ...] = ()) -> DataFrame:
        made[name] = store.part(name, tables.state, make, partition_by)
        return made[name]

    scored = result("scored_fragments", lambda: scored_fragments_by_run(tables), ("run_id",))
    quantities = result("precursor_quantities", lambda: quantify.quantify_precursors(scored, global_allow_list(tables)))
    result("quant_matrix", lambda: matrix.quant_matrix(quantities, names))
    result("run_qc", lambda: rt.run_qc_metrics(tables))
    result("aligned_peakgroups", lambda: alignment.run_rt_alignment(tables))
    store.publish(tables.state, list(made))
    counts = [df.groupBy(F.col("run_id").cast("bigint")).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("result"), "run_id", "rows") for name, df in made.items()]
    return reduce(DataFrame.unionByName, counts)
