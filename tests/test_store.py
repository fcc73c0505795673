import os
import re
import shutil

import pytest
from pyspark.sql import functions as F
from diaspark.plans import store_jobs
from diaspark.plans.quantification import scored_fragments, scored_fragments_by_run
from diaspark.sources.deliveries import delivered_rows, merge_delivery
from diaspark.sources.store import Store, store_tables
from diaspark.sources.tables import Tables, read_raw

RESULTS = ["scored_fragments", "precursor_quantities", "quant_matrix", "run_qc", "aligned_peakgroups"]


@pytest.fixture
def delivery(data_dir, tmp_path):
    folder = tmp_path / "delivery"
    folder.mkdir()
    for name in os.listdir(os.path.join(data_dir, "sf0.001")):
        shutil.copyfile(os.path.join(data_dir, "sf0.001", name), folder / name)
    return str(folder)


def replace(spark, folder, name, change):
    """Put a changed table in the place of a delivered one."""
    rows = change(spark.read.parquet(f"{folder}/{name}.parquet")).toArrow()
    import pyarrow.parquet as pq

    pq.write_table(rows, f"{folder}/{name}.new")
    os.replace(f"{folder}/{name}.new", f"{folder}/{name}.parquet")
    spark.catalog.clearCache()


def data_folders(store, name):
    return set(os.listdir(os.path.join(store, "data", name)))


def test_corrected_delivery_leaves_nothing_of_the_old_one(spark, delivery, tmp_path):
    store = str(tmp_path / "store")
    runs = [r.id for r in spark.read.parquet(f"{delivery}/run_files.parquet").orderBy("id").collect()]
    listed = spark.read.parquet(f"{delivery}/run_files.parquet").toArrow()
    replace(spark, delivery, "run_files", lambda df: df.where(F.col("id") != runs[0]))
    replace(spark, delivery, "feature", lambda df: df.withColumn("exp_rt", F.when(F.col("run_id") == runs[1], F.col("exp_rt") + 5).otherwise(F.col("exp_rt"))))
    first = store_jobs.refresh_experiment(spark, delivery, store).collect()
    assert {r.result for r in first} == set(RESULTS) and runs[0] not in {r.run_id for r in first}
    assert store_tables(Store(spark, store), delivery).set_aside["feature"].count() > 0
    old = {name: Store(spark, store).read(name).toArrow() for name in RESULTS}

    folders = {name: data_folders(store, name) for name in ("transition", "quant_matrix")}
    assert sorted(store_jobs.refresh_experiment(spark, delivery, store).collect()) == sorted(first)
    assert folders == {name: data_folders(store, name) for name in folders}  # nothing was made again

    replace(spark, delivery, "run_files", lambda df: spark.createDataFrame(listed))
    replace(spark, delivery, "feature", lambda df: df.withColumn("exp_rt", F.when(F.col("run_id") == runs[1], F.col("exp_rt") - 5).otherwise(F.col("exp_rt"))))
    tables = store_tables(Store(spark, store), delivery)
    assert tables.set_aside["feature"].count() == 0
    for name in RESULTS:  # readers see the previous results until the new ones are published
        assert Store(spark, store).read(name).toArrow().num_rows == old[name].num_rows
    again = store_jobs.refresh_experiment(spark, delivery, store).collect()
    fresh = store_jobs.refresh_experiment(spark, delivery, str(tmp_path / "fresh")).collect()
    assert sorted(again) == sorted(fresh) and runs[0] in {r.run_id for r in again}
    for name in RESULTS:
        one, other = (Store(spark, s).read(name) for s in (store, str(tmp_path / "fresh")))
        assert one.exceptAll(other).count() == other.exceptAll(one).count() == 0
    assert folders["transition"] == data_folders(store, "transition")


def test_a_stopped_refresh_goes_on(spark, delivery, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    monkeypatch.setattr(store_jobs.rt, "run_qc_metrics", lambda tables: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store_jobs.refresh_experiment(spark, delivery, store)
    assert Store(spark, store).published() == {}
    made = data_folders(store, "scored_fragments")
    monkeypatch.undo()
    store_jobs.refresh_experiment(spark, delivery, store)
    assert made == data_folders(store, "scored_fragments") and set(Store(spark, store).published()) == set(RESULTS)


def test_merging_does_not_depend_on_the_order_of_deliveries(spark, tmp_path):
    schema = "feature_id long, run_id long, score double, pvalue double, qvalue double, pep double, rank int"
    row = lambda feature, run, score: (feature, run, score, 0.1, 0.1, 0.1, 1)
    parts = [spark.createDataFrame(rows, schema) for rows in ([row(1, 1, 2.0), row(2, 1, 3.0)], [row(1, 1, 2.5), row(3, 1, 1.0), row(1, 2, 1.0)], [row(2, 1, 3.0), row(1, 1, 2.0)])]
    outcomes = []
    for order in ([0, 1, 2, 1], [2, 1, 0], [1, 0, 0]):
        store = str(tmp_path / "-".join(map(str, order)))
        conflicts = [merge_delivery(spark, store, "score_ms2", parts[i]) for i in order][-1]
        assert {r.score for r in conflicts.collect()} == {2.0, 2.5}
        outcomes.append({(r.run_id, r.feature_id, r.score, r.conflicting) for r in delivered_rows(spark, store, "score_ms2").collect()})
    assert outcomes[0] == outcomes[1] == outcomes[2] == {(1, 1, 2.0, True), (1, 1, 2.5, True), (1, 2, 3.0, False), (1, 3, 1.0, False), (2, 1, 1.0, False)}


def test_stored_scores_move_the_measured_columns_once(spark, data_dir):
    tables = Tables(spark, os.path.join(data_dir, "sf0.001"))
    take = lambda name, n: tables[name].orderBy(*tables[name].columns[:3]).limit(n)
    fragments, library, groups = take("feature_transition", 40), take("transition", 60), take("feature", 20)
    lost = fragments.withColumns({"transition_id": F.lit(-1).cast("long"), "total_mi": F.lit(1.0)})  # not in the library
    twice = fragments.withColumn("total_mi", F.lit(2.0))  # the same keys and scores
    for name, more in {
        "feature_transition": [lost, twice, fragments.withColumn("var_xcorr_shape", F.lit(None).cast("double")), fragments.withColumn("feature_id", F.lit(None).cast("long"))],
        "transition": [library.withColumn("product_mz", F.lit(1.0)), library.withColumn("annotation", F.lit("y1^1"))],
        "feature": [groups.withColumn("exp_rt", F.col("exp_rt") + 1)],
    }.items():
        rows = tables[name]
        for extra in more:
            rows = rows.unionByName(extra)
        tables.override(name, rows, cleaned=True)
    spark.conf.set("spark.sql.debug.maxToStringFields", 200)
    try:
        by_run = scored_fragments_by_run(tables)
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        shuffled = re.findall(r"\) Exchange\nInput.*", by_run._jdf.queryExecution().explainString(mode))
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert len(shuffled) > 1 and sum("fragment#" in s or "total_mi" in s for s in shuffled) == 1
    by_run, plain = by_run.localCheckpoint(), scored_fragments(tables).localCheckpoint()
    assert by_run.columns == plain.columns and by_run.count() == plain.count() > tables["feature_transition"].count() / 2
    assert by_run.exceptAll(plain).count() == plain.exceptAll(by_run).count() == 0


def test_delivered_rows_are_stored_once_in_few_files(spark, delivery, tmp_path):
    nameless = lambda df: df.limit(5).withColumn("run_id", F.lit(None).cast("long"))
    replace(spark, delivery, "feature_transition", lambda df: df.unionByName(df).unionByName(nameless(df)))
    tables = store_tables(Store(spark, str(tmp_path / "store")), delivery)
    kept, aside = tables["feature_transition"], tables.set_aside["feature_transition"]
    stored = kept.unionByName(aside)
    assert stored.count() == read_raw(spark, delivery, "feature_transition").distinct().count()
    assert aside.where("run_id IS NULL").count() == 5
    assert len(set(stored.inputFiles())) == stored.select("run_id").distinct().count()
