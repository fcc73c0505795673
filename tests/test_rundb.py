import os
import sqlite3
import tempfile

from diaspark.sources.files import read_stacked, write_tsv
from diaspark.sources.rundb import RunDatabaseSource


def make_db(path, rows):
    # Made-up peak groups of one run.
    with sqlite3.connect(path) as con:
        con.execute("CREATE TABLE FEATURE (ID INTEGER, PRECURSOR_ID INTEGER, EXP_RT REAL)")
        con.executemany("INSERT INTO FEATURE VALUES (?, ?, ?)", rows)


def test_reads_every_run_file_with_its_name(spark):
    d = tempfile.mkdtemp(prefix="diaspark-rundb-")
    make_db(os.path.join(d, "s1.osw"), [(1, 10, 100.0), (2, 11, 200.5)])
    make_db(os.path.join(d, "s2.scored.osw"), [(1, 10, 101.0)])
    spark.dataSource.register(RunDatabaseSource)
    df = spark.read.format("rundb").option("table", "FEATURE").load(os.path.join(d, "*.osw"))
    assert df.columns == ["run", "ID", "PRECURSOR_ID", "EXP_RT"]
    got = sorted(tuple(r) for r in df.collect())
    assert got == [("s1", 1, 10, 100.0), ("s1", 2, 11, 200.5), ("s2", 1, 10, 101.0)]
    assert df.rdd.getNumPartitions() == 2


def test_text_exports_round_trip_with_run_names(spark):
    d = tempfile.mkdtemp(prefix="diaspark-tsv-")
    df = spark.createDataFrame([(1, 2.5), (2, None)], "id long, x double")
    write_tsv(df.coalesce(1), os.path.join(d, "a"))
    back = read_stacked(spark, os.path.join(d, "a"), sep="\t", tag="run")
    assert sorted((r["id"], r["x"]) for r in back.collect()) == [("1", "2.5"), ("2", None)]
    assert all(r["run"].startswith("part-") for r in back.collect())
