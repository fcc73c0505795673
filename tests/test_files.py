import os
import tempfile

from diaspark.operators import quantify
from diaspark.operators.fragments import global_allow_list
from diaspark.plans import exchange_jobs, quantification
from diaspark.sources.files import read_isolation_windows, read_stacked, read_typed, write_tsv
from diaspark.sources.tables import Tables


def test_stacking_keeps_common_columns_by_name(spark):
    d = tempfile.mkdtemp(prefix="diaspark-files-")
    a, b = os.path.join(d, "s1.csv"), os.path.join(d, "s2.extract.csv")
    with open(a, "w") as f:
        f.write("x,y,z\n1,2,3\n")
    with open(b, "w") as f:
        f.write("y,x\n20,10\n")
    df = read_stacked(spark, [a, b])
    assert df.columns == ["x", "y", "file_id"]
    assert sorted(tuple(r) for r in df.collect()) == [("1", "2", "s1"), ("10", "20", "s2")]


def test_legacy_names_are_read_by_name(spark):
    d = tempfile.mkdtemp(prefix="diaspark-files-")
    a = os.path.join(d, "old.csv")
    with open(a, "w") as f:
        f.write("FEATURE_ID,PRECUSOR_ID,FEATURE_ID\n5,7,5\n")
    df = read_stacked(spark, [a])
    assert df.columns == ["feature_id", "precursor_id", "file_id"]
    assert tuple(df.collect()[0]) == ("5", "7", "old")


def test_isolation_window_file(spark):
    d = tempfile.mkdtemp(prefix="diaspark-files-")
    p = os.path.join(d, "windows.txt")
    with open(p, "w") as f:
        f.write("start   \tend\n350\t370\n370\t390\n")
    rows = [tuple(r) for r in read_isolation_windows(spark, p).orderBy("window_index").collect()]
    assert rows == [(1, 350.0, 370.0), (2, 370.0, 390.0)]


#: Texts that plain splitting would damage; made up for the test.
HARD_TEXTS = ["", " two  blanks ", 'say "hi"', "a\tb", "line\nbreak\r\nand more", "Ünïcode   漢", "\\", '"', "NULL", ",;'", None]


def test_text_tables_come_back_as_they_were(spark, tmp_path):
    numbers = [0.1 + 0.2, 1e-320, -1.7976931348623157e308, 5e-324, None, float("inf"), 1 / 3]
    rows = [(i, t, numbers[i % 7]) for i, t in enumerate(HARD_TEXTS * 7)]
    schema = "a long, b string, c double"
    first, second = spark.createDataFrame(rows[:40], schema), spark.createDataFrame(rows[40:], schema)
    folder = f"{tmp_path}/with blank%20 [1]"
    write_tsv(first, f"{folder}/x")
    write_tsv(second.select("c", "b", "a"), f"{folder}/y")
    good, left_out = read_typed(spark, str(tmp_path), first.schema, "*.csv")
    assert sorted(map(tuple, good.collect())) == rows and left_out.count() == 0


def test_misfits_are_left_out_with_a_reason(spark, tmp_path):
    (tmp_path / "run1.tsv").write_text("b\ta\tmore\n1.5\t1\tx\n2.5\t9007199254740993\t\n1,5\t3\tx\n\t4\tx\n1\t2\n")
    (tmp_path / "run2.tsv").write_text("a\tz\n1\t2\n")
    (tmp_path / "run3.tsv").write_text("a\tb\n7.5\t1\n8\t1\n")
    good, left_out = read_typed(spark, str(tmp_path), spark.createDataFrame([], "a long, b double").schema)
    assert sorted(map(tuple, good.collect())) == [(1, 1.5), (4, None), (8, 1.0), (9007199254740993, 2.5)]
    reasons = sorted((r.file_path.rsplit("/", 1)[1], r.reason, r.fields and r.fields["a"]) for r in left_out.collect())
    assert reasons == [("run1.tsv", "b is no double", "3"), ("run1.tsv", "wrong number of fields", "2"), ("run2.tsv", "the file lacks b", None), ("run3.tsv", "a is no bigint", "7.5")]


def test_quantities_from_exported_text_equal_those_from_tables(spark, data_dir, tmp_path):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_dir, folder)
        exchange_jobs.write_run_exports(spark, path, f"{tmp_path}/{folder}")
        back = exchange_jobs.import_run_exports(spark, f"{tmp_path}/{folder}")
        tables = Tables(spark, path)
        expect = quantification.scored_fragments(tables).select(*back.columns)
        assert back.count() == expect.count() > 0 and back.exceptAll(expect).count() == 0
        quantities = quantify.quantify_precursors(back, global_allow_list(tables))
        assert quantities.exceptAll(quantification.quantify_precursors(spark, path)).count() == 0
