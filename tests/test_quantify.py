"""Hand-worked roll-up cases: strict limits, lowest q-value first, null handling,
shared peptides, and restored precursors."""

import pytest

from diaspark.operators import matrix as mx
from diaspark.operators import quantify as qt

CSV = """a,1,11,1,1,P1,AAA,2,100,10,0.001,0.001
a,1,12,1,1,P1,AAA,2,100,20,0.001,0.002
a,1,13,1,1,P1,AAA,2,100,999,0.001,0.01
a,2,11,1,1,P1,AAA,2,110,40,0.005,0.003
a,2,12,1,1,P1,AAA,2,110,90,0.005,0.004
b,3,11,1,1,P1,AAA,2,120,,0.001,0.001
b,3,12,1,1,P1,AAA,2,120,30,0.001,0.002
a,4,21,2,1,P1,BBB,2,200,50,0.01,0.001
a,5,31,3,2,P2,CCC,3,300,5,0.001,0.001
a,5,31,3,3,P3,CCC,3,300,5,0.001,0.001
a,5,32,3,2,P2,CCC,3,300,7,0.001,0.002
a,5,32,3,3,P3,CCC,3,300,7,0.001,0.002
b,6,41,4,1,P1,AAA,3,130,,0.001,0.001
a,7,51,5,5,P5,EEE,2,400,60,0.001,0.001"""

SCHEMA = (
    "run_id long, feature_id long, transition_id long, precursor_id long, protein_id long, protein_accession string, "
    "modified_sequence string, precursor_charge long, rt_apex double, apex_intensity double, peakgroup_qvalue double, "
    "fragment_qvalue double"
)
RUN = {"a": 1, "b": 2}


def _rows():
    out = []
    for line in CSV.splitlines():
        f = line.split(",")
        out.append(
            (RUN[f[0]], int(f[1]), int(f[2]), int(f[3]), int(f[4]), f[5], f[6], int(f[7]), float(f[8]),
             float(f[9]) if f[9] else None, float(f[10]), float(f[11]))
        )
    return out


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


@pytest.fixture(scope="module")
def allow(spark):
    return spark.createDataFrame(
        [("P1", "AAA"), ("P1", "BBB"), ("P2", "CCC"), ("P3", "CCC"), ("P4", "DDD")],
        "protein_accession string, modified_sequence string",
    )


EXPECTED = {
    # (precursor, run): sum, mean, median, top1, top3
    (1, 1): (160, 40, 30, 10, 70),
    (1, 2): (30, 30, 30, 30, 30),
    (2, 1): (None, None, None, None, None),
    (3, 1): (24, 6, 6, 5, 17),
    (4, 2): (0, None, None, None, 0),
}


@pytest.mark.parametrize("method,col", [("sum", 0), ("mean", 1), ("median", 2), ("top1", 3), ("top3", 4)])
def test_methods(scored, allow, method, col):
    out = qt.quantify_precursors(scored, allow, method).collect()
    got = {}
    for r in out:
        got.setdefault((r["precursor_id"], r["run_id"]), set()).add(r["intensity"])
    assert set(got) == set(EXPECTED)
    for k, v in EXPECTED.items():
        assert got[k] == {None if v[col] is None else float(v[col])}, (k, got[k])


def test_shared_peptide_has_one_row_per_protein(scored, allow):
    out = qt.quantify_precursors(scored, allow, "top3").filter("precursor_id = 3").collect()
    assert sorted(r["protein_accession"] for r in out) == ["P2", "P3"]


def test_dedupe_shared(scored, allow):
    out = qt.quantify_precursors(scored, allow, "sum", dedupe_shared=True).filter("precursor_id = 3").collect()
    assert {r["intensity"] for r in out} == {12.0}
    top = qt.quantify_precursors(scored, allow, "top3", dedupe_shared=True).filter("precursor_id = 3").collect()
    assert {r["intensity"] for r in top} == {12.0}


@pytest.mark.parametrize("method,rows,rt", [("sum", 4, 112.5), ("top3", 4, 110.0), ("mean", 3, 112.5), ("top1", 3, 110.0)])
def test_matrix_rows_and_consensus_rt(spark, scored, allow, method, rows, rt):
    names = spark.createDataFrame([(1, "a"), (2, "b")], "run_id long, run_name string")
    quant = qt.quantify_precursors(scored, allow, method)
    m = mx.quant_matrix(quant, names).collect()
    assert len({(r["protein"], r["peptide"], r["precursor"], r["charge"]) for r in m}) == rows
    assert {r["rt"] for r in m if r["precursor"] == 1} == {rt}


def test_all_methods_side_by_side(scored, allow):
    out = {(r["precursor_id"], r["run_id"], r["protein_accession"]): r for r in qt.quantify_all_methods(scored, allow).collect()}
    r = out[(1, 1, "P1")]
    assert (r["fragment_count"], r["top1"], r["top3"], r["sum"], r["mean"], r["median"]) == (4, 10.0, 70.0, 160.0, 40.0, 30.0)
    assert out[(2, 1, "P1")]["fragment_count"] == 0


@pytest.mark.parametrize("bad", ["top0", "best", "", "topx"])
def test_unknown_method_is_rejected(bad):
    with pytest.raises(ValueError):
        qt.parse_method(bad)
