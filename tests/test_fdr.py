import numpy as np
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from diaspark.operators.fdr import target_decoy_qvalues


def brute_qvalues(scores, decoys):
    """q(x) = min over scores y <= x of min(1, D(y)/T(y)), counts of scores >= y."""
    s = np.array(scores, dtype=float)
    d = np.array(decoys)
    fdr = {}
    for y in set(scores):
        t = np.sum((s >= y) & (d == 0))
        dd = np.sum((s >= y) & (d == 1))
        fdr[y] = 1.0 if t == 0 else min(1.0, dd / t)
    return [min(fdr[y] for y in fdr if y <= x) for x in scores]


def run(spark, rows, group=("run_id",), buckets=64):
    df = spark.createDataFrame(rows, "run_id long, score double, decoy int")
    out = target_decoy_qvalues(df, list(group), "score", buckets=buckets)
    return out.orderBy("run_id", F.desc("score")).collect()


def test_hand_worked_example(spark):
    scores = [9, 8, 7, 6, 6, 5, 4, 3]
    targets = [1, 1, 0, 1, 1, 0, 0, 1]
    rows = [(1, float(s), 1 - t) for s, t in zip(scores, targets)]
    got = [r["qvalue"] for r in run(spark, rows)]
    assert got == [0.0, 0.0, 0.25, 0.25, 0.25, 0.5, 0.6, 0.6]


def test_no_decoys_and_no_targets(spark):
    rows = [(1, 1.0, 0), (1, 2.0, 0), (2, 1.0, 1), (2, 3.0, 1)]
    got = {(r["run_id"], r["score"]): r["qvalue"] for r in run(spark, rows)}
    assert got[(1, 1.0)] == 0.0 and got[(1, 2.0)] == 0.0
    assert got[(2, 1.0)] == 1.0 and got[(2, 3.0)] == 1.0


def test_null_score_gets_null_and_is_not_counted(spark):
    rows = [(1, None, 1), (1, 2.0, 0), (1, 1.0, 1)]
    got = {r["score"]: r["qvalue"] for r in run(spark, rows)}
    assert got[None] is None
    assert got[2.0] == 0.0 and got[1.0] == 1.0


@settings(max_examples=12, deadline=None, derandomize=True, phases=[Phase.explicit, Phase.generate])
@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.integers(-5, 5), st.integers(0, 1)), min_size=1, max_size=60
    ),
    st.sampled_from([1, 2, 5, 64]),
)
def test_matches_brute_force_for_any_bucketing(spark, rows, buckets):
    rows = [(r, float(s), d) for r, s, d in rows]
    got = run(spark, rows, buckets=buckets)
    for run_id in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == run_id]
        expect = dict(zip([r[1] for r in mine], brute_qvalues([r[1] for r in mine], [r[2] for r in mine])))
        for r in got:
            if r["run_id"] == run_id:
                assert abs(r["qvalue"] - expect[r["score"]]) < 1e-12
                assert 0.0 <= r["qvalue"] <= 1.0


def test_global_group_counts_everything_together(spark):
    rows = [(1, 3.0, 0), (2, 2.0, 1), (3, 1.0, 0)]
    got = {r["score"]: r["qvalue"] for r in run(spark, rows, group=())}
    assert got == {3.0: 0.0, 2.0: 0.5, 1.0: 0.5}


def test_counted_subset_and_default_for_uncounted(spark):
    # Only rank 1 rows are counted; a lower score below every counted one gets 1.
    df = spark.createDataFrame(
        [(1, 5.0, 0, 1), (1, 4.0, 1, 1), (1, 4.5, 1, 2), (1, 1.0, 0, 2)], "run_id long, score double, decoy int, rank int"
    )
    out = target_decoy_qvalues(df, ["run_id"], "score", counted=F.col("rank") == 1, none_value=1.0)
    got = {r["score"]: r["qvalue"] for r in out.collect()}
    assert got[5.0] == 0.0
    assert got[4.5] == 1.0  # least FDR over counted scores <= 4.5: only 4.0 (1 decoy / 1 target)
    assert got[4.0] == 1.0
    assert got[1.0] == 1.0
