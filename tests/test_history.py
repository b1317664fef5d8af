"""The refresh gate and its replay against a request-by-request loop."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dialsense.operators.history import gate_open, run_counts, runs_after


def py_gate(c, n):
    return c == 0 or 0.85 < c / n < 1.15


def py_replay(c0, n, k):
    if n == 0:
        return c0
    c = c0
    for _ in range(k):
        if py_gate(c, n):
            c += 1
    return c


GOLDEN = [  # past runs, variants, requests, new runs
    (0, 10, 3, 1), (0, 1, 3, 2), (1, 2, 1, 0), (6, 7, 1, 1), (17, 20, 1, 0),
    (23, 20, 1, 0), (18, 20, 9, 5), (0, 0, 1, 0), (2, 0, 1, 0),
]


def _replayed(spark, cases):
    df = spark.createDataFrame(cases, "c long, n long, k long")
    return [r[0] for r in df.select(runs_after(F.col("c"), F.col("n"), F.col("k")) - F.col("c")).collect()]


def test_golden_replays(spark):
    assert _replayed(spark, [c[:3] for c in GOLDEN]) == [c[3] for c in GOLDEN]
    assert [py_replay(c, n, k) - c for c, n, k, _ in GOLDEN] == [c[3] for c in GOLDEN]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 50), st.integers(0, 40)), min_size=1, max_size=60))
def test_closed_form_equals_loop(spark, cases):
    assert _replayed(spark, cases) == [py_replay(c, n, k) - c for c, n, k in cases]


def test_gate_is_the_band_in_integers(spark):
    cases = [(c, n) for n in range(1, 120) for c in range(0, 140)]
    df = spark.createDataFrame(cases, "c long, n long")
    got = [r[0] for r in df.select(gate_open(F.col("c"), F.col("n"))).collect()]
    assert got == [py_gate(c, n) for c, n in cases]


def test_run_counts_keeps_null_count_of_newest_row(spark):
    log = spark.createDataFrame([(1, 4, 7), (2, None, 7), (3, 5, None), (4, 2, 8)],
                                "id long, count int, phone_number long")
    got = {r.phone_number: (r.n_runs, r.last_id, r.last_count) for r in run_counts(log).collect()}
    assert got == {7: (2, 2, None), 8: (1, 4, 2)}
