"""Ranking operators against plain-Python versions on random inputs with ties."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carenet.operators.ranking import flag_extremes, keep_max, pick_one, rank_within

ROWS = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 30), st.integers(0, 5)),
                min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _df(spark, rows):
    return spark.createDataFrame(rows, "g int, item int, n int")


@SETTINGS
@given(rows=ROWS)
def test_flag_extremes(spark, rows):
    got = {(r["g"], r["item"]): (r["is_most"], r["is_least"])
           for r in flag_extremes(_df(spark, rows), ["g"], "n").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ns = [r[2] for r in rows if r[0] == g]
        for r in rows:
            if r[0] == g and r[2] in (max(ns), min(ns)):
                want[(g, r[1])] = (r[2] == max(ns), r[2] == min(ns))
    assert got == want


@SETTINGS
@given(rows=ROWS, k=st.integers(1, 4), dense=st.booleans())
def test_rank_within(spark, rows, k, dense):
    got = {(r["g"], r["item"]): r["rank"]
           for r in rank_within(_df(spark, rows), ["g"], [F.col("n").desc()], k, dense).collect()}
    want = {}
    for r in rows:
        others = [o[2] for o in rows if o[0] == r[0] and o[2] > r[2]]
        rank = 1 + (len(set(others)) if dense else len(others))
        if rank <= k:
            want[(r[0], r[1])] = rank
    assert got == want


@SETTINGS
@given(rows=ROWS)
def test_pick_one_and_keep_max(spark, rows):
    df = _df(spark, rows)
    got = {r["g"]: (r["item"], r["n"])
           for r in pick_one(df, ["g"], [-F.col("n"), F.col("item")], ["item", "n"]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        best = min((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        want[g] = (best[1], best[2])
    assert got == want
    top = sorted((r["g"], r["item"]) for r in keep_max(df, ["g"], "n").collect())
    assert top == sorted((g, item) for g, item, n in rows
                         if n == max(o[2] for o in rows if o[0] == g))
