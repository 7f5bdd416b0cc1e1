"""Validation jobs against plain pandas versions over the small odd-rows tables."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from carenet.plans import ingest
from carenet.sources.schemas import  TABLE_NAMES
from carenet.sources.tables import Tables
from tests import builders as b


def _frames(folder):
    return {n: pd.read_parquet(os.path.join(folder, f"{n}.parquet")) for n in TABLE_NAMES}


def _hashable(df):
    out = df.copy()
    for c in out.columns:
        out[c] = out[c].map(lambda v: repr(v) if isinstance(v, (dict, list)) else v)
    return out


def test_ingest_counts_add_up(spark, odd, tmp_path):
    rows = {r["table_name"]: r for r in ingest.ingest_clean_snapshot(spark, odd, str(tmp_path / "first")).collect()}
    frames = _frames(odd)
    for name, df in frames.items():
        df = _hashable(df).drop_duplicates()
        if name == "insuranceplan":
            df = df.sort_values("dump_line").drop_duplicates("uin", keep="last")
        r = rows[name]
        assert r["rows_read"] == len(frames[name])
        assert r["rows_written"] + r["rows_quarantined"] == len(df), name
    again = {r["table_name"]: tuple(r)
             for r in ingest.ingest_clean_snapshot(spark, odd, str(tmp_path / "again")).collect()}
    assert again == {k: tuple(v) for k, v in rows.items()}


def small_tables(spark):
    """Two good treatments, one of them twice, and one each with an unknown claim, patient and disease."""
    rows = [b.treatment(1, 1, claim=7), b.treatment(2, 1), b.treatment(2, 1), b.treatment(3, 1, claim=8),
            b.treatment(4, 9), b.treatment(5, 2, disease=6, claim=8)]
    return b.bundle(spark, person=[b.person(1), b.person(2, patient=False)], address=[b.address(1)], disease=[b.disease(1)],
                    treatment=rows, claim=[{"claimID": 7, "uin": None, "balance": None}])


def _with_threshold(spark, size, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    try:
        return job()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rows_are_not_shuffled_for_their_references(spark, sf001):
    """Treatments are many and so are patients and claims, but few references have no parent row."""
    t = Tables.load(spark, sf001)
    plan = _with_threshold(spark, "16k", lambda: ingest._flag(t, "treatment", t.treatment)._jdf.queryExecution().executedPlan().toString())
    assert "SortMergeJoin" not in plan


def test_many_unknown_references_are_flagged_alike(spark):
    t = small_tables(spark)
    few, many = (_with_threshold(spark, size, lambda: sorted(map(repr, ingest._flag(t, "treatment", t.treatment).collect()))) for size in ("10m", "-1"))
    assert few == many and sum("foreign_key" in row for row in few) == 3 and len(few) == 6


def test_stopped_ingest_can_be_started_again(spark, tmp_path, monkeypatch):
    tables, path, flag = small_tables(spark), str(tmp_path / "out"), ingest._flag

    def stops(t, name, df):
        if name == "treatment":
            raise RuntimeError("stopped")
        return flag(t, name, df)

    def kept():
        clean = ingest.clean_tables(spark, path)
        return {name: sorted(map(repr, clean.raw[name].collect())) for name in TABLE_NAMES}

    monkeypatch.setattr(ingest, "_flag", stops)
    with pytest.raises(RuntimeError):
        ingest.ingest_clean_snapshot(spark, tables, path)
    assert ingest.clean_tables(spark, path) is None
    monkeypatch.setattr(ingest, "_flag", flag)
    ingest.ingest_clean_snapshot(spark, tables, path)
    first = kept()
    ingest.ingest_clean_snapshot(spark, tables, path)
    assert kept() == first and len(first["treatment"]) == 2


def test_prepared_tables_hold_the_cleaned_views(spark, sf001, tmp_path):
    plain = Tables.load(spark, sf001)
    ready = plain.prepared(str(tmp_path))
    for view in ("treatments", "claims", "prescriptions", "lines", "current_stock"):
        once, again = getattr(plain, view)(), getattr(ready, view)()
        assert once.columns == again.columns
        assert sorted(map(repr, once.collect())) == sorted(map(repr, again.collect()))
