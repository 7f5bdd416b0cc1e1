"""Change logs: batch results against a plain-Python replay, and the streaming
jobs against the batch jobs across restarts, late records and replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from carenet.streaming import places
from tests.builders import address, bundle, keep


def _brute_places(rows):
    logged, out = set(), []
    for r in sorted(rows, key=lambda r: (r["added_at"], r["addressID"])):
        for kind, name in (("state", r["state"]), ("city", r["city"])):
            if name is None or not name.strip():
                continue
            key = (kind, name.strip().lower())
            if key not in logged:
                logged.add(key)
                out.append((len(out) + 1, name.strip(), kind, key[1], r["added_at"]))
    return out


def test_places_log_matches_replay(spark):
    rows = [address(3, " Springfield", "al"), address(1, "springfield ", "AL"), address(2, None, " "),
            address(5, "Shelby", "MT"), address(4, "Shelby", "AL")]
    rows[0]["added_at"] = dt.datetime(2019, 1, 1)  # a late insert: earlier time, larger id
    t = bundle(spark, address=rows)
    log = places.places_added(spark, t, os.path.join(tempfile.mkdtemp(prefix="run-"), "log"))
    got = sorted(tuple(r) for r in log.collect())
    assert got == _brute_places(rows)


def test_places_log_appends_with_continuing_ids(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "log")
    first = bundle(spark, address=[address(1, "Alpha", "AL")])
    places.places_added(spark, first, path)
    second = bundle(spark, address=[address(1, "Alpha", "AL"), address(2, "Beta", "al")])
    log = places.places_added(spark, second, path)
    got = sorted((r["placeID"], r["place_key"]) for r in log.collect())
    assert got == [(1, "al"), (2, "alpha"), (3, "beta")]


def _brute_changes(records):
    by_pair, seen = {}, set()
    for r in records:
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        by_pair.setdefault((r["pharmacyID"], r["medicineID"]), []).append(r)
    out = []
    for pair, recs in by_pair.items():
        recs.sort(key=lambda r: r["seq"])
        for prev, cur in zip(recs, recs[1:]):
            out.append((pair[0], pair[1], cur["seq"], cur["quantity"] - prev["quantity"]))
    return sorted(out, key=lambda x: x[2])


def _records():
    # made-up feed: pair (1, 1) has a late record (seq 3 after seq 5) and a replay
    return [keep(1, 1, 700, 0, seq=1), keep(1, 1, 1000, 0, seq=5), keep(1, 1, 100, 10, seq=3),
            keep(1, 1, 100, 20, seq=7), keep(2, 9, 50, 0, seq=2), keep(2, 9, 50, 5, seq=4),
            keep(1, 1, 1000, 0, seq=5), keep(3, 3, 10, 0, seq=6)]


def _write_batches(spark, rows, schema_table, folder, batches, prefix="b"):
    from carenet.sources.schemas import SCHEMAS
    for i, chunk in enumerate(batches):
        data = [tuple(rows[j].get(f.name) for f in SCHEMAS[schema_table].fields) for j in chunk]
        spark.createDataFrame(data, SCHEMAS[schema_table]).coalesce(1).write.parquet(
            os.path.join(folder, f"{prefix}{i:02d}"))


def test_places_stream_takes_earliest_time_of_late_address(spark):
    rows = [address(1, "Alpha", "AL"), address(2, "Beta", "AL"), address(3, "alpha", "al")]
    rows[2]["added_at"] = dt.datetime(2019, 6, 1)  # arrives last, carries the earliest time
    root = tempfile.mkdtemp(prefix="run-")
    inbox = os.path.join(root, "inbox")
    _write_batches(spark, rows, "address", inbox, [[0], [1], [2], [0]])
    log = places.places_added_stream(spark, os.path.join(inbox, "*"), os.path.join(root, "log"),
                                     os.path.join(root, "ckpt"))
    got = {(r["placeType"], r["place_key"]): r for r in log.collect()}
    assert set(got) == {("state", "al"), ("city", "alpha"), ("city", "beta")}
    assert got[("city", "alpha")]["timeAdded"] == dt.datetime(2019, 6, 1)
    assert sorted(r["placeID"] for r in got.values()) == [1, 2, 3]


def _keep(spark, rows):
    """Made-up stock records of one pharmacy and medicine: (seq, quantity)."""
    return bundle(spark, keep=[keep(1, 1, q, seq=s) for s, q in rows]).keep
