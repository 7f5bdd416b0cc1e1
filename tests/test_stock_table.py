"""The stock table with its log, and address deliveries.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carenet.streaming import places, stock_table
from tests.builders import address, bundle, keep, medicine


def _tables(spark):
    return bundle(spark, medicine=[medicine(1, substance="Ranitidine HCl"), medicine(2, substance="water"), medicine(3, substance="x RANITIDIN")],
                  keep=[keep(1, 1, 700, 10, seq=1), keep(1, 1, 500, 10, seq=5), keep(1, 1, 600, 5, seq=3), keep(1, 1, 500, 10, seq=5),
                        keep(1, 2, 40, seq=2), keep(2, 3, 0, seq=4), keep(9, 3, 8, seq=6), keep(9, 77, 9, seq=7)])


def _stock(spark, path):
    return {(r.pharmacyID, r.medicineID): (r.quantity, r.discount) for r in stock_table.read_stock(spark, path).collect()}


def _log(spark, path):
    return sorted((r.id, r.pharmacyID, r.medicineID, r.quantity) for r in stock_table.read_changes(spark, path).collect())


def test_recall_empties_shelves_and_logs_each_line(spark, tmp_path):
    path = f"{tmp_path}/stock"
    got = stock_table.recall_substance(spark, _tables(spark), "ranitidin", path)
    assert got.columns == ["id", "pharmacyID", "medicineID", "quantity"]
    rows = {(r.pharmacyID, r.medicineID): r.quantity for r in got.collect()}
    assert rows == {(1, 1): -500, (2, 3): 0, (9, 3): -8}
    assert _stock(spark, path) == {(1, 1): (0, 10), (1, 2): (40, 0), (2, 3): (0, 0), (9, 3): (0, 0), (9, 77): (9, 0)}
    log = _log(spark, path)
    assert [r[0] for r in log] == [1, 2, 3, 4, 5] and log[:2] == [(1, 1, 1, -100), (2, 1, 1, -100)]
    # Per pair all logged quantities sum to the new quantity minus the initial one.
    assert sum(q for _, p, m, q in log if (p, m) == (1, 1)) == 0 - 700


def test_recall_that_stops_loses_and_repeats_nothing(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/stock"
    t = _tables(spark)
    stock_table.receive_records(spark, t.keep, path)
    before = _stock(spark, path), _log(spark, path)
    publish = stock_table.publish

    def stopped(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(stock_table, "publish", stopped)  # table and entries are written, not yet committed
    with pytest.raises(RuntimeError):
        stock_table.recall_medicines(spark, t.medicine.where("medicineID = 1"), path)
    assert (_stock(spark, path), _log(spark, path)) == before
    monkeypatch.setattr(stock_table, "publish", publish)
    stock_table.recall_medicines(spark, t.medicine.where("medicineID = 1"), path)
    assert _stock(spark, path)[1, 1] == (0, 10)
    assert _log(spark, path) == [*before[1], (3, 1, 1, -500)]


def test_stock_records_after_a_recall_are_measured_from_zero(spark, tmp_path):
    path = f"{tmp_path}/stock"
    t = _tables(spark)
    stock_table.recall_substance(spark, t, "ranitidin", path)
    later = bundle(spark, keep=[keep(1, 1, 30, seq=9), keep(1, 1, 20, seq=10), keep(1, 1, 900, seq=4), keep(5, 5, 5, seq=11)]).keep
    stock_table.receive_records(spark, t.keep.unionByName(later), path)
    assert _log(spark, path)[5:] == [(6, 1, 1, 30), (7, 1, 1, -10)]
    assert _stock(spark, path)[1, 1] == (20, 0) and _stock(spark, path)[5, 5] == (5, 0)


def test_delivered_addresses_are_inserted_and_logged_once(spark, tmp_path):
    table, log = f"{tmp_path}/address", f"{tmp_path}/places"
    stored = bundle(spark, address=[address(1, "Alpha", "AL"), address(2, "Beta", None)]).address
    stored.write.parquet(table)
    places.append_places(spark, stored, log)
    sent = bundle(spark, address=[address(5, " ALPHA", "tx"), address(4, "Gamma ", "TX"), address(6, None, "WA"), address(6, None, "WA"),
                                  address(1, "Elsewhere", "TX")]).address.drop("added_at")
    new = places.insert_addresses(spark, sent, table, log).orderBy("placeID").collect()
    assert [(r.placeID, r.placeName, r.placeType, r.place_key) for r in new] == [
        (4, "TX", "state", "tx"), (5, "Gamma", "city", "gamma"), (6, "WA", "state", "wa")]
    rows = {r.addressID: r for r in spark.read.parquet(table).collect()}
    assert sorted(rows) == [1, 2, 4, 5, 6] and rows[1].city == "Alpha"
    assert {rows[4].added_at, rows[5].added_at, rows[6].added_at} == {new[0].timeAdded} and new[0].timeAdded > dt.datetime(2025, 1, 1)
    assert places.insert_addresses(spark, sent, table, log).count() == 0
    assert spark.read.parquet(table).count() == 5 and spark.read.parquet(log).agg(F.max("placeID")).first()[0] == 6
