"""Surveillance, supply and research reports on small tables worked out by hand.

All people, dates, stocks and the secret are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random
import re
import statistics
from decimal import Decimal

import pytest
from carenet.plans import research
from tests.builders import address, bundle, disease, keep, medicine, person, pharmacy, treatment
from tests.compare import assert_same_rows
from tests.conftest import duckdb_views

D = dt.date
MONDAY = D(2023, 1, 2)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _weeks(counts, disease_id=1, start=MONDAY, first=1):
    """Treatments of patient 1 on the Sundays of consecutive weeks."""
    days = [start + dt.timedelta(7 * w + 6) for w, n in enumerate(counts) for _ in range(n)]
    return [treatment(first + i, 1, disease_id, day) for i, day in enumerate(days)]


def _scripts(*rows):
    """(id, pharmacy, treatment, {medicine: quantity}) as prescriptions and their lines."""
    return {"prescription": [{"prescriptionID": i, "pharmacyID": p, "treatmentID": t} for i, p, t, _ in rows],
            "contain": [{"prescriptionID": i, "medicineID": m, "quantity": q} for i, _, _, lines in rows for m, q in lines.items()]}


STOCK = [(1, 0), (2, 0), (3, 5), (4, 0), (5, 0), (6, 0), (7, 2), (9, 0)]


def _patient_tables(spark):
    return bundle(spark, person=[person(1, " Male", 1, D(2000, 2, 29)), person(2, "x", 2, D(2025, 6, 1)), person(3, None, 9, None), person(4, patient=False)],
                  address=[address(1, state="al "), address(2, state=None)], disease=[disease(1)],
                  insuranceplan=[{"uin": "u", "planName": "P", "companyID": c, "dump_line": n} for n, c in ((1, 8), (2, 7))],
                  insurancecompany=[{"companyID": 7, "companyName": "Acme"}],
                  claim=[{"claimID": 1, "uin": "u", "balance": Decimal("10.50")}] * 2 + [{"claimID": 2, "uin": "?", "balance": None}],
                  treatment=[treatment(1, 1, 1, D(2023, 2, 28), 1), treatment(2, 1, 1, D(2023, 3, 1), 1), treatment(2, 1, 1, D(2023, 3, 1), 1),
                             treatment(3, 1, 5, D(2022, 1, 1), 2), treatment(4, 2, None, D(2023, 1, 1), 77), treatment(5, 4, 1, D(2023, 1, 1), None)],
                  **_scripts((1, 1, 1, {1: 2, 99: 3}), (2, 1, 1, {}), (3, None, 3, {1: 4}), (4, 1, 5, {1: 9})))


def test_summary_totals_are_not_multiplied(spark):
    got = _rows(research.patient_summary(spark, _patient_tables(spark), "2023-02-28"))
    assert got == [(1, 22, 3, 1, D(2023, 3, 1), 2, Decimal("10.50"), 3, 9), (2, -2, 1, 0, D(2023, 1, 1), 0, Decimal("0.00"), 0, 0),
                   (3, None, 0, 0, None, 0, Decimal("0.00"), 0, 0)]


def test_summary_takes_todays_date_in_utc(spark):
    today = dt.datetime.now(dt.timezone.utc).date()
    t = bundle(spark, person=[person(1, dob=today.replace(year=today.year - 30, day=min(today.day, 28))), person(2, dob=today + dt.timedelta(1))])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("Pacific/Kiritimati", "Pacific/Pago_Pago"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert [r[:2] for r in _rows(research.patient_summary(spark, t))] == [(1, 30), (2, 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_treatment_facts_keep_every_treatment(spark, tmp_path):
    got = {r.treatmentID: tuple(r)[1:] for r in research.treatment_facts(spark, _patient_tables(spark), f"{tmp_path}/facts").collect()}
    assert got[1] == (D(2023, 2, 28), 1, "male", 22, "AL", "Disease 1", 1, "u", Decimal("10.50"), 7, "Acme", 2, 5)
    assert got[2][3] == 23 and got[2][-2:] == (0, 0)
    assert got[3] == (D(2022, 1, 1), 1, "male", 21, "AL", None, 2, "?", None, None, None, 1, 4)
    assert got[4] == (D(2023, 1, 1), 2, None, -2, None, None, 77, None, None, None, None, 0, 0)
    assert got[5] == (D(2023, 1, 1), 4, None, None, None, "Disease 1", None, None, None, None, None, 1, 9) and len(got) == 5


def test_deidentified_columns_equal_the_reference(spark, sf001):
    df = research.deidentified_treatments(spark, sf001).drop("patient")
    cur = duckdb_views(sf001).execute(research.DEIDENTIFIED_COLUMNS_SQL)
    assert_same_rows(df.collect(), df.columns, cur.fetchall(), [d[0] for d in cur.description])


def test_codes_need_the_secret_and_small_groups_are_left_out(spark):
    secret = "made-up secret for this test"
    people = [person(i, "male", 1, D(1980 + i % 2, 5, 5)) for i in range(10)] + [person(20, "male", 1, D(1990, 1, 1)), person(21, "male", 1, D(1985, 1, 1))]
    t = bundle(spark, person=people, address=[address(1)], disease=[disease(1)], treatment=[treatment(i, i % 10) for i in range(15)] + [treatment(20, 20)])
    spark.conf.set(research.SECRET, secret)
    try:
        df = research.deidentified_treatments(spark, t)
        rows = df.collect()
        plan = df._jdf.queryExecution().toString()
    finally:
        spark.conf.unset(research.SECRET)
    code = {i: hmac.new(secret.encode(), str(i).encode(), hashlib.sha256).hexdigest() for i in range(10)}
    assert sorted(r.patient for r in rows) == sorted(code[i % 10] for i in range(15))
    assert {tuple(r)[1:] for r in rows} == {("AL", "male", 1980, 2022, "Disease 1", False)}
    inner = bytes(b ^ 0x36 for b in secret.encode())
    assert not any(text in plan for text in (secret, inner.hex().upper(), inner.decode("latin-1"), str(list(inner))[1:40]))
    assert {r.patient for r in research.deidentified_treatments(spark, t).collect()}.isdisjoint(code.values())


def test_audit_lists_claims_above_twenty_medians(spark):
    balances = [1, 2, 3, 50, "50.01", None]  # the middle ones are 2 and 3 without the last two
    t = bundle(spark, disease=[disease(1), disease(2)], claim=[{"claimID": i, "uin": "u", "balance": None if b is None else Decimal(b)} for i, b in enumerate(balances)],
               treatment=[treatment(i, 1, 1, claim=i) for i in (0, 1, 2, 3, 5)] + [treatment(10 + i, 1, 2, claim=i) for i in (0, 1, 2, 4)] + [treatment(30, 1, 9, claim=4)])
    assert _rows(research.claims_to_audit(spark, t)) == [(14, 4, "u", 2, "Disease 2", Decimal("50.01"), Decimal("2.500"))]
