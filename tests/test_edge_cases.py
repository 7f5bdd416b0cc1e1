"""Boundary cases of the reports on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carenet.plans import diseases, pharmacies
from tests.builders import address, bundle, disease, keep, medicine, person, pharmacy, treatment


def _rows(df, *cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda row: tuple((v is None, "" if v is None else v) for v in row))


def test_prescription_size_tag_edges(spark):
    totals_wanted = {101: 19, 102: 20, 103: 49, 104: 50}
    contain = [{"prescriptionID": p, "medicineID": 1, "quantity": q} for p, q in totals_wanted.items()]
    contain.append({"prescriptionID": 101, "medicineID": 1, "quantity": 19})  # replayed line counts once
    t = bundle(spark, pharmacy=[pharmacy(1, " bellwether apothecary")],
               prescription=[{"prescriptionID": p, "pharmacyID": 1, "treatmentID": 1} for p in totals_wanted],
               contain=contain)
    got = _rows(pharmacies.prescription_size_tags_compact(spark, t), "prescriptionID", "quantity", "tag")
    assert got == [(101, 19, "low quantity"), (102, 20, "Medium Quantity"),
                   (103, 49, "Medium Quantity"), (104, 50, "High Quantity")]


def test_stock_mismatch_edges_use_current_record(spark):
    stock = [keep(1, 1, 999, 30, seq=1), keep(1, 2, 1000, 30, seq=2), keep(1, 3, 7499, 0, seq=3),
             keep(1, 4, 7500, 0, seq=4), keep(1, 5, 500, 29, seq=5),
             keep(1, 6, 500, 40, seq=6), keep(1, 6, 5000, 40, seq=7)]  # superseded record
    t = bundle(spark, pharmacy=[pharmacy(1, "Quillon Drugs")],
               medicine=[medicine(i) for i in range(1, 7)], keep=stock)
    got = _rows(pharmacies.stock_discount_mismatch(spark, t), "medicineID", "quantity_tag", "discount_tag")
    assert got == [(1, "low quantity", "High"), (4, "High Quantity", "None")]


def test_inventory_value_uses_percentage_discount(spark):
    t = bundle(spark, pharmacy=[pharmacy(1)], medicine=[medicine(1, "2.50"), medicine(2, None)],
               keep=[keep(1, 1, 3, 20, seq=1), keep(1, 2, 5, 0, seq=2)])
    row = pharmacies.inventory_value(spark, t).collect()[0]
    assert row["units"] == 8
    assert row["retail_value"] == Decimal("7.50")
    assert row["discounted_value"] == Decimal("6.00")


def test_price_extremes_bounds_excluded(spark):
    meds = [medicine(1, "5.00"), medicine(2, "4.99"), medicine(3, "1000.00"), medicine(4, "1000.01"),
            medicine(5, None)]
    t = bundle(spark, medicine=meds)
    got = _rows(pharmacies.medicine_price_extremes(spark, t), "medicineID", "category")
    assert got == [(2, "affordable"), (4, "pricey")]


def test_exclusive_price_outliers_compare_exactly(spark):
    # mean of all prices is 10; half is 5, twice is 20
    meds = [medicine(1, "5.00", "S"), medicine(2, "4.99", "S"), medicine(3, "20.00", "S"),
            medicine(4, "20.01", "N"), medicine(5, "0.00", "N")]
    t = bundle(spark, medicine=meds)
    got = _rows(pharmacies.exclusive_price_outliers(spark, t), "medicineID", "tag")
    assert got == [(2, "Affordable")]


def test_household_needs_two_people(spark):
    people = [person(1, address=1), person(2, address=1), person(3, address=2)]
    t = bundle(spark, person=people, address=[address(1), address(2)], disease=[disease(1)],
               treatment=[treatment(1, 1), treatment(2, 2), treatment(3, 3), treatment(4, 3)])
    got = _rows(diseases.household_clusters(spark, t), "diseaseID", "households")
    assert got == [(1, 1)]


def test_gender_report_tie_and_non_patients(spark):
    people = [person(1, "male"), person(2, "FEMALE ", patient=False)]
    t = bundle(spark, person=people, disease=[disease(1)],
               treatment=[treatment(1, 1), treatment(2, 2)])
    row = diseases.disease_gender_report(spark, t).collect()[0]
    assert (row["males"], row["females"], row["more_treated"]) == (1, 1, "same")


def test_ratios_null_on_zero_divisor(spark):
    t = bundle(spark, person=[person(1, "male")], disease=[disease(1)], treatment=[treatment(1, 1)])
    row = diseases.disease_gender_ratio(spark, t).collect()[0]
    assert row["male_to_female"] is None and row["male_share"] == 1.0
