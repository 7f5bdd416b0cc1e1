"""SQL lookup functions give the rows of the DataFrame reports of the same names."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carenet.plans import diseases, pharmacies
from carenet.plans.routines import lookup_answers, register_sql_routines
from carenet.sources.tables import Tables
from tests.builders import bundle, disease, medicine, pharmacy, treatment


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sql_lookups_equal_reports(spark, sf001):
    t = Tables.load(spark, sf001)
    register_sql_routines(spark, t)
    assert _rows(spark.sql("SELECT * FROM treated_in_city('Asthma', 'Marrowfield', 2021)")) == \
        _rows(diseases.treated_in_city(spark, t, "Asthma", "Marrowfield", 2021))
    assert spark.sql("SELECT treatments_in_city('asthma ', ' MARROWFIELD', 2021) AS n").collect()[0]["n"] == \
        diseases.treated_in_city(spark, t, "Asthma", "Marrowfield", 2021).collect()[0]["treatments"]
    assert _rows(spark.sql("SELECT * FROM top_disease_in_state('al', 2022)")) == \
        _rows(diseases.top_disease_in_state(spark, t, "AL", 2022))
    assert _rows(spark.sql("SELECT * FROM find_pharmacies('Calmora 20 mg tablets')")) == \
        _rows(pharmacies.find_pharmacies(spark, t))


def test_unknown_place_gives_zero(spark, sf001):
    register_sql_routines(spark, sf001)
    row = spark.sql("SELECT * FROM treated_in_city('Asthma', 'Nowhere', 2021)").collect()[0]
    assert (row["treatments"], row["patients"]) == (0, 0)


def test_row_by_row_lookups_share_one_aggregate(spark, sf001):
    """However many rows ask, each lookup reads its tables once and joins its answers."""
    df = lookup_answers(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    for column in ("balance", "quantity"):  # read by average_balance and average_cost alone
        assert sum(line.count(f"{column}#") > 0 for line in plan.splitlines() if "Relation" in line) == 1
    physical = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in physical and "Cartesian" not in physical


def test_row_by_row_lookups_on_small_rows(spark):
    # Made up: two insurers share a name, pharmacy 2 fills nothing, two names of one disease.
    t = bundle(spark, insurancecompany=[{"companyID": i, "companyName": n} for i, n in ((1, "Acme"), (2, "Acme"), (3, "None Ltd"))],
               insuranceplan=[{"uin": u, "planName": u, "companyID": c, "dump_line": n} for u, c, n in (("a", 1, 1), ("b", 3, 2), ("b", 2, 3))],
               claim=[{"claimID": i, "uin": u, "balance": b} for i, u, b in ((1, "a", Decimal(1)), (1, "a", Decimal(1)), (2, "b", Decimal("1.01")), (3, "b", None), (4, "b", Decimal(9)))],
               treatment=[treatment(1, 1, 1, claim=1), treatment(2, 1, 2, claim=2), treatment(3, 1, 1, claim=3), treatment(4, 1, 1, dt.date(2021, 1, 1), 4)],
               disease=[disease(1, "Flu"), disease(2, " FLU"), disease(3, "Rare")], pharmacy=[pharmacy(i) for i in (1, 2, 3)],
               medicine=[medicine(1, "10.00"), medicine(2, "5.01"), medicine(3, None)],
               prescription=[{"prescriptionID": i, "pharmacyID": p, "treatmentID": x} for i, p, x in ((1, 1, 1), (1, 1, 1), (2, 3, 2), (3, 3, 4), (4, 3, 3))],
               contain=[{"prescriptionID": p, "medicineID": m, "quantity": 1} for p, m in ((1, 1), (1, 2), (1, 3), (2, 2), (3, 1), (4, 3))])
    got = sorted(tuple(r) for r in lookup_answers(spark, t).collect())
    flu = lambda name: [("top_pharmacies", name, 1, 3, Decimal("3.000")), ("top_pharmacies", name, 2, 1, Decimal("1.000"))]
    assert got == [("average_balance", "Acme", 1, None, Decimal("1.005")), ("average_balance", "None Ltd", 1, None, None),
                   ("average_cost", "1", 1, 1, Decimal("7.505")), ("average_cost", "2", 1, 2, None), ("average_cost", "3", 1, 3, Decimal("5.010")),
                   *flu(" FLU"), *flu("Flu")]
    assert spark.sql("SELECT average_balance('Acme') AS b").first()["b"] == Decimal("1.005")
