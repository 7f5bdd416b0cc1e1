"""Plans of shared joins: what is read, and what is filtered before it is shuffled."""

from __future__ import annotations

from carenet.plans import pharmacies


def test_stock_reports_read_only_their_columns(spark, sf001):
    plan = pharmacies.exclusive_stock(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "keep.parquet" in line)
    assert "updated_at" not in scan and "seq" in scan
    assert "SortAggregate" not in plan


def test_one_disease_is_picked_before_prescriptions_are_joined(spark, sf001):
    df = pharmacies.top_pharmacies_for_disease(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda text: min(len(line) - len(line.lstrip(" :+-")) for line in plan if text in line)
    assert depth("Join Inner, (diseaseID") > depth("Join Inner, (treatmentID")
    assert any("Filter" in line and "diseaseName" in line for line in plan)
