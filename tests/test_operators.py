"""Operators against brute-force versions, and plan properties of the reports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from carenet.operators.sequence import assign_ids
from carenet.plans import diseases, ingest


def test_assign_ids_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"), F.lit("x").alias("v"))
    out = assign_ids(df.repartition(7), [F.col("k")], start=11, partitions=5).collect()
    pairs = sorted((r["k"], r["id"]) for r in out)
    assert [i for _, i in pairs] == list(range(11, 5011))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(ingest.REPORTS))
def test_reports_have_no_cartesian_product_or_python(spark, sf001, name):
    plan = _plan(ingest.REPORTS[name](spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_do_not_depend_on_partitioning(spark, sf001):
    a = sorted(tuple(r) for r in diseases.top_cities_per_disease(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in diseases.top_cities_per_disease(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_folder_layout(sf001):
    for name in ("treatment", "keep", "contain"):
        assert os.path.exists(os.path.join(sf001, f"{name}.parquet"))
