"""Each report equals its reference SQL run by DuckDB over the same tables.

A report ``name`` in a plans module is checked against the module constant
``NAME_SQL`` when there is one, on the sf0.01 tables and on the small table
copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duckdb_views

MODULES = ["patients", "diseases", "pharmacies", "insurance", "totals", "quality", "trends", "routines", "care", "supply", "research"]


def _cases():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(f"carenet.plans.{mod_name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                out.append((mod_name, attr[:-4].lower()))
    return out


CASES = _cases()


def test_reference_sql_exists():
    assert len(CASES) >= 40


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("mod_name,name", CASES)
def test_report_matches_reference_sql(spark, request, folder_name, mod_name, name):
    folder = request.getfixturevalue(folder_name)
    mod = importlib.import_module(f"carenet.plans.{mod_name}")
    df = getattr(mod, name)(spark, folder)
    rows = df.collect()
    con = duckdb_views(folder)
    cur = con.execute(getattr(mod, f"{name.upper()}_SQL"))
    duck_cols = [d[0] for d in cur.description]
    duck_rows = cur.fetchall()
    assert_same_rows(rows, df.columns, duck_rows, duck_cols, label=f"{name}@{folder_name}")
