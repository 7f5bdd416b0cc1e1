"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item"):
        return value.item()
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 if not isinstance(v, float) else (False, "num", round(v, 6)) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, columns, duck_rows, duck_columns, label=""):
    assert list(columns) == list(duck_columns), f"{label}: columns {columns} != {duck_columns}"
    left = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    right = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    assert len(left) == len(right), f"{label}: {len(left)} rows != {len(right)} rows"
    for i, (a, b) in enumerate(zip(left, right)):
        ok = all(_same(x, y) for x, y in zip(a, b))
        assert ok, f"{label}: row {i} differs:\n spark {a}\n duck  {b}"
