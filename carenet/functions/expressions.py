"""Column expressions shared by the reports.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def norm_state(col: str | Column = "state") -> Column:
    """State code as reported: trimmed and upper-cased."""
    return F.upper(F.trim(_c(col)))


def norm_city(col: str | Column = "city") -> Column:
    """City name as reported: trimmed and lower-cased, so one name is one city."""
    return F.lower(F.trim(_c(col)))


def norm_text(col: str | Column) -> Column:
    """Trimmed, lower-cased text for case- and space-insensitive equality."""
    return F.lower(F.trim(_c(col)))


def norm_gender(col: str | Column = "gender") -> Column:
    return F.lower(F.trim(_c(col)))


def ratio(num: str | Column, den: str | Column) -> Column:
    """Fractional division as a double, null for a zero divisor."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def contains_ci(col: str | Column, text: str) -> Column:
    """Case-insensitive substring test (LIKE %text% ignoring case)."""
    return F.instr(F.lower(_c(col)), F.lit(text.lower())) > 0


def completed_years(born: str | Column, at: str | Column) -> Column:
    """Whole years from ``born`` to ``at``.

    A birthday on ``at`` counts; someone born on 29 February has the
    birthday on 1 March in other years.  When ``born`` is after ``at``, minus
    the whole years between the two.  Dates are compared as numbers of the
    form YYYYMMDD: a whole year is 10,000, and ``div`` rounds towards zero.
    """
    def number(day: Column) -> Column:
        return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)

    return F.call_function("div", number(_c(at)) - number(_c(born)), F.lit(10_000)).cast("int")


def date_lit(value: "str | dt.date | None") -> Column:
    """A date column from a date or its ISO text; None is today in the session's time zone."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def utc_date(moment: str | Column) -> Column:
    """The calendar day in UTC, whatever the session's time zone."""
    return F.to_utc_timestamp(_c(moment), F.current_timezone()).cast("date")


def cohort(dob: str | Column, gender: str | Column, unknown: str | None = None) -> Column:
    """Age-and-gender cohort by date of birth.

    Born on or after 2005-01-01 'Young', from 1985-01-01 'Adult', from
    1970-01-01 'MidAge', earlier 'Elder'; then 'Male' or 'Female'.  When the
    date of birth is null or the gender is neither, ``unknown``.
    """
    d = _c(dob)
    g = norm_gender(gender)
    age_part = (F.when(d >= date_lit("2005-01-01"), "Young")
                 .when(d >= date_lit("1985-01-01"), "Adult")
                 .when(d >= date_lit("1970-01-01"), "MidAge")
                 .otherwise("Elder"))
    gender_part = F.when(g == "male", "Male").when(g == "female", "Female")
    label = F.concat(age_part, F.lit(" "), gender_part)
    known = d.isNotNull() & gender_part.isNotNull()
    return F.when(known, label).otherwise(F.lit(unknown))


def mean_half_up(total: str | Column, count: str | Column, scale: int, digits: int,
                 precision: int) -> Column:
    """Exact mean ``total / count`` rounded half-up to ``digits`` decimals.

    ``total`` is an exact decimal sum with ``scale`` decimals.  The rounding
    is done on unscaled integers with integral division, so no intermediate
    quotient is rounded first.  Null when ``count`` is zero or null.
    """
    dec0 = "decimal(38,0)"
    num = (_c(total) * F.lit(10 ** scale)).cast(dec0)
    den = _c(count).cast(dec0)
    if digits >= scale:
        num = (num * F.lit(10 ** (digits - scale))).cast(dec0)
    else:
        den = (den * F.lit(10 ** (scale - digits))).cast(dec0)
    half_up = F.call_function("div", (F.abs(num) * 2 + den).cast(dec0), (den * 2).cast(dec0))
    signed = F.when(num < 0, -half_up).otherwise(half_up)
    rounded = F.when(den > 0, signed).cast(dec0)
    return (rounded / F.lit(10 ** digits)).cast(f"decimal({precision},{digits})")
