"""Scalar expressions for ages, stays, demographics, units and labels.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Timestamps are ``timestamp_ntz``: their differences do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hours(n: int | float) -> Column:
    """A day-time interval of ``n`` hours, for timestamp arithmetic."""
    return F.expr(f"INTERVAL '{n}' HOUR") if float(n).is_integer() else F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(float(n) * 3600.0))


def days(n: int) -> Column:
    return F.expr(f"INTERVAL '{int(n)}' DAY")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """end - start in microseconds, exact."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """end - start in hours as a double, exact to the microsecond."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def stay_hours(admit: str | Column = "admittime", discharge: str | Column = "dischtime") -> Column:
    """Length of stay in whole hours, truncated toward zero."""
    return F.timestamp_diff("HOUR", col(admit), col(discharge)).cast("bigint")


def age_years(at: str | Column, dob: str | Column) -> Column:
    """Completed calendar years from ``dob`` to ``at``; 0 when ``at`` precedes ``dob``.

    A 29 February birthday is reached on 1 March in common years.  There is
    no upper cap: shifted birth dates of the very old give ages near 300.
    """
    at, dob = col(at), col(dob)
    before_birthday = (F.month(at) < F.month(dob)) | (
        (F.month(at) == F.month(dob)) & (F.dayofmonth(at) < F.dayofmonth(dob))
    )
    years = F.year(at) - F.year(dob) - before_birthday.cast("int")
    return F.when(at < dob, F.lit(0)).otherwise(years).cast("int")


def gender_flag(gender: str | Column = "gender") -> Column:
    """1 for exactly 'M'; anything else, NULL included, is 0."""
    return F.when(col(gender) == "M", 1).otherwise(0).cast("int")


def ethnicity_group(ethnicity: str | Column = "ethnicity") -> Column:
    """Map free-text ethnicity to white, black, hispanic, asian or other.

    The lower-cased text is matched by prefix first (white, black, hisp or
    latin, asia).  Text that mentions none of white, black, hispanic or asian
    anywhere is 'other', as is NULL.  Text that mentions one of them later
    in the string ('south asian', ' white' with a leading space) is kept as
    it is and so matches none of the five groups.
    """
    e = F.lower(col(ethnicity))
    mentions = e.contains("white") | e.contains("black") | e.contains("hispanic") | e.contains("asian")
    return (
        F.when(e.isNull(), "other")
        .when(e.startswith("white"), "white")
        .when(e.startswith("black"), "black")
        .when(e.startswith("hisp") | e.startswith("latin"), "hispanic")
        .when(e.startswith("asia"), "asian")
        .when(~mentions, "other")
        .otherwise(e)
    )


def one_hot(group: str | Column, values: list[str], prefix: str) -> list[Column]:
    """One 0/1 column per declared value, so absent values still get a column."""
    g = col(group)
    return [F.when(g == v, 1).otherwise(0).cast("int").alias(f"{prefix}{v}") for v in values]


def fahrenheit_to_celsius(v: str | Column) -> Column:
    return (col(v) - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def flag(cond: Column) -> Column:
    """1 when ``cond`` is true; false and NULL give 0."""
    return F.when(cond, 1).otherwise(0).cast("int")
