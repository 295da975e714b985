"""Column expressions for the derived enrolment features.

All arithmetic runs in double precision (integer products could overflow
under ANSI mode). A null or NaN input gives null, and a NaN or infinite
result is null, so no derived value is ever NaN or infinite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from learnlytics.functions.missing import col, finite_or_null, is_missing_text

DATE_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"


def _d(c: str | Column) -> Column:
    return finite_or_null(col(c).cast("double"))


def parse_day_month_year(c: str | Column) -> Column:
    """Date from ``d-M-yyyy`` text (one or two digit day and month), null when invalid."""
    c = col(c)
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, "d-M-yyyy"))


def date_status(c: str | Column) -> Column:
    """``missing`` (null or a null token), ``ok`` or ``invalid``."""
    c = col(c)
    return (
        F.when(is_missing_text(c), F.lit("missing"))
        .when(parse_day_month_year(c).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def month(d: str | Column) -> Column:
    return F.month(col(d)).cast("int")


def weekday_monday0(d: str | Column) -> Column:
    """Weekday with Monday 0 and Sunday 6."""
    return F.weekday(col(d)).cast("int")


def quarter(d: str | Column) -> Column:
    return F.quarter(col(d)).cast("int")


def days_between(anchor: Column, d: str | Column) -> Column:
    return F.datediff(anchor, col(d)).cast("int")


def ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """``num / den * scale``; null when the denominator is 0 (no guard)."""
    n, d = _d(num), _d(den)
    return finite_or_null(F.when(d != 0, n / d * F.lit(scale)))


def guarded_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` where a zero denominator counts as 1; a null one stays null."""
    n, d = _d(num), _d(den)
    return finite_or_null(n / F.when(d == 0, F.lit(1.0)).otherwise(d))


def product(*cols: str | Column, divide_by: float = 1.0) -> Column:
    out = _d(cols[0])
    for c in cols[1:]:
        out = out * _d(c)
    return finite_or_null(out / F.lit(divide_by))


def completion_rate(submitted: str | Column, missed: str | Column) -> Column:
    """Share of assignments submitted, in percent; null when none were due."""
    s = _d(submitted)
    return ratio(s, s + _d(missed), 100.0)


def label_from_text(c: str | Column, mapping: dict[str, int]) -> Column:
    """Integer label for exact text matches of ``mapping``; anything else is null."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, col(c)).cast("int")
