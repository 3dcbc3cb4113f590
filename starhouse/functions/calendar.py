"""Calendar parts of a date: keys, names, weeks and the July fiscal year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_START_MONTH = 7


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """Integer yyyyMMdd."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week(d: Column | str) -> Column:
    """Sunday = 1 ... Saturday = 7."""
    return F.dayofweek(_col(d))


def week_of_year(d: Column | str) -> Column:
    """Week number where week 1 holds 1 January and weeks start on Sunday."""
    d = _col(d)
    return (F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1).cast("int")


def day_name(d: Column | str) -> Column:
    return F.date_format(_col(d), "EEEE")


def month_name(d: Column | str) -> Column:
    return F.date_format(_col(d), "MMMM")


def fiscal_year(d: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    """Months from ``start_month`` onward belong to the next fiscal year."""
    d = _col(d)
    if start_month == 1:
        return F.year(d)
    return F.year(d) + (F.month(d) >= start_month).cast("int")


def fiscal_quarter(d: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    """Quarter 1 starts at ``start_month``."""
    return (F.floor(F.pmod(F.month(_col(d)) - start_month, 12) / 3) + 1).cast("int")


def fiscal_year_of_key(key: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    """Fiscal year straight from a yyyyMMdd key (no calendar join needed)."""
    key = _col(key)
    year = F.floor(key / 10000)
    month = F.floor(key / 100) % 100
    return (year + (month >= start_month).cast("int")).cast("smallint")
