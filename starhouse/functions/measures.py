"""Report arithmetic: exact half-up rounding, bands, time boundaries and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(part: Column | str, total: Column | str, scale: int, precision: int,
          factor: int = 1) -> Column:
    """``factor * part / total`` in decimal arithmetic, rounded half-up to ``scale``.

    The division keeps 12 decimal places before the final rounding. NULL when the
    total is 0 or NULL, so an empty group never raises.
    """
    num = _col(part).cast("decimal(24,2)")
    if factor != 1:
        num = num * F.lit(factor).cast("decimal(3,0)")
    exact = F.try_divide(num, _col(total))
    return F.round(exact, scale).cast(f"decimal({precision},{scale})")


def band(value: Column | str, cuts: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """Ordered CASE: the first ``(threshold, label)`` with ``value >= threshold`` wins."""
    value = _col(value)
    expr = None
    for threshold, label in cuts:
        expr = (F.when(value >= threshold, F.lit(label)) if expr is None
                else expr.when(value >= threshold, F.lit(label)))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


def risk_tier(probability: Column | str) -> Column:
    """High at 0.60 or more, Medium at 0.30 or more, else Low (on the unrounded value)."""
    return band(probability, [(0.60, "High"), (0.30, "Medium")], "Low")


def hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Hour boundaries crossed from start to end (both truncated to the hour)."""
    s = F.date_trunc("hour", _col(start))
    e = F.date_trunc("hour", _col(end))
    return F.timestamp_diff("HOUR", s, e)


def second_boundaries(start: Column | str, end: Column | str) -> Column:
    """Second boundaries crossed from start to end (both truncated to the second)."""
    s = F.date_trunc("second", _col(start))
    e = F.date_trunc("second", _col(end))
    return F.timestamp_diff("SECOND", s, e)


def indicator(c: Column | str, value) -> Column:
    """1 when equal to value, else 0 (NULL gives 0)."""
    return F.when(_col(c) == F.lit(value), 1).otherwise(0)


def pass_fail(passed: Column | str) -> Column:
    return F.when(_col(passed), F.lit("PASS")).otherwise(F.lit("FAIL"))
