"""The data-quality battery over staging and the warehouse.

A check turns a few measures (counts, a timestamp) into one result row. Measures are
grouped by the table they read, so each table is scanned once by a single aggregate
however many checks use it; the per-table aggregates are stacked into one long
(measure, value) table and pivoted back into a single row with a global aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.measures import hour_boundaries
from starhouse.functions.parsing import is_blank
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.feeds import Feeds

OUTLIER_AMOUNT = 100000
AGE_RANGE = (15, 80)
HOURS_RANGE = (0, 80)
FRESHNESS_DAYS = 7
DEFAULT_NOW = dt.datetime(2026, 2, 10, 0, 0, 0)

RESULT_COLUMNS = ["check_name", "check_category", "target_object", "severity",
                  "expected_value", "actual_value", "failed_row_count", "check_passed"]


@dataclass(frozen=True)
class Staging:
    """One load run's staged rows per feed (missing-value tokens already NULL)."""

    donor: DataFrame
    donation: DataFrame
    employee: DataFrame
    student: DataFrame


def staging_for(feeds: Feeds, batch_id: str | None = None) -> Staging:
    """Rows of the given run, or of each feed's newest run when no id is given."""
    def pick(df: DataFrame) -> DataFrame:
        # the run id is looked up first (one value), so the filter on it is a literal
        # that reaches the Parquet scan
        run = batch_id
        if run is None:
            run = df.agg(F.max_by("load_batch_id", "loaded_at_utc")).first()[0]
        return df.filter(F.col("load_batch_id") == F.lit(run))
    return Staging(pick(feeds.donor), pick(feeds.donation), pick(feeds.employee),
                   pick(feeds.student))


# Measure name -> (source, aggregate). Sources name a staging feed or warehouse table.
def _measures(now_col: Column) -> dict[str, tuple[str, Column]]:
    lo_age, hi_age = AGE_RANGE
    lo_h, hi_h = HOURS_RANGE
    amount, age, hours = F.col("amount"), F.col("age_at_enrollment"), F.col("hours_logged")
    return {
        "staged_students": ("stg.student", F.count(F.lit(1))),
        "student_loaded_at": ("stg.student", F.max("loaded_at_utc")),
        "staged_donors": ("stg.donor", F.count(F.lit(1))),
        "blank_emails": ("stg.donor", F.count_if(is_blank("email"))),
        "staged_employees": ("stg.employee", F.count(F.lit(1))),
        "staged_gifts": ("stg.donation", F.count(F.lit(1))),
        "staged_gift_ids": ("stg.donation", F.count_distinct("donation_id")),
        "known_students": ("dim_student", F.count_if(F.col("student_key") != -1)),
        "students_out_of_age": ("dim_student", F.count_if(
            F.col("student_key").isNotNull() & age.isNotNull()
            & ((age < lo_age) | (age > hi_age)))),
        "known_donors": ("dim_donor", F.count_if(F.col("donor_key") != -1)),
        "known_employees": ("dim_employee", F.count_if(F.col("employee_key") != -1)),
        "fact_gifts": ("fact_donation", F.count(F.lit(1))),
        "null_amounts": ("fact_donation", F.count_if(amount.isNull())),
        "unknown_donor_gifts": ("fact_donation", F.count_if(F.col("donor_key") == -1)),
        "outlier_gifts": ("fact_donation", F.count_if(amount > F.lit(OUTLIER_AMOUNT))),
        "unknown_employee_logs": ("fact_staff_hours", F.count_if(F.col("employee_key") == -1)),
        "hours_out_of_range": ("fact_staff_hours", F.count_if(
            hours.isNotNull() & ((hours < lo_h) | (hours > hi_h)))),
    }


def warehouse_measures() -> dict[str, dict[str, Column]]:
    """The measures taken from warehouse tables, by table. Each is a count."""
    found: dict[str, dict[str, Column]] = {}
    for name, (source, count) in _measures(_now_col(DEFAULT_NOW)).items():
        if not source.startswith("stg."):
            found.setdefault(source, {})[name] = count
    return found


@dataclass(frozen=True)
class Check:
    name: str
    category: str
    target: str
    severity: str
    measures: tuple[str, ...]
    expected: Callable[[], Column]
    actual: Callable[[], Column]
    failed: Callable[[], Column]
    passed: Callable[[], Column]


def _m(name: str) -> Column:
    return F.col(name)


def _count_check(name, category, target, severity, expected_text, measure, always_pass=False):
    return Check(
        name, category, target, severity, (measure,),
        expected=lambda: F.lit(expected_text),
        actual=lambda: _m(measure).cast("string"),
        failed=lambda: _m(measure),
        passed=(lambda: F.lit(True)) if always_pass else (lambda: _m(measure) == 0))


def _reconciliation(entity: str, staged: str, known: str, target: str) -> Check:
    return Check(
        f"row_count_reconciliation_{entity}", "Completeness", target, "Error", (staged, known),
        expected=lambda: _m(staged).cast("string"),
        actual=lambda: _m(known).cast("string"),
        failed=lambda: F.abs(_m(staged) - _m(known)),
        passed=lambda: _m(staged) == _m(known))


def battery(now_col: Column) -> list[Check]:
    """The 13 checks, in the order they run."""
    loaded = _m("student_loaded_at")
    return [
        _reconciliation("student", "staged_students", "known_students",
                        "stg.student_raw -> dw.dim_student"),
        _reconciliation("donor", "staged_donors", "known_donors",
                        "stg.donor_raw -> dw.dim_donor"),
        _reconciliation("employee", "staged_employees", "known_employees",
                        "stg.employee_raw -> dw.dim_employee"),
        _reconciliation("donation", "staged_gift_ids", "fact_gifts",
                        "stg.donation_raw -> dw.fact_donation"),
        _count_check("null_check_donation_amount", "Completeness", "dw.fact_donation.amount",
                     "Error", "0 nulls", "null_amounts"),
        _count_check("null_check_donor_email", "Completeness", "dw.dim_donor.email", "Warning",
                     "0 nulls (informational - nulls are legitimate here)", "blank_emails",
                     always_pass=True),
        Check("duplicate_donation_id_source", "Uniqueness", "stg.donation_raw", "Warning",
              ("staged_gifts", "staged_gift_ids"),
              expected=lambda: F.lit("0 duplicates"),
              actual=lambda: (_m("staged_gifts") - _m("staged_gift_ids")).cast("string"),
              failed=lambda: _m("staged_gifts") - _m("staged_gift_ids"),
              passed=lambda: _m("staged_gifts") == _m("staged_gift_ids")),
        _count_check("orphaned_donation_donor_fk", "Consistency", "dw.fact_donation.donor_key",
                     "Warning", "0 orphans (informational)", "unknown_donor_gifts",
                     always_pass=True),
        _count_check("orphaned_staff_hours_employee_fk", "Consistency",
                     "dw.fact_staff_hours.employee_key", "Warning",
                     "0 orphans (informational)", "unknown_employee_logs", always_pass=True),
        _count_check("donation_amount_outliers", "Validity", "dw.fact_donation.amount",
                     "Warning", "< $100,000", "outlier_gifts"),
        _count_check("student_age_range_check", "Validity", "dw.dim_student.age_at_enrollment",
                     "Warning", "between 15 and 80", "students_out_of_age"),
        _count_check("staff_hours_range_check", "Validity", "dw.fact_staff_hours.hours_logged",
                     "Warning", "between 0 and 80 (two-week-equivalent guard)",
                     "hours_out_of_range"),
        Check("staging_freshness_student", "Timeliness", "stg.student_raw", "Warning",
              ("student_loaded_at",),
              expected=lambda: F.lit("loaded within 7 days"),
              actual=lambda: F.concat(hour_boundaries(loaded, now_col).cast("string"),
                                      F.lit(" hours ago")),
              failed=lambda: F.lit(0).cast("bigint"),
              passed=lambda: F.coalesce(
                  F.datediff(F.to_date(now_col), F.to_date(loaded)) <= FRESHNESS_DAYS,
                  F.lit(False))),
    ]


CHECK_NAMES = [
    "row_count_reconciliation_student", "row_count_reconciliation_donor",
    "row_count_reconciliation_employee", "row_count_reconciliation_donation",
    "null_check_donation_amount", "null_check_donor_email", "duplicate_donation_id_source",
    "orphaned_donation_donor_fk", "orphaned_staff_hours_employee_fk", "donation_amount_outliers",
    "student_age_range_check", "staff_hours_range_check", "staging_freshness_student"]


def _now_col(now: dt.datetime) -> Column:
    return F.lit(now.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def run_checks(wh: Warehouse, staging: Staging, now: dt.datetime = DEFAULT_NOW,
               names: Sequence[str] | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Result rows (RESULT_COLUMNS) of the named checks (default: the whole battery).

    ``stored`` has counts of parts of the warehouse tables (``measure``, ``value``); with it,
    only staged rows are scanned.
    """
    now_col = _now_col(now)
    checks = [c for c in battery(now_col) if names is None or c.name in names]
    measures = _measures(now_col)
    needed = sorted({m for c in checks for m in c.measures})
    sources = {"stg.student": staging.student, "stg.donor": staging.donor,
               "stg.employee": staging.employee, "stg.donation": staging.donation,
               **{name: getattr(wh, name) for name in {measures[m][0] for m in needed}
                  if not name.startswith("stg.")}}
    if stored is not None:
        sources["stored"] = stored
        measures |= {m: ("stored", F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("value"))), F.lit(0)))
                     for m, (source, _) in measures.items() if not source.startswith("stg.")}
    by_source: dict[str, list[str]] = {}
    for m in needed:
        by_source.setdefault(measures[m][0], []).append(m)
    longs = []
    for source, names_ in by_source.items():
        agg = sources[source].agg(*[measures[m][1].alias(m) for m in names_])
        longs.append(agg.select(F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"),
                     (F.col(m) if m != "student_loaded_at" else F.lit(None)).cast("bigint")
                     .alias("value"),
                     (F.col(m) if m == "student_loaded_at" else F.lit(None))
                     .cast("timestamp_ntz").alias("ts"))
            for m in names_]))))
    stacked = reduce(DataFrame.unionByName, longs)
    row = stacked.agg(*[
        F.max(F.when(F.col("measure") == m,
                     F.col("ts") if m == "student_loaded_at" else F.col("value"))).alias(m)
        for m in needed])
    results = F.array(*[F.struct(
        F.lit(c.name).alias("check_name"), F.lit(c.category).alias("check_category"),
        F.lit(c.target).alias("target_object"), F.lit(c.severity).alias("severity"),
        c.expected().cast("string").alias("expected_value"),
        c.actual().cast("string").alias("actual_value"),
        c.failed().cast("bigint").alias("failed_row_count"),
        c.passed().cast("boolean").alias("check_passed")) for c in checks])
    return row.select(F.inline(results))


class QualityGateError(RuntimeError):
    """An Error check failed in a run that must not go on then."""


def run_quality_checks(wh: Warehouse, staging: Staging, batch_id: str,
                       now: dt.datetime = DEFAULT_NOW, stored: DataFrame | None = None) -> DataFrame:
    """The whole battery stamped with its batch id and check time."""
    return run_checks(wh, staging, now, stored=stored).select(
        F.lit(batch_id).alias("load_batch_id"), *RESULT_COLUMNS,
        _now_col(now).alias("checked_at_utc"))


def require_passed(rows: DataFrame) -> None:
    """Raise if a check of severity Error failed."""
    failed = [r["check_name"] for r in rows.filter(
        (F.col("severity") == "Error") & ~F.col("check_passed")).select("check_name").collect()]
    if failed:
        raise QualityGateError(f"Error checks failed: {', '.join(failed)}")


def duplicate_donation_id(staging: Staging, log_batch_id: str,
                          now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The staged duplicate-id count, logged under a batch id of its own."""
    agg = staging.donation.agg(F.count(F.lit(1)).alias("n"),
                               F.count_distinct("donation_id").alias("d"))
    dup = F.col("n") - F.col("d")
    return agg.select(
        F.lit("duplicate_donation_id").alias("check_name"),
        F.lit("Uniqueness").alias("check_category"),
        F.lit("stg.donation_raw").alias("target_object"), F.lit("Warning").alias("severity"),
        F.lit("0 duplicates").alias("expected_value"), dup.cast("string").alias("actual_value"),
        dup.cast("bigint").alias("failed_row_count"), (dup == 0).alias("check_passed"),
        F.lit(log_batch_id).alias("load_batch_id"), _now_col(now).alias("checked_at_utc"))
