import datetime as dt

from starhouse.plans import quality as qc
from starhouse.plans.warehouse import load_warehouse
from tests.builders import make_feeds


def _checks(spark, students=(), hours=(), employees=(), now=qc.DEFAULT_NOW):
    feeds = make_feeds(spark, students=students, hours=hours, employees=employees)
    wh = load_warehouse(spark, feeds)
    staging = qc.staging_for(feeds)
    return {r.check_name: r for r in qc.run_checks(wh, staging, now).collect()}


def test_age_and_hours_boundaries(spark):
    students = [{"run": "run1", "student_id": f"STU{i}", "age_at_enrollment": a}
                for i, a in enumerate(["14", "15", "80", "81", "19.5", "abc"])]
    employees = [{"run": "run1", "employee_id": "EMP1", "department": "IT"}]
    hours = [{"run": "run1", "employee_id": "EMP1", "week_ending_date": d, "hours_logged": h}
             for d, h in [("2025-01-03", "-0.1"), ("2025-01-10", "0"), ("2025-01-17", "80"),
                          ("2025-01-24", "80.1"), ("2025-01-31", "n/a")]]
    checks = _checks(spark, students, hours, employees)
    assert checks["student_age_range_check"].failed_row_count == 2
    assert checks["staff_hours_range_check"].failed_row_count == 2
    assert not checks["staff_hours_range_check"].check_passed
    rec = checks["row_count_reconciliation_student"]
    assert (rec.expected_value, rec.actual_value, rec.check_passed) == ("6", "6", True)


def test_freshness_counts_calendar_days(spark):
    students = [{"run": "run1", "student_id": "STU1"}]   # loaded 2026-01-05 06:00
    fresh = _checks(spark, students, now=dt.datetime(2026, 1, 12, 23, 0))
    stale = _checks(spark, students, now=dt.datetime(2026, 1, 13, 0, 30))
    assert fresh["staging_freshness_student"].check_passed
    assert fresh["staging_freshness_student"].actual_value == "185 hours ago"
    assert not stale["staging_freshness_student"].check_passed
    assert stale["staging_freshness_student"].failed_row_count == 0


def test_empty_staging_fails_freshness_with_null_actual(spark):
    checks = _checks(spark, students=[])
    fresh = checks["staging_freshness_student"]
    assert fresh.actual_value is None and fresh.check_passed is False
    assert len(checks) == 13
