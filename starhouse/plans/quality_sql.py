"""Reference SQL (DuckDB dialect) for single data-quality checks on the newest run.

Staging is each feed's newest load run; the warehouse is the state after every run.
"""

from __future__ import annotations

from starhouse.plans.warehouse_sql import WAREHOUSE_CTES

_STAGING = """,
newest_student AS (SELECT * FROM stg_student WHERE load_batch_id =
  (SELECT arg_max(load_batch_id, loaded_at_utc) FROM student_feed)),
newest_donor AS (SELECT * FROM stg_donor WHERE load_batch_id =
  (SELECT arg_max(load_batch_id, loaded_at_utc) FROM donor_feed)),
newest_employee AS (SELECT * FROM stg_employee WHERE load_batch_id =
  (SELECT arg_max(load_batch_id, loaded_at_utc) FROM employee_feed)),
newest_donation AS (SELECT * FROM stg_donation WHERE load_batch_id =
  (SELECT arg_max(load_batch_id, loaded_at_utc) FROM donation_feed))
"""

_ROW = """
SELECT '{name}' AS check_name, '{category}' AS check_category, '{target}' AS target_object,
       '{severity}' AS severity, CAST({expected} AS VARCHAR) AS expected_value,
       CAST({actual} AS VARCHAR) AS actual_value, CAST({failed} AS BIGINT) AS failed_row_count,
       CAST({passed} AS BOOLEAN) AS check_passed
FROM {source}"""


def _check(**kw) -> str:
    return WAREHOUSE_CTES + _STAGING + _ROW.format(**kw)


def _reconciliation(entity: str, staged: str, known: str, target: str) -> str:
    source = f"(SELECT ({staged}) AS s, ({known}) AS k)"
    return _check(name=f"row_count_reconciliation_{entity}", category="Completeness",
                  target=target, severity="Error", expected="s", actual="k",
                  failed="abs(s - k)", passed="s = k", source=source)


ROW_COUNT_RECONCILIATION_STUDENT_SQL = _reconciliation(
    "student", "SELECT count(*) FROM newest_student",
    "SELECT count(*) FROM dim_student WHERE student_key <> -1",
    "stg.student_raw -> dw.dim_student")
ROW_COUNT_RECONCILIATION_DONOR_SQL = _reconciliation(
    "donor", "SELECT count(*) FROM newest_donor",
    "SELECT count(*) FROM dim_donor WHERE donor_key <> -1", "stg.donor_raw -> dw.dim_donor")
ROW_COUNT_RECONCILIATION_EMPLOYEE_SQL = _reconciliation(
    "employee", "SELECT count(*) FROM newest_employee",
    "SELECT count(*) FROM dim_employee WHERE employee_key <> -1",
    "stg.employee_raw -> dw.dim_employee")
ROW_COUNT_RECONCILIATION_DONATION_SQL = _reconciliation(
    "donation", "SELECT count(DISTINCT donation_id) FROM newest_donation",
    "SELECT count(*) FROM fact_donation", "stg.donation_raw -> dw.fact_donation")


def _count(name, category, target, severity, expected, source, always_pass=False) -> str:
    return _check(name=name, category=category, target=target, severity=severity,
                  expected=f"'{expected}'", actual="n", failed="n",
                  passed="true" if always_pass else "n = 0", source=f"({source})")


NULL_CHECK_DONATION_AMOUNT_SQL = _count(
    "null_check_donation_amount", "Completeness", "dw.fact_donation.amount", "Error", "0 nulls",
    "SELECT count(*) FILTER (WHERE amount IS NULL) AS n FROM fact_donation")
NULL_CHECK_DONOR_EMAIL_SQL = _count(
    "null_check_donor_email", "Completeness", "dw.dim_donor.email", "Warning",
    "0 nulls (informational - nulls are legitimate here)",
    "SELECT count(*) FILTER (WHERE email IS NULL OR trim(email) = '') AS n FROM newest_donor",
    always_pass=True)
DUPLICATE_DONATION_ID_SOURCE_SQL = _count(
    "duplicate_donation_id_source", "Uniqueness", "stg.donation_raw", "Warning", "0 duplicates",
    "SELECT count(*) - count(DISTINCT donation_id) AS n FROM newest_donation")
ORPHANED_DONATION_DONOR_FK_SQL = _count(
    "orphaned_donation_donor_fk", "Consistency", "dw.fact_donation.donor_key", "Warning",
    "0 orphans (informational)",
    "SELECT count(*) FILTER (WHERE donor_key = -1) AS n FROM fact_donation", always_pass=True)
ORPHANED_STAFF_HOURS_EMPLOYEE_FK_SQL = _count(
    "orphaned_staff_hours_employee_fk", "Consistency", "dw.fact_staff_hours.employee_key",
    "Warning", "0 orphans (informational)",
    "SELECT count(*) FILTER (WHERE employee_key = -1) AS n FROM fact_staff_hours",
    always_pass=True)
DONATION_AMOUNT_OUTLIERS_SQL = _count(
    "donation_amount_outliers", "Validity", "dw.fact_donation.amount", "Warning", "< $100,000",
    "SELECT count(*) FILTER (WHERE amount > 100000) AS n FROM fact_donation")
STUDENT_AGE_RANGE_CHECK_SQL = _count(
    "student_age_range_check", "Validity", "dw.dim_student.age_at_enrollment", "Warning",
    "between 15 and 80",
    "SELECT count(*) FILTER (WHERE age_at_enrollment < 15 OR age_at_enrollment > 80) AS n "
    "FROM dim_student")
STAFF_HOURS_RANGE_CHECK_SQL = _count(
    "staff_hours_range_check", "Validity", "dw.fact_staff_hours.hours_logged", "Warning",
    "between 0 and 80 (two-week-equivalent guard)",
    "SELECT count(*) FILTER (WHERE hours_logged < 0 OR hours_logged > 80) AS n "
    "FROM fact_staff_hours")
STAGING_FRESHNESS_STUDENT_SQL = _check(
    name="staging_freshness_student", category="Timeliness", target="stg.student_raw",
    severity="Warning", expected="'loaded within 7 days'",
    actual="CAST(date_diff('hour', date_trunc('hour', l), date_trunc('hour', "
           "TIMESTAMP '2026-02-10 00:00:00')) AS VARCHAR) || ' hours ago'",
    failed="0",
    passed="COALESCE(date_diff('day', CAST(l AS DATE), DATE '2026-02-10') <= 7, false)",
    source="(SELECT max(loaded_at_utc) AS l FROM newest_student)")
