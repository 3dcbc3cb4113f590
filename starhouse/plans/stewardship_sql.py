"""Reference SQL (DuckDB dialect) for the findings for data stewards."""

from __future__ import annotations

from starhouse.plans.stewardship import LABELS
from starhouse.plans.warehouse_sql import WAREHOUSE_CTES, _date, _flag, _num, _present, _staged
from starhouse.sources.feeds import FEED_COLUMNS

_READ = {
    "donor": [("donor_since", _date("donor_since"))],
    "donation": [("donation_date", _date("donation_date")), ("amount", _num("amount", "DECIMAL(12,2)")),
                 ("is_recurring", _flag("is_recurring"))],
    "employee": [("hire_date", _date("hire_date")), ("termination_date", _date("termination_date")),
                 ("is_full_time", _flag("is_full_time"))],
    "staff_hours": [("week_ending_date", _date("week_ending_date")), ("hours_logged", _num("hours_logged", "DECIMAL(6,2)"))],
    "student": [*[(c, _flag(c)) for c in ("international", "displaced", "educational_special_needs", "scholarship_holder",
                                          "debtor", "tuition_fees_up_to_date")],
                *[(c, _num(c, "DECIMAL(6,2)")) for c in ("admission_grade", "previous_qualification_grade",
                                                         "unemployment_rate", "inflation_rate")],
                ("gdp", _num("gdp", "DECIMAL(8,2)")), ("age_at_enrollment", _num("age_at_enrollment", "SMALLINT")),
                *[(f"sem{t}_units_{m}", _num(f"sem{t}_units_{m}", "DECIMAL(6,3)" if m == "grade" else "SMALLINT"))
                  for t in (1, 2) for m in ("credited", "enrolled", "evaluations", "approved", "grade", "without_evaluations")]],
}

UNREADABLE_VALUES_SQL = " UNION ALL ".join(
    f"SELECT load_batch_id, '{FEED_COLUMNS[feed][1]}' AS feed, '{c}' AS column_name, {c} AS value, count(*) AS row_count "
    f"FROM ({_staged(feed)}) WHERE {_present(c)} AND ({read}) IS NULL GROUP BY load_batch_id, {c}"
    for feed, columns in _READ.items() for c, read in columns)

_LABEL_ROWS = " UNION ALL ".join(
    f"SELECT '{FEED_COLUMNS[feed][0]}' AS feed, '{c}' AS column_name, {c} AS label, count(*) AS row_count "
    f"FROM ({_staged(feed)}) WHERE {_present(c)} GROUP BY {c}" for feed, columns in LABELS.items() for c in columns)
LABEL_VARIANTS_SQL = f"""
SELECT feed, column_name, label,
       first_value(label) OVER (PARTITION BY feed, column_name, lower(trim(label)) ORDER BY row_count DESC, label) AS main_label,
       row_count FROM ({_LABEL_ROWS})
QUALIFY count(*) OVER (PARTITION BY feed, column_name, lower(trim(label))) > 1"""

DONOR_HOUSEHOLDS_SQL = f"""
WITH RECURSIVE sent AS (
  SELECT DISTINCT donor_id, CASE WHEN {_present('email')} THEN lower(trim(email)) END AS email
  FROM ({_staged('donor')}) WHERE {_present('donor_id')}),
reach(donor_id, other) AS (
  SELECT DISTINCT donor_id, donor_id FROM sent
  UNION SELECT r.donor_id, b.donor_id FROM reach r JOIN sent a ON a.donor_id = r.other JOIN sent b ON b.email = a.email)
SELECT donor_id, min(other) AS household_id, count(*) AS household_size FROM reach GROUP BY donor_id"""

_MEMBERS = {
    "dim_donor": ("donor_ok", "donor_id", [("donor_name", "donor_name"), ("donor_type", "donor_type"), ("region", "region"),
                                           ("donor_since_date", _date("donor_since"))]),
    "dim_employee": ("employee_ok", "employee_id", [
        ("employee_name", "employee_name"), ("job_title", "job_title"), ("employment_status", "employment_status"),
        ("department_name", f"CASE WHEN {_present('department')} THEN department ELSE 'Unknown' END"),
        ("hire_date", _date("hire_date")), ("termination_date", _date("termination_date")), ("is_full_time", _flag("is_full_time"))]),
    "dim_student": ("student_ok", "student_id", [
        *[(c, c) for c in ("gender", "marital_status", "nationality", "attendance_type", "application_mode",
                           "previous_qualification", "mothers_qualification", "fathers_qualification")],
        ("age_at_enrollment", _num("age_at_enrollment", "SMALLINT")), ("admission_grade", _num("admission_grade", "DECIMAL(6,2)")),
        ("previous_qual_grade", _num("previous_qualification_grade", "DECIMAL(6,2)")),
        ("is_international", _flag("international")), ("is_displaced", _flag("displaced")),
        ("has_special_needs", _flag("educational_special_needs")), ("is_scholarship_holder", _flag("scholarship_holder")),
        ("is_debtor", _flag("debtor")), ("tuition_fees_up_to_date", _flag("tuition_fees_up_to_date"))]),
}
_VALUES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {key} AS member_id, '{name}' AS column_name, CAST({value} AS VARCHAR) AS value, "
    f"loaded_at_utc, bo FROM {rows}" for table, (rows, key, columns) in _MEMBERS.items() for name, value in columns)
MEMBER_HISTORY_SQL = WAREHOUSE_CTES + f""",
sent AS (
  SELECT *, lag(value) OVER w AS earlier, row_number() OVER w AS n FROM ({_VALUES})
  WINDOW w AS (PARTITION BY table_name, member_id, column_name ORDER BY bo))
SELECT table_name, member_id, column_name, value, loaded_at_utc AS valid_from_utc,
       lead(loaded_at_utc) OVER (PARTITION BY table_name, member_id, column_name ORDER BY bo) AS valid_to_utc
FROM sent WHERE n = 1 OR value IS DISTINCT FROM earlier"""

# Table, column and declared length.
_LENGTHS = [
    ("dim_student", "student_id", 50), ("dim_student", "gender", 20), ("dim_student", "marital_status", 50),
    ("dim_student", "nationality", 100), ("dim_student", "attendance_type", 20), ("dim_student", "application_mode", 100),
    ("dim_student", "previous_qualification", 100), ("dim_student", "mothers_qualification", 100),
    ("dim_student", "fathers_qualification", 100), ("dim_program", "program_name", 150), ("dim_program", "program_area", 100),
    ("dim_donor", "donor_id", 50), ("dim_donor", "donor_name", 200), ("dim_donor", "donor_type", 50), ("dim_donor", "region", 50),
    ("dim_department", "department_name", 100), ("dim_employee", "employee_id", 50), ("dim_employee", "employee_name", 200),
    ("dim_employee", "job_title", 100), ("dim_employee", "employment_status", 50), ("fact_student_outcome", "outcome_status", 20),
    ("fact_donation", "donation_id", 50), ("fact_donation", "campaign", 100), ("fact_donation", "payment_method", 50),
    ("fact_staff_hours", "program_area", 100)]
CHECK_TEXT_LENGTHS_SQL = WAREHOUSE_CTES + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({n} AS INTEGER) AS declared_length, "
    f"CAST(max(length({c})) AS INTEGER) AS longest_length, count(*) FILTER (WHERE length({c}) > {n}) AS violation_count "
    f"FROM {t}" + (f" WHERE {t[4:]}_key <> -1" if t.startswith("dim") else "") for t, c, n in _LENGTHS)
