"""Reference SQL (DuckDB dialect) for the warehouse state after every load run.

Set-based restatement of the load rules, over the feed tables registered as views
under their own names. Tests compare the Spark loads and reports with it.
``WAREHOUSE_CTES`` defines one CTE per table; each query constant appends a SELECT.
"""

from __future__ import annotations

from starhouse.functions.parsing import NULL_TOKENS
from starhouse.sources.feeds import FEED_COLUMNS


def _nz(col: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END AS {col}"


def _num(col: str, typ: str) -> str:
    pattern = r"-?[0-9]+(\.[0-9]+)?" if typ.startswith("DECIMAL") else r"-?[0-9]+"
    return (f"CASE WHEN regexp_full_match(trim({col}), '{pattern}') "
            f"THEN TRY_CAST(trim({col}) AS {typ}) END")


def _flag(col: str) -> str:
    t = f"lower(trim({col}))"
    return (f"CASE WHEN {t} = 'true' THEN true WHEN {t} = 'false' THEN false "
            f"WHEN regexp_full_match({t}, '-?[0-9]+') THEN regexp_matches({t}, '[1-9]') END")


def _date(col: str) -> str:
    t = f"trim({col})"
    return (f"COALESCE("
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END, "
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END, "
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END)")


def _present(col: str) -> str:
    return f"({col} IS NOT NULL AND trim({col}) <> '')"


def _staged(feed: str) -> str:
    table, _, cols = FEED_COLUMNS[feed]
    return (f"SELECT {', '.join(_nz(c) for c in cols)}, src_file_name, load_batch_id, "
            f"loaded_at_utc FROM {table}")


def _date_key(d: str) -> str:
    return (f"CASE WHEN {d} BETWEEN DATE '2015-01-01' AND DATE '2030-12-31' "
            f"THEN CAST(strftime({d}, '%Y%m%d') AS INTEGER) ELSE -1 END")


_TERM = [("units_credited", "credited", "SMALLINT"), ("units_enrolled", "enrolled", "SMALLINT"),
         ("units_evaluations", "evaluations", "SMALLINT"),
         ("units_approved", "approved", "SMALLINT"), ("units_grade", "grade", "DECIMAL(6,3)"),
         ("units_without_evals", "without_evaluations", "SMALLINT")]


def _term_select(t: int) -> str:
    cols = ", ".join(f"{_num(f'sem{t}_units_{src}', typ)} AS {name}" for name, src, typ in _TERM)
    return f"SELECT student_id, bo, course, CAST({t} AS TINYINT) AS term_number, {cols} FROM student_latest"


WAREHOUSE_CTES = f"""
WITH
runs AS (
  SELECT load_batch_id,
         strftime(min(loaded_at_utc), '%Y-%m-%dT%H:%M:%S') || '#' || load_batch_id AS bo
  FROM (SELECT load_batch_id, loaded_at_utc FROM donor_feed
        UNION ALL SELECT load_batch_id, loaded_at_utc FROM donation_feed
        UNION ALL SELECT load_batch_id, loaded_at_utc FROM employee_feed
        UNION ALL SELECT load_batch_id, loaded_at_utc FROM staff_hours_feed
        UNION ALL SELECT load_batch_id, loaded_at_utc FROM student_feed)
  GROUP BY load_batch_id),
stg_donor AS (SELECT s.*, r.bo FROM ({_staged('donor')}) s JOIN runs r USING (load_batch_id)),
stg_donation AS (SELECT s.*, r.bo FROM ({_staged('donation')}) s JOIN runs r USING (load_batch_id)),
stg_employee AS (SELECT s.*, r.bo FROM ({_staged('employee')}) s JOIN runs r USING (load_batch_id)),
stg_hours AS (SELECT s.*, r.bo FROM ({_staged('staff_hours')}) s JOIN runs r USING (load_batch_id)),
stg_student AS (SELECT s.*, r.bo FROM ({_staged('student')}) s JOIN runs r USING (load_batch_id)),
days AS (
  SELECT CAST(d AS DATE) AS full_date FROM range(DATE '2015-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)),
donor_rows AS (SELECT * FROM stg_donor WHERE {_present('donor_id')}),
donor_ok AS (SELECT * FROM donor_rows WHERE bo NOT IN (
  SELECT bo FROM donor_rows GROUP BY bo, donor_id HAVING count(*) > 1)),
donor_latest AS (
  SELECT *, min(bo) OVER (PARTITION BY donor_id) AS first_batch FROM donor_ok
  QUALIFY row_number() OVER (PARTITION BY donor_id ORDER BY bo DESC) = 1),
dim_donor AS (
  SELECT row_number() OVER (ORDER BY first_batch, donor_id) AS donor_key, donor_id, donor_name,
         donor_type, region, {_date('donor_since')} AS donor_since_date, first_batch
  FROM donor_latest
  UNION ALL SELECT -1, 'UNKNOWN', 'Unknown Donor', 'Unknown', NULL, NULL, ''),
dim_department AS (
  SELECT row_number() OVER (ORDER BY first_batch, department) AS department_key,
         department AS department_name, first_batch
  FROM (SELECT department, min(bo) AS first_batch FROM stg_employee
        WHERE {_present('department')} GROUP BY department)
  UNION ALL SELECT -1, 'Unknown', ''),
employee_rows AS (SELECT * FROM stg_employee WHERE {_present('employee_id')}),
employee_ok AS (SELECT * FROM employee_rows WHERE bo NOT IN (
  SELECT bo FROM employee_rows GROUP BY bo, employee_id HAVING count(*) > 1)),
employee_latest AS (
  SELECT *, min(bo) OVER (PARTITION BY employee_id) AS first_batch FROM employee_ok
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY bo DESC) = 1),
dim_employee AS (
  SELECT row_number() OVER (ORDER BY e.first_batch, e.employee_id) AS employee_key,
         e.employee_id, e.employee_name, COALESCE(d.department_name, 'Unknown') AS department_name,
         e.job_title, {_date('e.hire_date')} AS hire_date,
         {_date('e.termination_date')} AS termination_date, e.employment_status,
         {_flag('e.is_full_time')} AS is_full_time, e.first_batch
  FROM employee_latest e LEFT JOIN dim_department d
    ON d.department_key <> -1 AND d.department_name = e.department
  UNION ALL SELECT -1, 'UNKNOWN', 'Unknown Employee', 'Unknown', NULL, NULL, NULL, NULL, NULL, ''),
program_codes AS (
  SELECT course AS program_code, min(bo) AS first_batch, 0 AS src FROM stg_student
  WHERE {_present('course')} GROUP BY course),
dim_program AS (
  SELECT row_number() OVER (ORDER BY first_batch, src, program_code) AS program_key, program_code,
         program_name, program_area, first_batch
  FROM (
    SELECT p.program_code, COALESCE(l.program_name, p.program_code) AS program_name,
           l.program_area, p.first_batch, p.src
    FROM program_codes p LEFT JOIN course_lookup l ON l.course_code = p.program_code
    UNION ALL
    SELECT l.course_code, l.program_name, l.program_area, '', 1
    FROM course_lookup l WHERE l.course_code NOT IN (SELECT program_code FROM program_codes))
  UNION ALL SELECT -1, NULL, 'Unknown', 'Unknown', ''),
student_rows AS (SELECT * FROM stg_student WHERE {_present('student_id')}),
student_ok AS (SELECT * FROM student_rows WHERE bo NOT IN (
  SELECT bo FROM student_rows GROUP BY bo, student_id HAVING count(*) > 1)),
student_latest AS (
  SELECT *, min(bo) OVER (PARTITION BY student_id) AS first_batch FROM student_ok
  QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY bo DESC) = 1),
dim_student AS (
  SELECT row_number() OVER (ORDER BY first_batch, student_id) AS student_key, student_id, gender,
         {_num('age_at_enrollment', 'SMALLINT')} AS age_at_enrollment, marital_status, nationality,
         {_flag('international')} AS is_international, {_flag('displaced')} AS is_displaced,
         {_flag('educational_special_needs')} AS has_special_needs,
         {_flag('scholarship_holder')} AS is_scholarship_holder, {_flag('debtor')} AS is_debtor,
         {_flag('tuition_fees_up_to_date')} AS tuition_fees_up_to_date, attendance_type,
         application_mode, {_num('admission_grade', 'DECIMAL(6,2)')} AS admission_grade,
         previous_qualification,
         {_num('previous_qualification_grade', 'DECIMAL(6,2)')} AS previous_qual_grade,
         mothers_qualification, fathers_qualification, first_batch
  FROM student_latest
  UNION ALL SELECT -1, 'UNKNOWN', 'Unknown', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    NULL, NULL, NULL, NULL, NULL, NULL, NULL, ''),
term_long AS ({_term_select(1)} UNION ALL {_term_select(2)}),
fact_student_term AS (
  SELECT s.student_key, s.student_id, t.term_number, COALESCE(p.program_key, -1) AS program_key,
         p.program_code, t.units_credited, t.units_enrolled, t.units_evaluations,
         t.units_approved, t.units_without_evals, t.units_grade,
         CASE WHEN t.units_enrolled > 0 THEN
           CAST(round(CAST(t.units_approved AS DECIMAL(20,10)) / t.units_enrolled, 10)
                AS DECIMAL(15,10)) END AS approval_rate
  FROM term_long t JOIN dim_student s ON s.student_key <> -1 AND s.student_id = t.student_id
  LEFT JOIN dim_program p ON p.program_key <> -1 AND p.program_code = t.course),
outcome_rows AS (
  SELECT * FROM stg_student
  WHERE {_present('student_id')} AND target IN ('Dropout', 'Enrolled', 'Graduate')),
outcome_ok AS (SELECT * FROM outcome_rows WHERE bo NOT IN (
  SELECT bo FROM outcome_rows GROUP BY bo, student_id HAVING count(*) > 1)),
outcome_latest AS (
  SELECT * FROM outcome_ok
  QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY bo DESC) = 1),
fact_student_outcome AS (
  SELECT s.student_key, s.student_id, COALESCE(p.program_key, -1) AS program_key, p.program_code,
         o.target AS outcome_status, CASE WHEN o.target = 'Dropout' THEN 1 ELSE 0 END AS is_dropout,
         {_num('o.unemployment_rate', 'DECIMAL(6,2)')} AS unemployment_rate,
         {_num('o.inflation_rate', 'DECIMAL(6,2)')} AS inflation_rate,
         {_num('o.gdp', 'DECIMAL(8,2)')} AS gdp
  FROM outcome_latest o JOIN dim_student s ON s.student_key <> -1 AND s.student_id = o.student_id
  LEFT JOIN dim_program p ON p.program_key <> -1 AND p.program_code = o.course),
gift_rows AS (
  SELECT * FROM stg_donation
  WHERE {_present('donation_id')} AND {_num('amount', 'DECIMAL(12,2)')} IS NOT NULL),
gift_latest AS (
  SELECT * FROM gift_rows
  QUALIFY row_number() OVER (PARTITION BY donation_id ORDER BY bo DESC, donor_id NULLS FIRST,
    donation_date NULLS FIRST, amount NULLS FIRST, campaign NULLS FIRST,
    payment_method NULLS FIRST, is_recurring NULLS FIRST) = 1),
fact_donation AS (
  SELECT g.donation_id, COALESCE(d.donor_key, -1) AS donor_key,
         COALESCE(d.donor_id, 'UNKNOWN') AS donor_id, {_date_key(_date('g.donation_date'))} AS date_key,
         g.campaign, g.payment_method, {_flag('g.is_recurring')} AS is_recurring,
         {_num('g.amount', 'DECIMAL(12,2)')} AS amount
  FROM gift_latest g LEFT JOIN dim_donor d
    ON d.donor_key <> -1 AND d.donor_id = g.donor_id AND d.first_batch <= g.bo),
hour_rows AS (
  SELECT COALESCE(e.employee_key, -1) AS employee_key, COALESCE(e.employee_id, 'UNKNOWN') AS employee_id,
         {_date_key(_date('h.week_ending_date'))} AS date_key,
         {_num('h.hours_logged', 'DECIMAL(6,2)')} AS hours_logged, h.program_area, h.bo
  FROM stg_hours h LEFT JOIN dim_employee e
    ON e.employee_key <> -1 AND e.employee_id = h.employee_id AND e.first_batch <= h.bo
  WHERE {_present('h.employee_id')}),
hour_ok AS (SELECT * FROM hour_rows WHERE bo NOT IN (
  SELECT bo FROM hour_rows GROUP BY bo, employee_key, date_key HAVING count(*) > 1)),
fact_staff_hours AS (
  SELECT * FROM hour_ok
  QUALIFY row_number() OVER (PARTITION BY employee_key, date_key ORDER BY bo DESC) = 1),
fiscal AS (
  SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
         CAST(year(full_date) + CASE WHEN month(full_date) >= 7 THEN 1 ELSE 0 END AS SMALLINT)
           AS fiscal_year FROM days
  UNION ALL SELECT -1, DATE '1900-01-01', 1900)
"""

LOAD_DIM_DONOR_SQL = WAREHOUSE_CTES + """
SELECT donor_key, donor_id, donor_name, donor_type, region, donor_since_date FROM dim_donor"""

LOAD_DIM_DEPARTMENT_SQL = WAREHOUSE_CTES + """
SELECT department_key, department_name FROM dim_department"""

LOAD_DIM_EMPLOYEE_SQL = WAREHOUSE_CTES + """
SELECT employee_id, employee_name, department_name, job_title, hire_date, termination_date,
       employment_status, is_full_time FROM dim_employee"""

LOAD_DIM_PROGRAM_SQL = WAREHOUSE_CTES + """
SELECT program_code, program_name, program_area FROM dim_program"""

LOAD_DIM_STUDENT_SQL = WAREHOUSE_CTES + """
SELECT student_id, gender, age_at_enrollment, marital_status, nationality, is_international,
       is_displaced, has_special_needs, is_scholarship_holder, is_debtor, tuition_fees_up_to_date,
       attendance_type, application_mode, admission_grade, previous_qualification,
       previous_qual_grade, mothers_qualification, fathers_qualification FROM dim_student"""

LOAD_FACT_STUDENT_TERM_SQL = WAREHOUSE_CTES + """
SELECT student_id, term_number, program_code, units_credited, units_enrolled, units_evaluations,
       units_approved, units_without_evals, units_grade, approval_rate FROM fact_student_term"""

LOAD_FACT_STUDENT_OUTCOME_SQL = WAREHOUSE_CTES + """
SELECT student_id, program_code, outcome_status, is_dropout, unemployment_rate, inflation_rate,
       gdp FROM fact_student_outcome"""

LOAD_FACT_DONATION_SQL = WAREHOUSE_CTES + """
SELECT donation_id, donor_id, date_key, campaign, payment_method, is_recurring, amount
FROM fact_donation"""

LOAD_FACT_STAFF_HOURS_SQL = WAREHOUSE_CTES + """
SELECT employee_id, date_key, hours_logged, program_area FROM fact_staff_hours"""

TABLE_ROW_COUNTS_SQL = WAREHOUSE_CTES + """
SELECT 'dim_student' AS table_name, count(*) AS row_count FROM dim_student WHERE student_key <> -1
UNION ALL SELECT 'dim_program', count(*) FROM dim_program WHERE program_key <> -1
UNION ALL SELECT 'dim_donor', count(*) FROM dim_donor WHERE donor_key <> -1
UNION ALL SELECT 'dim_department', count(*) FROM dim_department WHERE department_key <> -1
UNION ALL SELECT 'dim_employee', count(*) FROM dim_employee WHERE employee_key <> -1
UNION ALL SELECT 'fact_student_term', count(*) FROM fact_student_term
UNION ALL SELECT 'fact_student_outcome', count(*) FROM fact_student_outcome
UNION ALL SELECT 'fact_donation', count(*) FROM fact_donation
UNION ALL SELECT 'fact_staff_hours', count(*) FROM fact_staff_hours"""

UNKNOWN_MEMBER_COUNTS_SQL = WAREHOUSE_CTES + """
SELECT 'donation rows on Unknown donor' AS check_name, count(*) FILTER (WHERE donor_key = -1) AS n
FROM fact_donation
UNION ALL SELECT 'staff_hours rows on Unknown employee', count(*) FILTER (WHERE employee_key = -1)
FROM fact_staff_hours"""
