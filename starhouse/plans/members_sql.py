"""Reference SQL (DuckDB dialect) for the reports on giving over time and on members."""

from __future__ import annotations

from starhouse.plans.features_sql import STUDENT_RISK_FEATURES_SQL
from starhouse.plans.history_sql import STUDENT_RISK_LATEST_SQL
from starhouse.plans.warehouse_sql import WAREHOUSE_CTES, _date, _date_key, _num


def _percent(part: str, total: str) -> str:
    """Half-up to two places in whole numbers: cents and counts have no fraction below 1/100."""
    cents = f"CAST({part} * 100 AS HUGEINT)", f"CAST({total} * 100 AS HUGEINT)"
    exact = f"(abs({cents[0]}) * 20000 + abs({cents[1]})) // (2 * abs({cents[1]}))"
    return f"CASE WHEN {total} <> 0 THEN sign({part}) * sign({total}) * ({exact}) / 100.0 END"


RECURRING_GIVING_SHARE_SQL = WAREHOUSE_CTES + f""",
totals AS (
  SELECT fiscal_year, payment_method, count(*) AS n, count(*) FILTER (WHERE is_recurring) AS r,
         sum(amount) AS total, COALESCE(sum(amount) FILTER (WHERE is_recurring), 0) AS recurring
  FROM fact_donation JOIN fiscal USING (date_key) WHERE date_key <> -1 GROUP BY ALL)
SELECT fiscal_year, payment_method, n AS gift_count, r AS recurring_gift_count,
       CAST({_percent('r', 'n')} AS DECIMAL(5,2)) AS recurring_gift_pct,
       CAST(total AS DECIMAL(22,2)) AS total_raised, CAST(recurring AS DECIMAL(22,2)) AS recurring_raised,
       CAST({_percent('recurring', 'total')} AS DECIMAL(18,2)) AS recurring_raised_pct
FROM totals"""

GIVING_RESTATEMENTS_BY_RUN_SQL = WAREHOUSE_CTES + f""",
gift_runs AS (
  SELECT load_batch_id, bo, max(loaded_at_utc) AS loaded_at, row_number() OVER (ORDER BY bo) AS n
  FROM stg_donation GROUP BY load_batch_id, bo),
states AS (
  SELECT r.n, g.* FROM gift_runs r JOIN gift_rows g ON g.bo <= r.bo
  QUALIFY row_number() OVER (PARTITION BY r.n, donation_id ORDER BY g.bo DESC, donor_id NULLS FIRST,
    donation_date NULLS FIRST, amount NULLS FIRST, campaign NULLS FIRST,
    payment_method NULLS FIRST, is_recurring NULLS FIRST) = 1),
per_year AS (
  SELECT n, fiscal_year, count(*) AS gifts, sum({_num('amount', 'DECIMAL(12,2)')}) AS total
  FROM states JOIN fiscal ON date_key = {_date_key(_date('donation_date'))}
  WHERE date_key <> -1 GROUP BY n, fiscal_year),
seen AS (SELECT n, fiscal_year FROM per_year UNION SELECT n + 1, fiscal_year FROM per_year)
SELECT r.load_batch_id, s.fiscal_year, COALESCE(a.gifts, 0) AS gift_count,
       CAST(COALESCE(a.total, 0) AS DECIMAL(22,2)) AS total_raised,
       COALESCE(a.gifts, 0) - COALESCE(b.gifts, 0) AS gift_count_change,
       CAST(COALESCE(a.total, 0) - COALESCE(b.total, 0) AS DECIMAL(22,2)) AS amount_change,
       make_date(s.fiscal_year, 6, 30) < CAST(r.loaded_at AS DATE) AS is_closed
FROM seen s JOIN gift_runs r USING (n)
LEFT JOIN per_year a ON a.n = s.n AND a.fiscal_year = s.fiscal_year
LEFT JOIN per_year b ON b.n = s.n - 1 AND b.fiscal_year = s.fiscal_year"""

MEMBER_LOAD_TIMES_SQL = WAREHOUSE_CTES + """
SELECT 'dim_donor' AS table_name, donor_id AS member_id, min(loaded_at_utc) AS created_at_utc,
       max(loaded_at_utc) AS updated_at_utc FROM donor_ok GROUP BY donor_id
UNION ALL SELECT 'dim_employee', employee_id, min(loaded_at_utc), max(loaded_at_utc)
FROM employee_ok GROUP BY employee_id
UNION ALL SELECT 'dim_student', student_id, min(loaded_at_utc), max(loaded_at_utc)
FROM student_ok GROUP BY student_id"""

MISSING_TIMESHEETS_SQL = WAREHOUSE_CTES + """,
due AS (
  SELECT e.*, CAST(f AS DATE) AS friday
  FROM dim_employee e, range(DATE '2026-02-06' - 103 * 7, DATE '2026-02-07', INTERVAL 7 DAY) t(f)
  WHERE employee_key <> -1 AND f >= COALESCE(hire_date, f) AND f <= COALESCE(termination_date, f)),
marked AS (
  SELECT d.*, h.employee_key IS NULL AS missing FROM due d LEFT JOIN fact_staff_hours h
    ON h.employee_key = d.employee_key AND h.date_key = CAST(strftime(friday, '%Y%m%d') AS INTEGER)),
gaps AS (
  SELECT employee_key, count(*) AS weeks FROM (
    SELECT employee_key, friday - CAST(7 * row_number() OVER (PARTITION BY employee_key ORDER BY friday)
                                       AS INTEGER) AS gap
    FROM marked WHERE missing) GROUP BY employee_key, gap)
SELECT employee_id, employee_name, department_name, CAST(count(*) AS INTEGER) AS expected_weeks,
       CAST(count(*) FILTER (WHERE missing) AS INTEGER) AS missing_weeks,
       min(friday) FILTER (WHERE missing) AS first_missing_week,
       max(friday) FILTER (WHERE missing) AS last_missing_week,
       CAST((SELECT max(weeks) FROM gaps g WHERE g.employee_key = m.employee_key) AS INTEGER)
         AS longest_gap_weeks
FROM marked m GROUP BY employee_key, employee_id, employee_name, department_name
HAVING count(*) FILTER (WHERE missing) > 0"""

RISK_TIER_CHANGES_SQL = """
WITH newest AS (
  SELECT model_run_id FROM score_history ORDER BY scored_at_utc DESC, risk_score_key DESC LIMIT 1),
latest AS (
  SELECT * FROM score_history WHERE model_run_id IN (FROM newest)
  QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY risk_score_key DESC) = 1),
earlier AS (
  SELECT * FROM score_history WHERE model_run_id NOT IN (FROM newest)
  QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY scored_at_utc DESC, risk_score_key DESC) = 1)
SELECT l.student_id, l.risk_tier, l.predicted_probability AS dropout_probability,
       e.risk_tier AS previous_risk_tier, e.predicted_probability AS previous_probability,
       CAST(l.predicted_probability - e.predicted_probability AS DECIMAL(7,4)) AS probability_change,
       CASE WHEN e.student_id IS NULL THEN 'new' WHEN l.risk_tier = e.risk_tier THEN 'same'
            WHEN l.risk_tier = 'High' OR e.risk_tier = 'Low' THEN 'up' ELSE 'down' END AS tier_change
FROM latest l LEFT JOIN earlier e USING (student_id)"""

RISK_FAIRNESS_BY_GROUP_SQL = f"""
WITH scores AS ({STUDENT_RISK_LATEST_SQL}), features AS ({STUDENT_RISK_FEATURES_SQL}),
groups AS (
  UNPIVOT (SELECT student_id, is_male, is_international, is_displaced, is_scholarship_holder, is_debtor,
                  tuition_fees_up_to_date, is_daytime_attendance FROM features)
  ON COLUMNS(* EXCLUDE student_id) INTO NAME attribute VALUE attribute_value),
rows AS (
  SELECT attribute, attribute_value, dropout_probability AS p, actual_outcome = 'Dropout' AS gone,
         predicted_dropout = 1 AS flag
  FROM scores JOIN groups USING (student_id) WHERE actual_outcome IN ('Dropout', 'Graduate'))
SELECT attribute, attribute_value, count(*) AS students, count(*) FILTER (WHERE gone) AS dropouts,
       count(*) FILTER (WHERE flag) AS flagged, avg(CAST(p AS DOUBLE)) AS mean_probability,
       COALESCE(count(*) FILTER (WHERE flag AND gone) / NULLIF(count(*) FILTER (WHERE gone), 0), 0) AS recall,
       COALESCE(count(*) FILTER (WHERE flag AND NOT gone) / NULLIF(count(*) FILTER (WHERE NOT gone), 0), 0)
         AS false_alarm_rate
FROM rows GROUP BY attribute, attribute_value"""
