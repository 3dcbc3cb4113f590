"""Reference SQL (DuckDB dialect) for the reporting views, built on ``WAREHOUSE_CTES``.

Ratios are rounded half-up with integer arithmetic so half-way cases agree exactly.
"""

from __future__ import annotations

from starhouse.plans.warehouse_sql import WAREHOUSE_CTES


def _half_up(num: str, den: str) -> str:
    """round(num / den) half away from zero, for integers."""
    return (f"(CASE WHEN ({num}) >= 0 THEN (2 * ({num}) + ({den})) // (2 * ({den})) "
            f"ELSE -((2 * (-({num})) + ({den})) // (2 * ({den}))) END)")


def _avg_2dp(total: str, n: str) -> str:
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    return f"CAST({_half_up(cents, n)} AS DECIMAL(38,0)) / 100"


def _pct_2dp(part: str, whole: str) -> str:
    return f"CAST({_half_up(f'CAST({part} AS HUGEINT) * 10000', whole)} AS DECIMAL(38,0)) / 100"


_GIFTS_BY_YEAR = """
SELECT f.fiscal_year, count(*) AS gift_count, count(DISTINCT g.donor_key) AS unique_donor_count,
       CAST(sum(g.amount) AS DECIMAL(22,2)) AS total_raised,
       CAST({avg} AS DECIMAL(12,2)) AS avg_gift_size,
       CAST(COALESCE(sum(g.amount) FILTER (WHERE g.donor_key = -1), 0) AS DECIMAL(22,2))
         AS raised_from_unknown_donors
FROM fact_donation g JOIN fiscal f USING (date_key)
WHERE g.date_key <> -1 {extra}
GROUP BY f.fiscal_year"""

DONATIONS_BY_FISCAL_YEAR_SQL = WAREHOUSE_CTES + _GIFTS_BY_YEAR.format(
    avg=_avg_2dp("sum(g.amount)", "count(*)"), extra="")

DONATIONS_BY_FISCAL_YEAR_CLEAN_SQL = WAREHOUSE_CTES + _GIFTS_BY_YEAR.format(
    avg=_avg_2dp("sum(g.amount)", "count(*)"), extra="AND g.amount <= 100000")

GIVING_BY_CAMPAIGN_FISCAL_YEAR_SQL = WAREHOUSE_CTES + """
SELECT g.campaign, f.fiscal_year, count(*) AS gift_count,
       count(DISTINCT g.donor_key) AS unique_donor_count,
       CAST(sum(g.amount) AS DECIMAL(22,2)) AS total_raised
FROM fact_donation g JOIN fiscal f USING (date_key)
WHERE g.date_key <> -1
GROUP BY g.campaign, f.fiscal_year"""

DONOR_REACH_BY_FISCAL_YEAR_SQL = WAREHOUSE_CTES + """
, given AS (SELECT DISTINCT f.fiscal_year, g.donor_key FROM fact_donation g JOIN fiscal f USING (date_key)
            WHERE g.date_key <> -1)
SELECT y.fiscal_year, count(DISTINCT g.donor_key) FILTER (WHERE g.fiscal_year = y.fiscal_year) AS unique_donor_count,
       count(DISTINCT g.donor_key) AS donors_to_date
FROM (SELECT DISTINCT fiscal_year FROM given) y JOIN given g ON g.fiscal_year <= y.fiscal_year
GROUP BY y.fiscal_year"""

DONATION_EXCLUSIONS_SQL = WAREHOUSE_CTES + """
SELECT g.donation_id, d.donor_name, f.full_date AS donation_date, g.amount, g.campaign,
       'amount_over_100k' AS exclusion_reason
FROM fact_donation g JOIN dim_donor d USING (donor_key) JOIN fiscal f USING (date_key)
WHERE g.amount > 100000"""

DONATION_RECONCILIATION_SQL = WAREHOUSE_CTES + """
SELECT CAST(raw_total AS DECIMAL(32,2)) AS raw_total, CAST(clean_total AS DECIMAL(32,2)) AS clean_total,
       CAST(excluded_total AS DECIMAL(22,2)) AS excluded_total,
       CAST(raw_total - clean_total - excluded_total AS DECIMAL(34,2)) AS reconciliation_delta
FROM (SELECT sum(amount) FILTER (WHERE date_key <> -1) AS raw_total,
             sum(amount) FILTER (WHERE date_key <> -1 AND amount <= 100000) AS clean_total,
             sum(amount) FILTER (WHERE amount > 100000) AS excluded_total
      FROM fact_donation)"""

_DONOR_SUMMARY_BODY = """
donor_summary AS (
  SELECT d.donor_id, d.donor_name, d.donor_type, d.region, d.donor_since_date,
         COALESCE(a.n, 0) AS lifetime_gift_count,
         CAST(COALESCE(a.giving, 0) AS DECIMAL(22,2)) AS lifetime_giving,
         a.first_gift_date, a.most_recent_gift_date,
         CAST(DATE '{as_of}' - a.most_recent_gift_date AS INTEGER) AS days_since_last_gift,
         CASE WHEN a.n IS NULL THEN 'never_gave'
              WHEN DATE '{as_of}' - a.most_recent_gift_date <= 365 THEN 'active'
              WHEN DATE '{as_of}' - a.most_recent_gift_date <= 730 THEN 'lapsing'
              ELSE 'lapsed' END AS lifecycle_stage
  FROM dim_donor d LEFT JOIN (
    SELECT g.donor_key, count(*) AS n, sum(g.amount) AS giving, min(f.full_date) AS first_gift_date,
           max(f.full_date) AS most_recent_gift_date
    FROM fact_donation g JOIN fiscal f USING (date_key) GROUP BY g.donor_key) a USING (donor_key)
  WHERE d.donor_key <> -1)"""


def donor_summary_ctes(as_of: str = "2026-02-10") -> str:
    return WAREHOUSE_CTES + "," + _DONOR_SUMMARY_BODY.format(as_of=as_of)


DONOR_GIVING_SUMMARY_SQL = donor_summary_ctes() + "\nSELECT * FROM donor_summary"

TOP_DONORS_SQL = donor_summary_ctes() + """
SELECT CAST(row_number() OVER (ORDER BY lifetime_giving DESC, donor_id) AS INTEGER) AS rank,
       donor_id, donor_name, lifetime_giving, lifetime_gift_count
FROM donor_summary ORDER BY lifetime_giving DESC, donor_id LIMIT 5"""

DONOR_LIFECYCLE_BY_REGION_SQL = donor_summary_ctes() + """
SELECT region, lifecycle_stage, count(*) AS donors,
       CAST(sum(lifetime_giving) AS DECIMAL(32,2)) AS lifetime_giving
FROM donor_summary GROUP BY region, lifecycle_stage"""

STAFF_HOURS_BY_DEPARTMENT_SQL = WAREHOUSE_CTES + f"""
SELECT e.department_name, f.fiscal_year, count(DISTINCT h.employee_key) AS active_employee_count,
       CAST(sum(h.hours_logged) AS DECIMAL(16,2)) AS total_hours,
       CASE WHEN count(h.hours_logged) > 0 THEN
         CAST({_avg_2dp('sum(h.hours_logged)', 'count(h.hours_logged)')} AS DECIMAL(6,2)) END
         AS avg_weekly_hours_per_log
FROM fact_staff_hours h JOIN dim_employee e USING (employee_key) JOIN fiscal f USING (date_key)
WHERE e.employee_key <> -1 AND e.department_name <> 'Unknown'
GROUP BY e.department_name, f.fiscal_year"""

DROPOUT_RATE_BY_PROGRAM_SQL = WAREHOUSE_CTES + f"""
SELECT p.program_name, count(*) AS total_students, CAST(sum(o.is_dropout) AS BIGINT) AS dropout_count,
       CAST({_pct_2dp('sum(o.is_dropout)', 'count(*)')} AS DECIMAL(5,2)) AS dropout_rate_pct
FROM fact_student_outcome o JOIN dim_program p USING (program_key)
WHERE o.program_key <> -1
GROUP BY p.program_name"""

STUDENT_SUMMARY_SQL = WAREHOUSE_CTES + """
SELECT s.student_id, s.gender, s.age_at_enrollment, s.marital_status, s.nationality,
       s.is_international, s.is_scholarship_holder, s.is_debtor, s.tuition_fees_up_to_date,
       s.attendance_type, CASE WHEN o.student_key IS NOT NULL THEN p.program_name END AS program_name,
       o.outcome_status, o.is_dropout,
       t1.units_enrolled AS sem1_units_enrolled, t1.units_approved AS sem1_units_approved,
       t1.units_grade AS sem1_units_grade, t1.approval_rate AS sem1_approval_rate,
       t2.units_enrolled AS sem2_units_enrolled, t2.units_approved AS sem2_units_approved,
       t2.units_grade AS sem2_units_grade, t2.approval_rate AS sem2_approval_rate,
       CAST(t2.approval_rate - t1.approval_rate AS DECIMAL(16,10)) AS approval_rate_delta,
       o.unemployment_rate, o.inflation_rate, o.gdp
FROM dim_student s
LEFT JOIN fact_student_outcome o USING (student_key)
LEFT JOIN dim_program p ON p.program_key = o.program_key
LEFT JOIN fact_student_term t1 ON t1.student_key = s.student_key AND t1.term_number = 1
LEFT JOIN fact_student_term t2 ON t2.student_key = s.student_key AND t2.term_number = 2
WHERE s.student_key <> -1"""

CALENDAR_COVERAGE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows, min(d) AS earliest_date, max(d) AS latest_date
FROM (SELECT CAST(d AS DATE) AS d
      FROM range(DATE '2015-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d))"""

CALENDAR_VIEW_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
       CAST(day(d) AS TINYINT) AS day_of_month, dayname(d) AS day_name,
       CAST(dayofweek(d) + 1 AS TINYINT) AS day_of_week,
       dayofweek(d) IN (0, 6) AS is_weekend,
       CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) + 1 - 2) // 7 + 1 AS TINYINT) AS week_of_year,
       CAST(month(d) AS TINYINT) AS month_number, monthname(d) AS month_name,
       CAST(quarter(d) AS TINYINT) AS quarter_number, CAST(year(d) AS SMALLINT) AS calendar_year,
       CAST(year(d) + CASE WHEN month(d) >= 7 THEN 1 ELSE 0 END AS SMALLINT) AS fiscal_year,
       CAST(((month(d) - 7 + 12) % 12) // 3 + 1 AS TINYINT) AS fiscal_quarter
FROM (SELECT CAST(d AS DATE) AS d
      FROM range(DATE '2015-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d))"""

DONOR_RETENTION_BY_FISCAL_YEAR_SQL = WAREHOUSE_CTES + f""",
donor_years AS (
  SELECT DISTINCT g.donor_key, f.fiscal_year
  FROM fact_donation g JOIN fiscal f USING (date_key)
  WHERE g.date_key <> -1 AND g.donor_key <> -1),
flagged AS (
  SELECT *, lag(fiscal_year) OVER (PARTITION BY donor_key ORDER BY fiscal_year) AS prev
  FROM donor_years),
per_year AS (
  SELECT fiscal_year, count(*) AS donors,
         count(*) FILTER (WHERE prev IS NULL) AS new_donors,
         count(*) FILTER (WHERE prev = fiscal_year - 1) AS retained_donors,
         count(*) FILTER (WHERE prev < fiscal_year - 1) AS reactivated_donors
  FROM flagged GROUP BY fiscal_year)
SELECT CAST(y.fiscal_year AS SMALLINT) AS fiscal_year, y.donors, y.new_donors, y.retained_donors,
       y.reactivated_donors, COALESCE(p.donors, 0) - y.retained_donors AS lapsed_donors,
       CASE WHEN p.donors > 0 THEN
         CAST({_pct_2dp('y.retained_donors', 'p.donors')} AS DECIMAL(5,2)) END
         AS retention_rate_pct
FROM per_year y LEFT JOIN per_year p ON p.fiscal_year = y.fiscal_year - 1"""
