"""Reference SQL (DuckDB dialect) for the dropout-risk feature sets."""

from __future__ import annotations

from starhouse.plans.warehouse_sql import WAREHOUSE_CTES

_FEATURES = """
s.student_id,
CAST(COALESCE(s.age_at_enrollment, 20) AS SMALLINT) AS age_at_enrollment,
CASE WHEN s.gender = 'Male' THEN 1 ELSE 0 END AS is_male,
COALESCE(CAST(s.is_international AS INTEGER), 0) AS is_international,
COALESCE(CAST(s.is_displaced AS INTEGER), 0) AS is_displaced,
COALESCE(CAST(s.is_scholarship_holder AS INTEGER), 0) AS is_scholarship_holder,
COALESCE(CAST(s.is_debtor AS INTEGER), 0) AS is_debtor,
COALESCE(CAST(s.tuition_fees_up_to_date AS INTEGER), 1) AS tuition_fees_up_to_date,
CASE WHEN s.attendance_type = 'Daytime' THEN 1 ELSE 0 END AS is_daytime_attendance,
CAST(COALESCE(t.units_enrolled, 0) AS SMALLINT) AS sem1_units_enrolled,
CAST(COALESCE(t.units_approved, 0) AS SMALLINT) AS sem1_units_approved,
CAST(COALESCE(t.units_grade, 0) AS DECIMAL(6,3)) AS sem1_units_grade,
CAST(COALESCE(t.approval_rate, 0) AS DECIMAL(15,10)) AS sem1_approval_rate,
CAST(COALESCE(t.units_without_evals, 0) AS SMALLINT) AS sem1_units_without_evals,
CAST(COALESCE(o.unemployment_rate, 0) AS DECIMAL(6,2)) AS unemployment_rate,
CAST(COALESCE(o.inflation_rate, 0) AS DECIMAL(6,2)) AS inflation_rate,
CAST(COALESCE(o.gdp, 0) AS DECIMAL(8,2)) AS gdp"""

STUDENT_RISK_FEATURES_SQL = WAREHOUSE_CTES + f"""
SELECT {_FEATURES}
FROM dim_student s JOIN fact_student_term t ON t.student_key = s.student_key AND t.term_number = 1
LEFT JOIN fact_student_outcome o ON o.student_key = s.student_key
WHERE s.student_key <> -1"""

LABELLED_FEATURES_SQL = WAREHOUSE_CTES + f"""
SELECT {_FEATURES}, o.is_dropout
FROM dim_student s JOIN fact_student_outcome o ON o.student_key = s.student_key
LEFT JOIN fact_student_term t ON t.student_key = s.student_key AND t.term_number = 1
WHERE s.student_key <> -1"""

STUDENT_RISK_TRAINING_SQL = WAREHOUSE_CTES + f"""
SELECT {_FEATURES}, o.is_dropout
FROM dim_student s JOIN fact_student_term t ON t.student_key = s.student_key AND t.term_number = 1
JOIN fact_student_outcome o ON o.student_key = s.student_key
WHERE s.student_key <> -1 AND o.outcome_status IN ('Dropout', 'Graduate')"""

LABEL_DISTRIBUTION_SQL = WAREHOUSE_CTES + """
SELECT count(*) AS total_students, CAST(sum(o.is_dropout) AS BIGINT) AS dropouts,
       CASE WHEN count(*) > 0 THEN CAST(CAST((2 * 10000 * sum(o.is_dropout) + count(*))
            // (2 * count(*)) AS DECIMAL(18,0)) / 100 AS DECIMAL(5,2)) END AS dropout_rate_pct
FROM dim_student s JOIN fact_student_outcome o ON o.student_key = s.student_key
WHERE s.student_key <> -1"""

FEATURE_COVERAGE_SQL = WAREHOUSE_CTES + """
SELECT f AS features_total, t AS training_total, f - t AS enrolled_not_in_training
FROM (SELECT
  (SELECT count(*) FROM dim_student s JOIN fact_student_term t
     ON t.student_key = s.student_key AND t.term_number = 1 WHERE s.student_key <> -1) AS f,
  (SELECT count(*) FROM dim_student s JOIN fact_student_term t
     ON t.student_key = s.student_key AND t.term_number = 1
   JOIN fact_student_outcome o ON o.student_key = s.student_key
   WHERE s.student_key <> -1 AND o.outcome_status IN ('Dropout', 'Graduate')) AS t)"""

# Without the run id, which is fresh for every run.
WRITE_RISK_SCORES_SQL = WAREHOUSE_CTES + """
SELECT s.student_id, 'v2' AS model_version,
       'logistic_regression' AS model_algorithm, TIMESTAMP '2026-02-10 00:00:00' AS scored_at_utc,
       CAST(round(CAST(m AS DECIMAL(20,0)) / 10007, 4) AS DECIMAL(6,4)) AS predicted_probability,
       CAST(CASE WHEN 2 * m >= 10007 THEN 1 ELSE 0 END AS TINYINT) AS predicted_class,
       CASE WHEN 100 * m >= 60 * 10007 THEN 'High' WHEN 100 * m >= 30 * 10007 THEN 'Medium'
            ELSE 'Low' END AS risk_tier
FROM (SELECT s.student_id,
             CAST(regexp_replace(s.student_id, '[^0-9]', '', 'g') AS HUGEINT) % 10007 AS m
      FROM dim_student s JOIN fact_student_term t
        ON t.student_key = s.student_key AND t.term_number = 1
      WHERE s.student_key <> -1) s"""
