"""Reference SQL (DuckDB dialect) for reports over the history tables."""

from __future__ import annotations

from starhouse.plans.warehouse_sql import WAREHOUSE_CTES

_LATEST_CHECKS = """
WITH latest AS (
  SELECT * FROM check_results WHERE load_batch_id =
    (SELECT arg_max(load_batch_id, (checked_at_utc, dq_result_key)) FROM check_results))
"""

DATA_QUALITY_LATEST_SQL = _LATEST_CHECKS + """
SELECT check_name, check_category, target_object, severity, expected_value, actual_value,
       failed_row_count, CASE WHEN check_passed THEN 'PASS' ELSE 'FAIL' END AS result,
       checked_at_utc
FROM latest"""

DQ_REPORT_SQL = _LATEST_CHECKS + """
SELECT CAST(row_number() OVER (ORDER BY CASE severity WHEN 'Error' THEN 1 WHEN 'Warning' THEN 2
         ELSE 3 END, check_name, dq_result_key) AS INTEGER) AS row_order,
       check_name, check_category, severity, expected_value, actual_value, failed_row_count,
       CASE WHEN check_passed THEN 'PASS' ELSE 'FAIL' END AS result
FROM latest"""

_SCORE = """count(*) AS total_checks, count(*) FILTER (WHERE check_passed) AS checks_passed,
       count(*) FILTER (WHERE NOT check_passed AND severity = 'Error') AS hard_failures,
       CAST(CAST((2 * 1000 * count(*) FILTER (WHERE check_passed) + count(*))
                 // (2 * count(*)) AS DECIMAL(18,0)) / 10 AS DECIMAL(5,1)) AS pct_passed"""

DQ_SCORECARD_SQL = _LATEST_CHECKS + f"SELECT {_SCORE} FROM latest"

DQ_SCORECARD_HISTORY_SQL = f"""
SELECT load_batch_id, max(checked_at_utc) AS checked_at_utc, {_SCORE}
FROM check_results GROUP BY load_batch_id"""

STEP_DURATIONS_SQL = """
SELECT run_log_key, load_batch_id, pipeline_name, step_name, run_status,
       CAST(date_diff('second', date_trunc('second', started_at_utc),
                      date_trunc('second', ended_at_utc)) AS INTEGER) AS duration_seconds
FROM run_log"""

LOAD_RUN_AUDIT_SQL = """
SELECT load_batch_id, pipeline_name, count(*) AS steps,
       count(*) FILTER (WHERE run_status = 'Failed') AS failed_steps,
       CAST(sum(rows_read) AS BIGINT) AS rows_read, CAST(sum(rows_written) AS BIGINT) AS rows_written,
       min(started_at_utc) AS started_at,
       CASE WHEN count(*) FILTER (WHERE ended_at_utc IS NULL) = 0 THEN max(ended_at_utc) END
         AS ended_at,
       CASE WHEN count(*) FILTER (WHERE run_status = 'Failed') > 0 THEN 'Failed'
            ELSE 'Succeeded' END AS run_status
FROM run_log GROUP BY load_batch_id, pipeline_name"""

_LATEST_SCORES = """
latest_scores AS (
  SELECT * FROM score_history WHERE model_run_id =
    (SELECT arg_max(model_run_id, (scored_at_utc, risk_score_key)) FROM score_history)),
outcomes AS (
  SELECT o.student_id, o.outcome_status, o.is_dropout, p.program_name
  FROM fact_student_outcome o LEFT JOIN dim_program p USING (program_key))"""

RISK_TIER_DISTRIBUTION_SQL = """
SELECT risk_tier, count(*) AS students FROM score_history WHERE model_run_id =
  (SELECT arg_max(model_run_id, (scored_at_utc, risk_score_key)) FROM score_history)
GROUP BY risk_tier"""

STUDENT_RISK_LATEST_SQL = WAREHOUSE_CTES + "," + _LATEST_SCORES + """
SELECT l.student_id, o.program_name, l.predicted_probability AS dropout_probability, l.risk_tier,
       l.predicted_class AS predicted_dropout, o.is_dropout AS actual_dropout,
       o.outcome_status AS actual_outcome, l.scored_at_utc AS score_generated_at, l.model_version
FROM latest_scores l JOIN dim_student s ON s.student_key <> -1 AND s.student_id = l.student_id
LEFT JOIN outcomes o ON o.student_id = l.student_id"""

PROGRAM_RISK_VS_ACTUAL_SQL = WAREHOUSE_CTES + "," + _LATEST_SCORES + """
SELECT o.program_name, count(*) AS scored_students,
       avg(CAST(l.predicted_probability AS DOUBLE)) AS mean_probability,
       CAST(sum(o.is_dropout) AS BIGINT) AS actual_dropouts,
       CASE WHEN count(o.outcome_status) > 0
            THEN CAST(sum(o.is_dropout) AS DOUBLE) / count(o.outcome_status) END AS actual_rate
FROM latest_scores l JOIN dim_student s ON s.student_key <> -1 AND s.student_id = l.student_id
JOIN outcomes o ON o.student_id = l.student_id
WHERE o.program_name IS NOT NULL AND o.program_name <> 'Unknown'
GROUP BY o.program_name"""

_LABELLED = """,
labelled AS (
  SELECT h.model_run_id, h.predicted_probability, h.predicted_class,
         CASE WHEN o.outcome_status = 'Dropout' THEN 1 ELSE 0 END AS actual
  FROM score_history h JOIN fact_student_outcome o ON o.student_id = h.student_id
  WHERE o.outcome_status IN ('Dropout', 'Graduate'))"""

CLASSIFICATION_METRICS_SQL = WAREHOUSE_CTES + _LABELLED + """
SELECT model_run_id, tp, fp, tn, fn,
       CAST(tp + tn AS DOUBLE) / (tp + fp + tn + fn) AS accuracy,
       COALESCE(CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0), 0) AS precision,
       COALESCE(CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0), 0) AS recall,
       COALESCE(2 * p * r / NULLIF(p + r, 0), 0) AS f1
FROM (SELECT *, COALESCE(CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0), 0) AS p,
             COALESCE(CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0), 0) AS r
      FROM (SELECT model_run_id,
                   count(*) FILTER (WHERE predicted_class = 1 AND actual = 1) AS tp,
                   count(*) FILTER (WHERE predicted_class = 1 AND actual = 0) AS fp,
                   count(*) FILTER (WHERE predicted_class = 0 AND actual = 0) AS tn,
                   count(*) FILTER (WHERE predicted_class = 0 AND actual = 1) AS fn
            FROM labelled GROUP BY model_run_id))"""

ROC_AUC_SQL = WAREHOUSE_CTES + _LABELLED + """
SELECT model_run_id,
       CAST(sum(pos * (neg_below + 0.5 * neg)) AS DOUBLE) / (sum(pos) * sum(neg)) AS auc,
       CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives
FROM (SELECT *, COALESCE(sum(neg) OVER (PARTITION BY model_run_id ORDER BY predicted_probability
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
      FROM (SELECT model_run_id, predicted_probability,
                   count(*) FILTER (WHERE actual = 1) AS pos,
                   count(*) FILTER (WHERE actual = 0) AS neg
            FROM labelled GROUP BY model_run_id, predicted_probability))
GROUP BY model_run_id HAVING sum(pos) > 0 AND sum(neg) > 0"""
