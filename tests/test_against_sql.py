"""Every job with reference SQL must return exactly the SQL's rows, on the regular
tables and on the small tables with nulls, repeated rows and repeated keys."""

import pytest

from starhouse import jobs
from starhouse.plans import features_sql as fs
from starhouse.plans import history_sql as hs
from starhouse.plans import members_sql as ms
from starhouse.plans import quality_sql as qs
from starhouse.plans import reports_sql as rs
from starhouse.plans import stewardship_sql as ss
from starhouse.plans import warehouse_sql as ws
from tests.compare import diff, duckdb_rows

CASES = {
    "load_dim_donor": ws.LOAD_DIM_DONOR_SQL,
    "load_dim_department": ws.LOAD_DIM_DEPARTMENT_SQL,
    "load_dim_employee": ws.LOAD_DIM_EMPLOYEE_SQL,
    "load_dim_program": ws.LOAD_DIM_PROGRAM_SQL,
    "load_dim_student": ws.LOAD_DIM_STUDENT_SQL,
    "load_fact_student_term": ws.LOAD_FACT_STUDENT_TERM_SQL,
    "load_fact_student_outcome": ws.LOAD_FACT_STUDENT_OUTCOME_SQL,
    "load_fact_donation": ws.LOAD_FACT_DONATION_SQL,
    "load_fact_staff_hours": ws.LOAD_FACT_STAFF_HOURS_SQL,
    "table_row_counts": ws.TABLE_ROW_COUNTS_SQL,
    "unknown_member_counts": ws.UNKNOWN_MEMBER_COUNTS_SQL,
    "calendar_view": rs.CALENDAR_VIEW_SQL,
    "calendar_coverage": rs.CALENDAR_COVERAGE_SQL,
    "student_summary": rs.STUDENT_SUMMARY_SQL,
    "dropout_rate_by_program": rs.DROPOUT_RATE_BY_PROGRAM_SQL,
    "donations_by_fiscal_year": rs.DONATIONS_BY_FISCAL_YEAR_SQL,
    "donor_reach_by_fiscal_year": rs.DONOR_REACH_BY_FISCAL_YEAR_SQL,
    "donations_by_fiscal_year_clean": rs.DONATIONS_BY_FISCAL_YEAR_CLEAN_SQL,
    "giving_by_campaign_fiscal_year": rs.GIVING_BY_CAMPAIGN_FISCAL_YEAR_SQL,
    "donation_exclusions": rs.DONATION_EXCLUSIONS_SQL,
    "donation_reconciliation": rs.DONATION_RECONCILIATION_SQL,
    "donor_giving_summary": rs.DONOR_GIVING_SUMMARY_SQL,
    "top_donors": rs.TOP_DONORS_SQL,
    "donor_lifecycle_by_region": rs.DONOR_LIFECYCLE_BY_REGION_SQL,
    "donor_retention_by_fiscal_year": rs.DONOR_RETENTION_BY_FISCAL_YEAR_SQL,
    "staff_hours_by_department": rs.STAFF_HOURS_BY_DEPARTMENT_SQL,
    "row_count_reconciliation_student": qs.ROW_COUNT_RECONCILIATION_STUDENT_SQL,
    "row_count_reconciliation_donor": qs.ROW_COUNT_RECONCILIATION_DONOR_SQL,
    "row_count_reconciliation_employee": qs.ROW_COUNT_RECONCILIATION_EMPLOYEE_SQL,
    "row_count_reconciliation_donation": qs.ROW_COUNT_RECONCILIATION_DONATION_SQL,
    "null_check_donation_amount": qs.NULL_CHECK_DONATION_AMOUNT_SQL,
    "null_check_donor_email": qs.NULL_CHECK_DONOR_EMAIL_SQL,
    "duplicate_donation_id_source": qs.DUPLICATE_DONATION_ID_SOURCE_SQL,
    "orphaned_donation_donor_fk": qs.ORPHANED_DONATION_DONOR_FK_SQL,
    "orphaned_staff_hours_employee_fk": qs.ORPHANED_STAFF_HOURS_EMPLOYEE_FK_SQL,
    "donation_amount_outliers": qs.DONATION_AMOUNT_OUTLIERS_SQL,
    "student_age_range_check": qs.STUDENT_AGE_RANGE_CHECK_SQL,
    "staff_hours_range_check": qs.STAFF_HOURS_RANGE_CHECK_SQL,
    "staging_freshness_student": qs.STAGING_FRESHNESS_STUDENT_SQL,
    "data_quality_latest": hs.DATA_QUALITY_LATEST_SQL,
    "dq_report": hs.DQ_REPORT_SQL,
    "dq_scorecard": hs.DQ_SCORECARD_SQL,
    "dq_scorecard_history": hs.DQ_SCORECARD_HISTORY_SQL,
    "step_durations": hs.STEP_DURATIONS_SQL,
    "load_run_audit": hs.LOAD_RUN_AUDIT_SQL,
    "risk_tier_distribution": hs.RISK_TIER_DISTRIBUTION_SQL,
    "student_risk_latest": hs.STUDENT_RISK_LATEST_SQL,
    "program_risk_vs_actual": hs.PROGRAM_RISK_VS_ACTUAL_SQL,
    "classification_metrics": hs.CLASSIFICATION_METRICS_SQL,
    "roc_auc": hs.ROC_AUC_SQL,
    "student_risk_features": fs.STUDENT_RISK_FEATURES_SQL,
    "labelled_features": fs.LABELLED_FEATURES_SQL,
    "student_risk_training": fs.STUDENT_RISK_TRAINING_SQL,
    "label_distribution": fs.LABEL_DISTRIBUTION_SQL,
    "feature_coverage": fs.FEATURE_COVERAGE_SQL,
    "recurring_giving_share": ms.RECURRING_GIVING_SHARE_SQL,
    "giving_restatements_by_run": ms.GIVING_RESTATEMENTS_BY_RUN_SQL,
    "member_load_times": ms.MEMBER_LOAD_TIMES_SQL,
    "missing_timesheets": ms.MISSING_TIMESHEETS_SQL,
    "risk_tier_changes": ms.RISK_TIER_CHANGES_SQL,
    "risk_fairness_by_group": ms.RISK_FAIRNESS_BY_GROUP_SQL,
    "check_text_lengths": ss.CHECK_TEXT_LENGTHS_SQL,
    "label_variants": ss.LABEL_VARIANTS_SQL,
    "unreadable_values": ss.UNREADABLE_VALUES_SQL,
    "donor_households": ss.DONOR_HOUSEHOLDS_SQL,
    "member_history": ss.MEMBER_HISTORY_SQL,
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder_name, name):
    import os
    folder = os.path.join(data_dir, folder_name)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(folder, CASES[name])
    assert df.columns == cols
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem


def test_stand_in_scores_match_sql_apart_from_the_fresh_run_id(spark, sf001, tmp_path):
    df = jobs.write_risk_scores(spark, sf001, history=str(tmp_path)).drop("model_run_id")
    cols, expected = duckdb_rows(sf001, fs.WRITE_RISK_SCORES_SQL)
    assert df.columns == cols
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem
