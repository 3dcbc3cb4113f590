"""Plan shape: pruned scans, no Python UDFs, pushed filters, one pass per table."""

from starhouse import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_on_the_jvm(spark, sf001):
    for name in ("donations_by_fiscal_year", "donor_giving_summary", "student_summary",
                 "staff_hours_by_department", "run_quality_checks", "roc_auc",
                 "student_risk_features"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def _scans(df):
    """(read columns, pushed filters) of every Parquet scan in the physical plan."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    out = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "FileSourceScanExec":
            out.append((list(leaf.requiredSchema().fieldNames()), leaf.dataFilters().toString()))
    return out


def test_history_scans_prune_columns_and_push_filters(spark, sf001):
    [(columns, _)] = _scans(jobs.step_durations(spark, sf001))
    assert sorted(columns) == sorted(["run_log_key", "load_batch_id", "pipeline_name",
                                      "step_name", "started_at_utc", "ended_at_utc",
                                      "run_status"])
    staged = jobs.feeds(spark, sf001).student.filter("load_batch_id = 'x'").select("student_id")
    [(columns, filters)] = _scans(staged)
    assert sorted(columns) == ["load_batch_id", "student_id"]
    assert "load_batch_id" in filters and "= x" in filters


def test_quality_battery_scans_each_table_once(spark, sf001):
    from starhouse.plans import quality as qc
    wh = jobs.warehouse(spark, sf001)
    battery = qc.run_quality_checks(wh, qc.staging_for(jobs.feeds(spark, sf001)), "run")
    # four staged feeds, three dimensions and two facts: one scan each
    assert len(_scans(battery)) == 9


def test_reports_read_only_the_fact_columns_they_use(spark, sf001):
    scans = _scans(jobs.donations_by_fiscal_year(spark, sf001))
    fact = [cols for cols, _ in scans if "amount" in cols]
    assert [sorted(c) for c in fact] == [["amount", "date_key", "donor_key"]]
    scans = _scans(jobs.donation_reconciliation(spark, sf001))
    assert [sorted(c) for c, _ in scans] == [["amount", "date_key"]]
