"""Whole jobs on the table folders: history appends, replay, recovery, the risk model."""

import os

import pytest
from pyspark.sql import functions as F

from starhouse import jobs
from starhouse.plans import model as mdl


@pytest.fixture(scope="module")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_quality_battery_appends_to_history(spark, sf0001, tmp_path):
    first = jobs.run_quality_checks(spark, sf0001, history=str(tmp_path))
    jobs.run_quality_checks(spark, sf0001, history=str(tmp_path))
    assert first.count() == 13
    assert first.select("load_batch_id", "checked_at_utc").distinct().count() == 1
    history = spark.read.parquet(f"{tmp_path}/check_results")
    # each battery is stored under an id of its own, and so is the duplicate count before it
    sizes = [r["count"] for r in history.groupBy("load_batch_id").count().collect()]
    assert sorted(sizes) == [1, 1, 13, 13]
    assert history.select("dq_result_key").distinct().count() == 28


def test_replay_counts_never_fall_and_end_at_the_final_counts(spark, sf0001):
    replay = jobs.replay_feed_batches(spark, sf0001).collect()
    final = {r.table_name: r.row_count for r in jobs.table_row_counts(spark, sf0001).collect()}
    by_table = {}
    for r in sorted(replay, key=lambda r: r.batch_number):
        by_table.setdefault(r.table_name, []).append(r.row_count)
    assert set(by_table) == set(final)
    for name, counts in by_table.items():
        assert counts == sorted(counts), name
        assert counts[-1] == final[name], name
    assert max(r.batch_number for r in replay) == 6


def test_stopped_refresh_reruns_to_the_clean_result(spark, sf0001, tmp_path):
    rows = jobs.resume_after_failed_batch(spark, sf0001, root=str(tmp_path)).collect()
    assert len(rows) == 10 and all(r.identical for r in rows)
    history = spark.read.parquet(f"{tmp_path}/check_results")
    assert history.filter("check_name <> 'duplicate_donation_id'").count() == 13
    stops = spark.read.parquet(f"{tmp_path}/run_log").filter("run_status = 'Failed'").collect()
    assert [r.step_name for r in stops] == ["load_warehouse"]


def test_risk_job_scores_every_student_and_logs_each_step(spark, sf0001, tmp_path):
    scores = jobs.train_and_score_risk(spark, sf0001, run_id="run-a", root=str(tmp_path))
    features = jobs.student_risk_features(spark, sf0001)
    assert sorted(r.student_id for r in scores.collect()) == \
        sorted(r.student_id for r in features.collect())
    p = F.col("predicted_probability")
    assert scores.filter(F.col("model_version") != "v2").count() == 0
    assert scores.filter((p < 0) | (p > 1)).count() == 0
    steps = [r.step_name for r in spark.read.parquet(f"{tmp_path}/run_log")
             .orderBy("run_log_key").collect()]
    assert steps == ["load_training", "load_scoring", "train_models", "score_students",
                     "write_scores"]


def test_selected_model_clears_the_auc_floor(spark, sf001):
    comparison = {r.model_algorithm: r for r in jobs.select_model(spark, sf001).collect()}
    assert set(comparison) == {mdl.LOGISTIC, mdl.BOOSTED}
    assert sum(r.selected for r in comparison.values()) == 1
    chosen = next(r for r in comparison.values() if r.selected)
    other = next(r for r in comparison.values() if not r.selected)
    assert chosen.auc >= other.auc
    assert jobs.student_risk_training(spark, sf001).count() >= 1000
    assert chosen.auc >= 0.70
    scores = jobs.score_students(spark, sf001)
    assert scores.filter((F.col("probability") >= 0.5) != (F.col("predicted_class") == 1)
                         ).count() == 0


def test_approximate_donor_counts_stay_within_five_percent(spark, sf001):
    exact = {r.fiscal_year: r for r in jobs.donations_by_fiscal_year(spark, sf001).collect()}
    approx = {r.fiscal_year: r for r in
              jobs.approx_unique_donors_by_fiscal_year(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for year, row in approx.items():
        assert row.gift_count == exact[year].gift_count
        truth = exact[year].unique_donor_count
        assert abs(row.unique_donor_count_approx - truth) <= 0.05 * truth


def test_program_lookup_is_idempotent_and_equals_the_program_dimension(spark, sf0001):
    from starhouse.plans import dimensions as dims
    from starhouse.plans.batches import tag_batches
    applied = jobs.apply_program_lookup(spark, sf0001)
    rows = [(r.program_code, r.program_name, r.program_area) for r in applied.collect()]
    dim = jobs.load_dim_program(spark, sf0001).filter(F.col("program_code").isNotNull())
    assert sorted(rows, key=str) == sorted(map(tuple, dim.collect()), key=str)
    assert [r[1] for r in rows] == sorted(r[1] for r in rows)   # listed by program_name
    f = jobs.feeds(spark, sf0001)
    codes = dims.load_dim_program(None, tag_batches(f).student, None)
    once = dims.apply_program_lookup(codes, f.course_lookup).checkpoint(eager=True)
    twice = dims.apply_program_lookup(once, f.course_lookup)
    cols = ["program_key", "program_code", "program_name", "program_area"]
    assert sorted(map(tuple, once.select(*cols).collect()), key=str) == \
        sorted(map(tuple, twice.select(*cols).collect()), key=str)


def test_a_stored_model_scores_a_new_session_without_fitting(spark, sf0001, tmp_path):
    from starhouse.plans.stored_model import store_best_model, stored_model
    training = jobs.student_risk_training(spark, sf0001)
    features = jobs.student_risk_features(spark, sf0001)
    assert not store_best_model(training.filter("is_dropout = 1"), str(tmp_path), "run0")
    for run, trees in (("run1", 2), ("run2", 4)):
        assert store_best_model(training, str(tmp_path), run, trees=trees)
    other = spark.newSession()
    first, again = ({r.student_id: r.probability for r in mdl.score_students(stored_model(other, str(tmp_path), n), features).collect()}
                    for n in (2, None))
    assert first == again and len(first) == features.count() and len(set(first.values())) > 2
    fitted = mdl.fit_candidates(mdl.split_training(training), 4)
    direct = {r.student_id: r.probability for r in mdl.score_students(fitted, features).collect()}
    assert max(abs(direct[s] - p) for s, p in first.items()) < 1e-9


def test_students_are_scored_by_the_model_from_before_the_newest_run(spark, sf0001):
    scores = jobs.score_with_stored_model(spark, sf0001)
    rows = scores.collect()
    assert scores.columns == ["student_id", "probability", "predicted_class", "risk_tier"]
    assert len(rows) == jobs.student_risk_features(spark, sf0001).count()
    assert all(0 <= r.probability <= 1 and r.predicted_class == (r.probability >= 0.5) for r in rows)
