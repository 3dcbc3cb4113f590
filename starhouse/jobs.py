"""Runnable jobs: each takes a session and the folder holding the source tables.

The folder holds the five feeds, the course lookup and the history tables as Parquet
(``<name>.parquet``). The warehouse built from a folder, and the models fitted on it,
are kept for the life of the session, so a series of reports builds them once.
Durable outputs go to fresh folders under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.plans import donor_reach as reach
from starhouse.plans import features as feats
from starhouse.plans import giving
from starhouse.plans import history as hist
from starhouse.plans import members
from starhouse.plans import model as mdl
from starhouse.plans import published as pub
from starhouse.plans import quality as qc
from starhouse.plans import refresh as rf
from starhouse.plans import reports as rpt
from starhouse.plans import stewardship
from starhouse.plans.batches import batch_order_of, run_orders, tag_batches
from starhouse.plans.views import register_report_views, view_sizes
from starhouse.plans.warehouse import Warehouse, load_warehouse
from starhouse.session import apply_job_settings, checkpoint_root, new_output_dir
from starhouse.sources.feeds import HISTORY_TABLES, Feeds, read_table
from starhouse.sources.runs import read_runs

DEFAULT_AS_OF = rpt.DEFAULT_AS_OF
DEFAULT_NOW = qc.DEFAULT_NOW

_warehouses: dict = {}
_candidates: dict = {}
_feeds: dict = {}


def _session_key(spark: SparkSession, folder: str, *extra) -> tuple:
    return (spark.sparkContext.applicationId, os.path.abspath(folder), *extra)


def feeds(spark: SparkSession, folder: str) -> Feeds:
    """The folder's feeds, read once per session (the reads are lazy plans)."""
    key = _session_key(spark, folder)
    if key not in _feeds:
        apply_job_settings(spark)
        _feeds[key] = Feeds.read(spark, folder)
    return _feeds[key]


def warehouse(spark: SparkSession, folder: str, batch_id: str | None = None) -> Warehouse:
    """The warehouse after every run up to ``batch_id`` (default: all runs)."""
    key = _session_key(spark, folder, batch_id)
    if key not in _warehouses:
        f = feeds(spark, folder)
        through = batch_order_of(f, batch_id) if batch_id is not None else None
        _warehouses[key] = load_warehouse(spark, f, through=through)
    return _warehouses[key]


# Loads ------------------------------------------------------------------------------
def load_dim_donor(spark, folder):
    return pub.dim_donor(warehouse(spark, folder))


def load_dim_department(spark, folder):
    return pub.dim_department(warehouse(spark, folder))


def load_dim_employee(spark, folder):
    return pub.dim_employee(warehouse(spark, folder))


def load_dim_program(spark, folder):
    return pub.dim_program(warehouse(spark, folder))


def load_dim_student(spark, folder):
    return pub.dim_student(warehouse(spark, folder))


def load_fact_student_term(spark, folder):
    return pub.fact_student_term(warehouse(spark, folder))


def load_fact_student_outcome(spark, folder):
    return pub.fact_student_outcome(warehouse(spark, folder))


def load_fact_donation(spark, folder):
    return pub.fact_donation(warehouse(spark, folder))


def load_fact_staff_hours(spark, folder):
    return pub.fact_staff_hours(warehouse(spark, folder))


def build_dim_date(spark, folder):
    return warehouse(spark, folder).dim_date


# Reports ----------------------------------------------------------------------------
def calendar_view(spark, folder):
    return rpt.calendar_view(warehouse(spark, folder))


def calendar_coverage(spark, folder):
    return rpt.calendar_coverage(warehouse(spark, folder))


def student_summary(spark, folder):
    return rpt.student_summary(warehouse(spark, folder))


def dropout_rate_by_program(spark, folder):
    return rpt.dropout_rate_by_program(warehouse(spark, folder))


def donations_by_fiscal_year(spark, folder):
    return rpt.donations_by_fiscal_year(warehouse(spark, folder))


def donor_reach_by_fiscal_year(spark, folder):
    return reach.donor_reach_by_fiscal_year(warehouse(spark, folder))


def donations_by_fiscal_year_clean(spark, folder):
    return rpt.donations_by_fiscal_year_clean(warehouse(spark, folder))


def giving_by_campaign_fiscal_year(spark, folder):
    return rpt.giving_by_campaign_fiscal_year(warehouse(spark, folder))


def approx_unique_donors_by_fiscal_year(spark, folder):
    return rpt.approx_unique_donors_by_fiscal_year(warehouse(spark, folder))


def donation_exclusions(spark, folder):
    return rpt.donation_exclusions(warehouse(spark, folder))


def donation_reconciliation(spark, folder):
    return rpt.donation_reconciliation(warehouse(spark, folder))


def donor_giving_summary(spark, folder, as_of: dt.date = DEFAULT_AS_OF):
    return rpt.donor_giving_summary(warehouse(spark, folder), as_of)


def top_donors(spark, folder):
    return rpt.top_donors(warehouse(spark, folder))


def donor_lifecycle_by_region(spark, folder):
    return rpt.donor_lifecycle_by_region(warehouse(spark, folder))


def donor_retention_by_fiscal_year(spark, folder):
    return rpt.donor_retention_by_fiscal_year(warehouse(spark, folder))


def recurring_giving_share(spark, folder):
    return giving.recurring_giving_share(warehouse(spark, folder))


def giving_restatements_by_run(spark, folder):
    return giving.giving_restatements_by_run(tag_batches(feeds(spark, folder)).donation)


def member_load_times(spark, folder):
    return members.member_load_times(warehouse(spark, folder))


def missing_timesheets(spark, folder, as_of: dt.date = DEFAULT_AS_OF, weeks: int = 104):
    return members.missing_timesheets(warehouse(spark, folder), as_of, weeks)


def staff_hours_by_department(spark, folder):
    return rpt.staff_hours_by_department(warehouse(spark, folder))


def table_row_counts(spark, folder):
    return rpt.table_row_counts(warehouse(spark, folder))


def load_rejections(spark, folder):
    """Runs refused per table because a key repeated in them (empty when none)."""
    from starhouse.plans.warehouse import load_rejections as rejections
    return rejections(warehouse(spark, folder))


def unknown_member_counts(spark, folder):
    return rpt.unknown_member_counts(warehouse(spark, folder))


# Quality ----------------------------------------------------------------------------
def quality_check(spark, folder, name: str, batch_id: str | None = None,
                  now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """One check of the battery for a run (default: the newest)."""
    f = feeds(spark, folder)
    return qc.run_checks(warehouse(spark, folder, batch_id), qc.staging_for(f, batch_id),
                         now, [name])


def row_count_reconciliation_student(spark, folder):
    return quality_check(spark, folder, "row_count_reconciliation_student")


def row_count_reconciliation_donor(spark, folder):
    return quality_check(spark, folder, "row_count_reconciliation_donor")


def row_count_reconciliation_employee(spark, folder):
    return quality_check(spark, folder, "row_count_reconciliation_employee")


def row_count_reconciliation_donation(spark, folder):
    return quality_check(spark, folder, "row_count_reconciliation_donation")


def null_check_donation_amount(spark, folder):
    return quality_check(spark, folder, "null_check_donation_amount")


def null_check_donor_email(spark, folder):
    return quality_check(spark, folder, "null_check_donor_email")


def duplicate_donation_id_source(spark, folder):
    return quality_check(spark, folder, "duplicate_donation_id_source")


def orphaned_donation_donor_fk(spark, folder):
    return quality_check(spark, folder, "orphaned_donation_donor_fk")


def orphaned_staff_hours_employee_fk(spark, folder):
    return quality_check(spark, folder, "orphaned_staff_hours_employee_fk")


def donation_amount_outliers(spark, folder):
    return quality_check(spark, folder, "donation_amount_outliers")


def student_age_range_check(spark, folder):
    return quality_check(spark, folder, "student_age_range_check")


def staff_hours_range_check(spark, folder):
    return quality_check(spark, folder, "staff_hours_range_check")


def staging_freshness_student(spark, folder):
    return quality_check(spark, folder, "staging_freshness_student")


def history_root(spark: SparkSession) -> str:
    """Where appended history (quality results, scores, run log) is kept by default."""
    return f"{checkpoint_root(spark)}/starhouse-history"


def duplicate_donation_id(spark, folder, batch_id: str | None = None,
                          log_batch_id: str | None = None, history: str | None = None):
    """Repeated gift ids in a run's staged rows (default: the newest), appended to the
    quality history under an id of its own."""
    row = qc.duplicate_donation_id(qc.staging_for(feeds(spark, folder), batch_id),
                                   log_batch_id or str(uuid.uuid4())).checkpoint(eager=True)
    rf.append_check_results(row, f"{history or history_root(spark)}/check_results")
    return row.drop("checked_at_utc")


def run_quality_checks(spark, folder, batch_id: str | None = None,
                       now: dt.datetime = DEFAULT_NOW, fail_on_error: bool = False,
                       history: str | None = None, run_id: str | None = None):
    """The 13-check battery for the run ``run_id`` (default: each feed's newest), appended to
    the quality history under ``batch_id`` (default: a new id); returns its rows."""
    rows = rf.store_battery(
        warehouse(spark, folder, run_id), qc.staging_for(feeds(spark, folder), run_id),
        batch_id or str(uuid.uuid4()), now, f"{history or history_root(spark)}/check_results")
    if fail_on_error:
        qc.require_passed(rows)
    return rows


# History reports --------------------------------------------------------------------
def data_quality_latest(spark, folder):
    return hist.data_quality_latest(read_table(spark, folder, "check_results"))


def dq_report(spark, folder):
    return hist.dq_report(read_table(spark, folder, "check_results"))


def dq_scorecard(spark, folder):
    return hist.dq_scorecard(read_table(spark, folder, "check_results"))


def dq_scorecard_history(spark, folder):
    return hist.dq_scorecard_history(read_table(spark, folder, "check_results"))


def step_durations(spark, folder):
    return hist.step_durations(read_table(spark, folder, "run_log"))


def load_run_audit(spark, folder):
    return hist.load_run_audit(read_table(spark, folder, "run_log"))


def student_risk_latest(spark, folder):
    return hist.student_risk_latest(read_table(spark, folder, "score_history"),
                                    warehouse(spark, folder))


def risk_tier_distribution(spark, folder):
    return hist.risk_tier_distribution(read_table(spark, folder, "score_history"))


def risk_tier_changes(spark, folder):
    return hist.risk_tier_changes(read_table(spark, folder, "score_history"))


def risk_fairness_by_group(spark, folder):
    return hist.risk_fairness_by_group(read_table(spark, folder, "score_history"),
                                       warehouse(spark, folder))


def program_risk_vs_actual(spark, folder):
    return hist.program_risk_vs_actual(read_table(spark, folder, "score_history"),
                                       warehouse(spark, folder))


def classification_metrics(spark, folder):
    from starhouse.operators.metrics import confusion_metrics
    scored = hist.labelled_scores(read_table(spark, folder, "score_history"),
                                  warehouse(spark, folder))
    return confusion_metrics(scored.withColumnRenamed("predicted_class", "predicted"),
                             ["model_run_id"])


def roc_auc(spark, folder):
    from starhouse.operators.metrics import roc_auc_by_group
    scored = hist.labelled_scores(read_table(spark, folder, "score_history"),
                                  warehouse(spark, folder))
    return roc_auc_by_group(scored, ["model_run_id"], score="predicted_probability")


# Features and model -----------------------------------------------------------------
def student_risk_features(spark, folder):
    return feats.student_risk_features(warehouse(spark, folder))


def labelled_features(spark, folder):
    return feats.labelled_features(warehouse(spark, folder))


def student_risk_training(spark, folder):
    return feats.student_risk_training(warehouse(spark, folder))


def label_distribution(spark, folder):
    return feats.label_distribution(feats.labelled_features(warehouse(spark, folder)))


def feature_coverage(spark, folder):
    wh = warehouse(spark, folder)
    return feats.feature_coverage(feats.student_risk_features(wh),
                                  feats.student_risk_training(wh))


def _split(spark, folder, seed: int = mdl.SEED) -> DataFrame:
    key = _session_key(spark, folder, "split", seed)
    if key not in _candidates:
        training = feats.student_risk_training(warehouse(spark, folder))
        _candidates[key] = mdl.split_training(training, seed).checkpoint(eager=True)
    return _candidates[key]


def stratified_split(spark, folder):
    return _split(spark, folder).select("student_id", "is_dropout", "split")


def standardize_features(spark, folder):
    train = _split(spark, folder).filter(F.col("split") == "train")
    return mdl.fit_scaler(train)


def candidate(spark, folder, name: str, trees: int = mdl.TREES) -> mdl.Candidate:
    key = _session_key(spark, folder, name, trees)
    if key not in _candidates:
        _candidates[key] = mdl.fit_candidate(_split(spark, folder), name, trees)
    return _candidates[key]


def candidates(spark, folder, trees: int = mdl.TREES) -> mdl.Candidates:
    return mdl.Candidates({name: candidate(spark, folder, name, trees)
                           for name in (mdl.LOGISTIC, mdl.BOOSTED)})


def train_logistic_model(spark, folder):
    model = candidate(spark, folder, mdl.LOGISTIC).model
    rows = [(f, float(v)) for f, v in zip(mdl.FEATURES, model.coefficients.toArray().tolist())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def train_boosted_trees(spark, folder):
    fitted = candidate(spark, folder, mdl.BOOSTED)
    return spark.createDataFrame(
        [(mdl.BOOSTED, fitted.model.getNumTrees, mdl.TREE_DEPTH, fitted.metrics["auc"])],
        "model_algorithm string, n_trees int, max_depth int, test_auc double")


def select_model(spark, folder):
    return candidates(spark, folder).comparison(spark)


def score_students(spark, folder):
    wh = warehouse(spark, folder)
    return mdl.score_students(candidates(spark, folder), feats.student_risk_features(wh))


def write_risk_scores(spark, folder, run_id: str | None = None,
                      now: dt.datetime = DEFAULT_NOW, algorithm: str = mdl.LOGISTIC,
                      history: str | None = None):
    """Score rows from a stand-in probability per student ((digits of the id) mod 10007
    / 10007): class and tier first, then the rounded probability; validated and
    appended to the score history. Returns the stored rows of this run."""
    from starhouse.plans.risk_job import append_scores
    run_id = run_id or f"stand-in-{uuid.uuid4()}"
    features = feats.student_risk_features(warehouse(spark, folder))
    scored = features.select("student_id", mdl.stand_in_probability().alias("probability"))
    rows = mdl.score_rows(scored, run_id, algorithm, now)
    path = f"{history or history_root(spark)}/score_history"
    append_scores(rows, path)
    return read_runs(spark, path, "model_run_id").filter(F.col("model_run_id") == run_id).select(
        *mdl.SCORE_COLUMNS)


def score_with_stored_model(spark, folder, root: str | None = None):
    """Scores of every student by the model that was stored before the newest student run.

    The model is fitted on the warehouse without that run and stored under ``root``; the
    scores come from the stored files. No rows if there was nothing to learn from.
    """
    from starhouse.plans.stored_model import store_best_model, stored_model
    f = feeds(spark, folder)
    newest = f.student.agg(F.max_by("load_batch_id", F.struct("loaded_at_utc", "load_batch_id"))).first()[0]
    runs = run_orders(f)
    earlier = [run for _, run in runs[:[run for _, run in runs].index(newest)]] if newest else []
    features = feats.student_risk_features(warehouse(spark, folder))
    root = root or new_output_dir(spark, "models")
    training = feats.student_risk_training(warehouse(spark, folder, earlier[-1])) if earlier else None
    if training is None or not store_best_model(training, root, earlier[-1]):
        return features.select("student_id", F.lit(0.0).alias("probability"), F.lit(0).cast("tinyint").alias("predicted_class"),
                               F.lit("").alias("risk_tier")).limit(0)
    return mdl.score_students(stored_model(spark, root), features)


# Operations -------------------------------------------------------------------------
def validate_warehouse(spark, folder):
    from starhouse.plans.validation import validate_warehouse as check
    return check(warehouse(spark, folder))


def defect_profile(spark, folder):
    from starhouse.plans.defects import defect_profile as profile
    return profile(feeds(spark, folder))


def apply_program_lookup(spark, folder):
    """The lookup applied to the code-only program dimension, with a changed flag."""
    from starhouse.plans import dimensions as dims
    f = feeds(spark, folder)
    tagged = tag_batches(f)
    codes_only = dims.load_dim_program(None, tagged.student, None).checkpoint(eager=True)
    named = dims.apply_program_lookup(codes_only, f.course_lookup)
    before = codes_only.select("program_key", F.col("program_name").alias("_n0"),
                               F.col("program_area").alias("_a0"))
    out = named.join(before, "program_key", "left").select(
        "program_code", "program_name", "program_area",
        (~F.col("program_name").eqNullSafe(F.col("_n0"))
         | ~F.col("program_area").eqNullSafe(F.col("_a0"))).alias("changed"))
    return out.orderBy("program_name", "program_code")


def load_staging_batch(spark, folder, batch_id: str | None = None, root: str | None = None):
    """Stage one run's five feeds (default: the newest run), all or nothing, logging each
    feed's step; returns one row per feed."""
    from starhouse.sources.staging import load_staging_batch as stage
    f = feeds(spark, folder)
    return stage(spark, f, batch_id or run_orders(f)[-1][1],
                 root or new_output_dir(spark, "staging")).steps


def warehouse_refresh(spark, folder, root: str | None = None, now: dt.datetime = DEFAULT_NOW):
    """Refresh the newest run on top of the warehouse published under ``root``; returns the
    refresh's log rows. Where nothing is published yet, every earlier run is loaded first."""
    f = feeds(spark, folder)
    root = root or new_output_dir(spark, "refresh")
    *earlier, (_, newest) = run_orders(f)
    if earlier and rf.published_warehouse(spark, root) is None:
        before = rf.load_for_publishing(spark, f, root, through=earlier[-1][0])
        rf.publish_warehouse(before, root, earlier[-1][1])
    return rf.warehouse_refresh(spark, f, newest, root, now)


def replay_feed_batches(spark, folder):
    from starhouse.plans.replay import replay_feed_batches as replay
    return replay(spark, feeds(spark, folder))


def resume_after_failed_batch(spark, folder, root: str | None = None):
    """Stop the refresh of the newest run part-way, run it again, and compare the published
    tables with one clean load of every run."""
    f = feeds(spark, folder)
    return rf.resume_after_failed_batch(spark, f, root or new_output_dir(spark, "resume"),
                                        run_orders(f), clean=warehouse(spark, folder))


def back_out_run(spark, folder, batch_id: str | None = None, root: str | None = None):
    """Publish the warehouse without one run (default: the second-newest); returns the
    changes per table."""
    from starhouse.plans.backout import back_out_run as back_out
    f = feeds(spark, folder)
    return back_out(spark, f, batch_id or run_orders(f)[-2][1], warehouse(spark, folder),
                    root or new_output_dir(spark, "back-out"))


def publish_reporting_views(spark, folder):
    """Create or replace the twelve reporting views; returns each with its size."""
    names = register_report_views(warehouse(spark, folder), read_table(spark, folder, "check_results"),
                                  read_table(spark, folder, "score_history"))
    return view_sizes(spark, names)


def check_text_lengths(spark, folder):
    from starhouse.plans.validation import check_text_lengths as check
    return check(warehouse(spark, folder))


def label_variants(spark, folder):
    return stewardship.label_variants(feeds(spark, folder))


def unreadable_values(spark, folder):
    return stewardship.unreadable_values(feeds(spark, folder))


def donor_households(spark, folder):
    return stewardship.donor_households(feeds(spark, folder))


def member_history(spark, folder):
    return stewardship.member_history(feeds(spark, folder))


def validate_history_tables(spark, folder):
    from starhouse.plans.validation import validate_history_tables as check
    histories = {name: read_table(spark, folder, name) for name in HISTORY_TABLES}
    return check(histories, warehouse(spark, folder).dim_student)


def export_donor_summary_csv(spark, folder, as_of: dt.date = DEFAULT_AS_OF,
                             path: str | None = None):
    """Write the donor giving summary as a CSV folder and return what the files hold."""
    from starhouse.sources.export import export_csv, read_exported_csv
    summary = rpt.donor_giving_summary(warehouse(spark, folder), as_of)
    path = path or new_output_dir(spark, "export") + "/donor_giving_summary"
    export_csv(summary, path)
    return read_exported_csv(spark, path, summary.columns)


def train_and_score_risk(spark, folder, run_id: str | None = None,
                         now: dt.datetime = DEFAULT_NOW, root: str | None = None):
    """The whole model job; returns the scores it appended to the score history."""
    from starhouse.plans.risk_job import train_and_score
    run = train_and_score(spark, warehouse(spark, folder), run_id or str(uuid.uuid4()), now,
                          root or new_output_dir(spark, "risk"), lambda: candidates(spark, folder))
    return run.scores
