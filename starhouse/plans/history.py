"""Reports over the append-only history tables: quality results, job run log and
model score history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.measures import pass_fail, ratio, second_boundaries
from starhouse.plans.features import student_risk_features
from starhouse.plans.warehouse import Warehouse

SEVERITY_RANK = {"Error": 1, "Warning": 2}


def latest_run_rows(history: DataFrame, run_col: str, ts_col: str, key_col: str) -> DataFrame:
    """Every row of the run holding the newest timestamp (ties: the greatest key).

    The newest run is a scalar subquery, so of a history stored by run only its files are read.
    """
    newest = history.agg(F.max_by(run_col, F.struct(ts_col, key_col))).scalar()
    return history.filter(F.col(run_col) == newest)


def data_quality_latest(check_results: DataFrame) -> DataFrame:
    latest = latest_run_rows(check_results, "load_batch_id", "checked_at_utc", "dq_result_key")
    return latest.select("check_name", "check_category", "target_object", "severity",
                         "expected_value", "actual_value", "failed_row_count",
                         pass_fail("check_passed").alias("result"), "checked_at_utc")


def dq_report(check_results: DataFrame) -> DataFrame:
    """Latest batch as PASS/FAIL: Error first, then Warning, then others, then by name."""
    latest = latest_run_rows(check_results, "load_batch_id", "checked_at_utc", "dq_result_key")
    rank = F.coalesce(*[F.when(F.col("severity") == s, F.lit(r))
                        for s, r in SEVERITY_RANK.items()], F.lit(len(SEVERITY_RANK) + 1))
    order = Window.orderBy(rank, F.col("check_name"), F.col("dq_result_key"))
    return latest.select(
        F.row_number().over(order).cast("int").alias("row_order"), "check_name",
        "check_category", "severity", "expected_value", "actual_value", "failed_row_count",
        pass_fail("check_passed").alias("result")).orderBy("row_order")


def _scorecard(rows: DataFrame, keys: list[str]) -> DataFrame:
    passed = F.col("check_passed")
    agg = rows.groupBy(*keys).agg(
        *([F.max("checked_at_utc").alias("checked_at_utc")] if keys else []),
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(passed).alias("checks_passed"),
        F.count_if(~passed & (F.col("severity") == "Error")).alias("hard_failures"))
    return agg.withColumn("pct_passed", ratio("checks_passed", "total_checks", 1, 5, 100))


def dq_scorecard(check_results: DataFrame) -> DataFrame:
    latest = latest_run_rows(check_results, "load_batch_id", "checked_at_utc", "dq_result_key")
    return _scorecard(latest, [])


def dq_scorecard_history(check_results: DataFrame) -> DataFrame:
    return _scorecard(check_results, ["load_batch_id"]).select(
        "load_batch_id", "checked_at_utc", "total_checks", "checks_passed", "hard_failures",
        "pct_passed")


def step_durations(run_log: DataFrame) -> DataFrame:
    return run_log.select(
        "run_log_key", "load_batch_id", "pipeline_name", "step_name", "run_status",
        second_boundaries("started_at_utc", "ended_at_utc").cast("int")
        .alias("duration_seconds"))


def load_run_audit(run_log: DataFrame) -> DataFrame:
    """Per logged run and pipeline: steps, failures, row totals and whether it finished."""
    failed = F.count_if(F.col("run_status") == "Failed")
    return run_log.groupBy("load_batch_id", "pipeline_name").agg(
        F.count(F.lit(1)).alias("steps"),
        failed.alias("failed_steps"),
        F.sum("rows_read").cast("bigint").alias("rows_read"),
        F.sum("rows_written").cast("bigint").alias("rows_written"),
        F.min("started_at_utc").alias("started_at"),
        F.when(F.count_if(F.col("ended_at_utc").isNull()) == 0, F.max("ended_at_utc"))
        .alias("ended_at"),
        F.when(failed > 0, "Failed").otherwise("Succeeded").alias("run_status"))


def student_outcomes(wh: Warehouse) -> DataFrame:
    """student_id -> outcome_status, is_dropout and the outcome's program name."""
    programs = wh.dim_program.select("program_key", "program_name")
    students = wh.dim_student.filter(F.col("student_key") != -1).select(
        "student_key", "student_id")
    return (wh.fact_student_outcome.join(students, "student_key")
            .join(programs, "program_key", "left")
            .select("student_id", "outcome_status", "is_dropout", "program_name"))


def student_risk_latest(score_history: DataFrame, wh: Warehouse) -> DataFrame:
    """Scores of the newest model run for known students, with program and outcome."""
    latest = latest_run_rows(score_history, "model_run_id", "scored_at_utc", "risk_score_key")
    known = wh.dim_student.filter(F.col("student_key") != -1).select("student_id")
    rows = latest.join(known, "student_id").join(student_outcomes(wh), "student_id", "left")
    return rows.select(
        "student_id", "program_name",
        F.col("predicted_probability").alias("dropout_probability"), "risk_tier",
        F.col("predicted_class").alias("predicted_dropout"),
        F.col("is_dropout").alias("actual_dropout"),
        F.col("outcome_status").alias("actual_outcome"),
        F.col("scored_at_utc").alias("score_generated_at"), "model_version")


def risk_tier_distribution(score_history: DataFrame) -> DataFrame:
    latest = latest_run_rows(score_history, "model_run_id", "scored_at_utc", "risk_score_key")
    return latest.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("students"))


def program_risk_vs_actual(score_history: DataFrame, wh: Warehouse) -> DataFrame:
    rows = student_risk_latest(score_history, wh).filter(
        F.col("program_name").isNotNull() & (F.col("program_name") != "Unknown"))
    n_outcomes = F.count("actual_outcome")
    return rows.groupBy("program_name").agg(
        F.count(F.lit(1)).alias("scored_students"),
        F.avg(F.col("dropout_probability").cast("double")).alias("mean_probability"),
        F.sum("actual_dropout").cast("bigint").alias("actual_dropouts"),
        F.when(n_outcomes > 0, F.sum("actual_dropout") / n_outcomes).cast("double")
        .alias("actual_rate"))


def labelled_scores(score_history: DataFrame, wh: Warehouse) -> DataFrame:
    """Stored scores of students whose outcome is Dropout (1) or Graduate (0)."""
    outcomes = student_outcomes(wh).filter(F.col("outcome_status").isin("Dropout", "Graduate"))
    return score_history.join(outcomes, "student_id").select(
        "model_run_id", "student_id", "predicted_probability", "predicted_class",
        F.when(F.col("outcome_status") == "Dropout", 1).otherwise(0).alias("actual"))


def risk_tier_changes(score_history: DataFrame) -> DataFrame:
    """Each student's score in the newest model run next to the one before it.

    One aggregate per student finds both: the newest run's row, and the newest row of any
    other run.
    """
    newest = score_history.agg(F.max_by("model_run_id", F.struct("scored_at_utc", "risk_score_key"))
                               .alias("_run"))
    in_newest = F.col("model_run_id") == F.col("_run")
    score = F.struct("risk_tier", "predicted_probability")
    order = F.struct("scored_at_utc", "risk_score_key")
    pairs = (score_history.withColumn("_one", F.lit(1)).join(
        F.broadcast(newest.withColumn("_one", F.lit(1))), "_one").groupBy("student_id").agg(
            F.max_by(F.when(in_newest, score), F.when(in_newest, F.col("risk_score_key"))).alias("now"),
            F.max_by(F.when(~in_newest, score), F.when(~in_newest, order)).alias("before")))
    rank = {c: F.array_position(F.array(*map(F.lit, ("Low", "Medium", "High"))), F.col(f"{c}.risk_tier"))
            for c in ("now", "before")}
    change = (F.when(F.col("before").isNull(), "new").when(rank["now"] > rank["before"], "up")
              .when(rank["now"] < rank["before"], "down").otherwise("same"))
    return pairs.filter("now is not null").select(
        "student_id", "now.risk_tier", F.col("now.predicted_probability").alias("dropout_probability"),
        F.col("before.risk_tier").alias("previous_risk_tier"),
        F.col("before.predicted_probability").alias("previous_probability"),
        (F.col("now.predicted_probability") - F.col("before.predicted_probability"))
        .cast("decimal(7,4)").alias("probability_change"), change.alias("tier_change"))


AUDITED_GROUPS = ("is_male", "is_international", "is_displaced", "is_scholarship_holder", "is_debtor",
                  "tuition_fees_up_to_date", "is_daytime_attendance")


def risk_fairness_by_group(score_history: DataFrame, wh: Warehouse) -> DataFrame:
    """How often the newest scores miss dropouts or raise false alarms, per group of students.

    Only students who have dropped out or graduated count.
    """
    scores = student_risk_latest(score_history, wh).filter(
        F.col("actual_outcome").isin("Dropout", "Graduate"))
    students = scores.join(student_risk_features(wh).select("student_id", *AUDITED_GROUPS), "student_id")
    members = students.select("actual_outcome", "predicted_dropout", "dropout_probability", F.inline(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(c).cast("int").alias("attribute_value"))
        for c in AUDITED_GROUPS])))
    dropout, flagged = F.col("actual_outcome") == "Dropout", F.col("predicted_dropout") == 1

    def share(part, whole):
        return F.coalesce(F.try_divide(F.count_if(part & whole), F.count_if(whole)), F.lit(0.0))

    return members.groupBy("attribute", "attribute_value").agg(
        F.count(F.lit(1)).alias("students"), F.count_if(dropout).alias("dropouts"),
        F.count_if(flagged).alias("flagged"),
        F.avg(F.col("dropout_probability").cast("double")).alias("mean_probability"),
        share(flagged, dropout).alias("recall"), share(flagged, ~dropout).alias("false_alarm_rate"))
