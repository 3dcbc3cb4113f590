"""The whole dropout-risk job: training and scoring sets, two candidates, selection,
scoring and the append to score history, with one run-log row per step.

Scores are appended only after every step succeeded; a failure logs
``pipeline_failure`` with the error text and writes no scores.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.keys import number_rows
from starhouse.plans import features as feats
from starhouse.plans import model as mdl
from starhouse.plans.audit import RunLog, utc_now
from starhouse.plans.warehouse import Warehouse
from starhouse.session import path_exists
from starhouse.sources.runs import append_run, read_runs

PIPELINE = "train_and_score_risk_model"


class ScoreValidationError(RuntimeError):
    """Score rows broke the score table's rules; nothing was appended."""


@dataclass(frozen=True)
class RiskRun:
    scores: DataFrame       # the run's stored score rows
    comparison: DataFrame   # model_algorithm, auc, f1, precision, recall, selected


def append_scores(rows: DataFrame, path: str) -> DataFrame:
    """Give score rows fresh risk_score_key values, validate them, append them.

    Numbering stores the rows, so the checks read them instead of scoring again.
    """
    spark = rows.sparkSession
    top = 0
    if path_exists(spark, path):
        runs = rows.select("model_run_id").distinct()
        if read_runs(spark, path, "model_run_id").join(runs, "model_run_id", "left_semi").take(1):
            raise ScoreValidationError("this model run has already stored its scores")
        top = spark.read.parquet(path).agg(F.max("risk_score_key")).first()[0] or 0
    keyed = number_rows(rows, [F.col("student_id")], out="risk_score_key", start=int(top) + 1)
    bad = mdl.score_violations(keyed.drop("risk_score_key")).limit(5).collect()
    if bad:
        raise ScoreValidationError(f"invalid score rows, for example {bad[0]}")
    out = keyed.select(*[f.name for f in mdl.SCORE_HISTORY_SCHEMA.fields])
    append_run(out, path, "model_run_id")
    return out


def train_and_score(spark: SparkSession, wh: Warehouse, run_id: str, now: dt.datetime,
                    root: str, fit: Callable[[], mdl.Candidates] | None = None,
                    trees: int = mdl.TREES) -> RiskRun:
    log = RunLog(spark, f"{root}/run_log", run_id, PIPELINE)
    step, started = "load_training", utc_now()
    try:
        training = feats.student_risk_training(wh).checkpoint(eager=True)
        log.log(step, "rpt.vw_student_risk_training", started, utc_now(), "Succeeded",
                rows_read=training.count())
        step, started = "load_scoring", utc_now()
        scoring = feats.student_risk_features(wh).checkpoint(eager=True)
        log.log(step, "rpt.vw_student_risk_features", started, utc_now(), "Succeeded",
                rows_read=scoring.count())
        step, started = "train_models", utc_now()
        candidates = fit() if fit else mdl.fit_candidates(mdl.split_training(training), trees)
        log.log(step, "model", started, utc_now(), "Succeeded", rows_read=training.count())
        step, started = "score_students", utc_now()
        scored = mdl.score_students(candidates, scoring).checkpoint(eager=True)
        log.log(step, "model", started, utc_now(), "Succeeded", rows_written=scored.count())
        step, started = "write_scores", utc_now()
        rows = mdl.score_rows(scored, run_id, candidates.winner, now)
        append_scores(rows, f"{root}/score_history")
        stored = read_runs(spark, f"{root}/score_history", "model_run_id").filter(
            F.col("model_run_id") == run_id)
        log.log(step, "dw.fact_student_risk_score", started, utc_now(), "Succeeded",
                rows_written=stored.count())
    except Exception as exc:
        log.log("pipeline_failure", step, started, utc_now(), "Failed",
                error=f"{type(exc).__name__}: {exc}")
        raise
    return RiskRun(stored.select(*mdl.SCORE_COLUMNS), candidates.comparison(spark))
