"""What large tables may cost: broadcasts, repeated work and shuffles."""

import datetime as dt

from pyspark.sql import functions as F

from starhouse.plans import model as mdl
from starhouse.plans.risk_job import append_scores
from starhouse.plans.warehouse import load_warehouse
from tests.builders import make_feeds


def plan_of(df):
    return df._jdf.queryExecution().toString()


def test_a_small_file_with_many_rows_is_not_broadcast(spark, tmp_path):
    path = str(tmp_path / "members")
    spark.range(500_000).select(F.pmod(F.xxhash64("id"), F.lit(500_000)).alias("id"), F.lit("x").alias("name")).coalesce(1).write.parquet(path)
    members = spark.read.parquet(path)
    assert "BroadcastHashJoin" not in plan_of(members.join(members.withColumnRenamed("name", "other"), "id"))


def test_groups_are_listed_after_students_are_joined(spark):
    from starhouse.plans.history import risk_fairness_by_group
    wh = load_warehouse(spark, make_feeds(spark, students=[{"run": "run1", "student_id": "S1", "target": "Dropout"}]))
    scores = spark.createDataFrame([], mdl.SCORE_HISTORY_SCHEMA)
    plan = risk_fairness_by_group(scores, wh)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join")


def test_scores_are_worked_out_twice_at_most_for_storing(spark, tmp_path):
    worked = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def probability(n):
        worked.add(1)
        return n / 100

    scored = spark.range(100).select(F.col("id").cast("string").alias("student_id"), probability("id").alias("probability"))
    rows = mdl.score_rows(scored, "run", mdl.LOGISTIC, dt.datetime(2026, 2, 10))
    append_scores(rows, str(tmp_path / "scores"))
    assert 100 <= worked.value <= 200
