"""Dropout-risk feature sets built from the warehouse.

Sixteen features per student, NULLs replaced by a per-feature default that keeps the
column's type. Term 2 is left out on purpose: scores are meant for students early in
their studies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.measures import indicator, ratio
from starhouse.plans.warehouse import Warehouse

FEATURES = [
    "age_at_enrollment", "is_male", "is_international", "is_displaced",
    "is_scholarship_holder", "is_debtor", "tuition_fees_up_to_date", "is_daytime_attendance",
    "sem1_units_enrolled", "sem1_units_approved", "sem1_units_grade", "sem1_approval_rate",
    "sem1_units_without_evals", "unemployment_rate", "inflation_rate", "gdp"]

# Defaults for missing values: age 20, tuition up to date, everything else 0.
AGE_DEFAULT = 20
MALE_TEXT = "Male"
DAYTIME_TEXT = "Daytime"


def _default(c: str, value, typ: str):
    return F.coalesce(F.col(c), F.lit(value).cast(typ)).cast(typ).alias(c)


def _flag(c: str, default: int):
    return F.coalesce(F.col(c).cast("int"), F.lit(default)).alias(c)


def _feature_columns(male_text: str = MALE_TEXT, daytime_text: str = DAYTIME_TEXT):
    return [
        _default("age_at_enrollment", AGE_DEFAULT, "smallint"),
        indicator("gender", male_text).alias("is_male"),
        _flag("is_international", 0), _flag("is_displaced", 0),
        _flag("is_scholarship_holder", 0), _flag("is_debtor", 0),
        _flag("tuition_fees_up_to_date", 1),
        indicator("attendance_type", daytime_text).alias("is_daytime_attendance"),
        _default("sem1_units_enrolled", 0, "smallint"),
        _default("sem1_units_approved", 0, "smallint"),
        _default("sem1_units_grade", 0, "decimal(6,3)"),
        _default("sem1_approval_rate", 0, "decimal(15,10)"),
        _default("sem1_units_without_evals", 0, "smallint"),
        _default("unemployment_rate", 0, "decimal(6,2)"),
        _default("inflation_rate", 0, "decimal(6,2)"),
        _default("gdp", 0, "decimal(8,2)"),
    ]


def _term_one(wh: Warehouse) -> DataFrame:
    return wh.fact_student_term.filter(F.col("term_number") == 1).select(
        "student_key", *[F.col(m).alias(f"sem1_{m}") for m in (
            "units_enrolled", "units_approved", "units_grade", "approval_rate",
            "units_without_evals")])


def _outcome(wh: Warehouse) -> DataFrame:
    return wh.fact_student_outcome.select(
        "student_key", "outcome_status", "is_dropout", "unemployment_rate", "inflation_rate",
        "gdp")


def _features(students: DataFrame, extra: list[str] = ()) -> DataFrame:
    return students.select("student_id", *_feature_columns(), *extra)


def student_risk_features(wh: Warehouse) -> DataFrame:
    """Scoring set: every known student with a term-1 row; no label."""
    students = wh.dim_student.filter(F.col("student_key") != -1)
    joined = (students.join(_term_one(wh), "student_key")
              .join(_outcome(wh), "student_key", "left"))
    return _features(joined)


def labelled_features(wh: Warehouse) -> DataFrame:
    """Features plus is_dropout for every known student with an outcome (Enrolled = 0)."""
    students = wh.dim_student.filter(F.col("student_key") != -1)
    joined = (students.join(_outcome(wh), "student_key")
              .join(_term_one(wh), "student_key", "left"))
    return _features(joined, [F.col("is_dropout").cast("int").alias("is_dropout")])


def student_risk_training(wh: Warehouse) -> DataFrame:
    """Training set: scoring rows whose outcome is Dropout (1) or Graduate (0)."""
    students = wh.dim_student.filter(F.col("student_key") != -1)
    outcome = _outcome(wh).filter(F.col("outcome_status").isin("Dropout", "Graduate"))
    joined = students.join(_term_one(wh), "student_key").join(outcome, "student_key")
    return _features(joined, [F.col("is_dropout").cast("int").alias("is_dropout")])


def label_distribution(labelled: DataFrame) -> DataFrame:
    agg = labelled.agg(F.count(F.lit(1)).alias("total_students"),
                       F.sum("is_dropout").cast("bigint").alias("dropouts"))
    return agg.withColumn("dropout_rate_pct", ratio("dropouts", "total_students", 2, 5, 100))


def feature_coverage(features: DataFrame, training: DataFrame) -> DataFrame:
    """Sizes of the scoring and training sets and their difference (two counts
    stacked and pivoted by a global aggregate)."""
    sizes = (features.agg(F.count(F.lit(1)).alias("n")).select(F.lit("f").alias("k"), "n")
             .unionByName(training.agg(F.count(F.lit(1)).alias("n"))
                          .select(F.lit("t").alias("k"), "n")))
    row = sizes.agg(F.max(F.when(F.col("k") == "f", F.col("n"))).alias("features_total"),
                    F.max(F.when(F.col("k") == "t", F.col("n"))).alias("training_total"))
    return row.withColumn("enrolled_not_in_training",
                          F.col("features_total") - F.col("training_total"))
