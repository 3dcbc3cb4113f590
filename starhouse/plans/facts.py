"""Fact loads: student terms and outcomes, gifts and weekly staff hours.

Like the dimension loads, each takes the current fact (or None) and feed rows tagged
with ``batch_order``. Business keys resolve to surrogate keys against the dimension
as it stood after the same run (a member counts once its first batch is not later
than the row's batch); a miss resolves to the Unknown member, -1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.parsing import present, safe_date, safe_flag, safe_number
from starhouse.operators.merge import (
    BATCH_ORDER, FIRST_BATCH, Rejections, latest_per_key, reject_repeated_keys, upsert)

TERM_MEASURES = {
    "units_credited": ("credited", "smallint"),
    "units_enrolled": ("enrolled", "smallint"),
    "units_evaluations": ("evaluations", "smallint"),
    "units_approved": ("approved", "smallint"),
    "units_grade": ("grade", "decimal(6,3)"),
    "units_without_evals": ("without_evaluations", "smallint"),
}
TERM_VALUES = ["program_key", *TERM_MEASURES, "approval_rate", "load_batch_id"]

OUTCOMES = ("Dropout", "Enrolled", "Graduate")
OUTCOME_VALUES = ["program_key", "outcome_status", "is_dropout", "unemployment_rate",
                  "inflation_rate", "gdp", "load_batch_id"]

DONATION_TEXT = ["donor_id", "donation_date", "amount", "campaign", "payment_method",
                 "is_recurring"]
DONATION_VALUES = ["donor_key", "date_key", "campaign", "payment_method", "is_recurring",
                   "amount", "load_batch_id"]

HOURS_VALUES = ["hours_logged", "program_area", "load_batch_id"]


def resolve_key(rows: DataFrame, dim: DataFrame, on: str, dim_on: str, key: str,
                how: str = "left", collation: str | None = None) -> DataFrame:
    """Business key -> surrogate key as of each row's batch; a left miss gives -1.

    Adaptive execution broadcasts a small dimension and splits a hot key otherwise. Keys
    match exactly unless a ``collation`` is named: under ``UTF8_LCASE_RTRIM`` 'hr ' finds 'HR'.
    Of members whose keys are equal under it, the one loaded first is found.
    """
    members = dim.filter(F.col(key) != -1).select(
        F.col(dim_on).alias("_bk"), F.col(key).alias("_sk"), F.col(FIRST_BATCH).alias("_fb"))
    wanted = rows[on]
    if collation:
        wanted = F.collate(wanted, collation)
        members = members.groupBy(F.collate("_bk", collation).alias("_bk")).agg(
            F.min(F.struct("_fb", "_sk")).alias("_first")).select("_bk", "_first.*")
    joined = rows.join(members, (wanted == members["_bk"])
                       & (members["_fb"] <= rows[BATCH_ORDER]), how)
    sk = F.coalesce(F.col("_sk"), F.lit(-1).cast("bigint")) if how == "left" else F.col("_sk")
    return joined.withColumn(key, sk).drop("_bk", "_sk", "_fb")


def resolve_date(rows: DataFrame, date_col: str, dim_date: DataFrame) -> DataFrame:
    """Parsed date -> calendar key; NULL or outside the calendar gives -1.

    The calendar has a fixed size (one row per day of 16 years), so it is broadcast.
    """
    days = F.broadcast(dim_date.filter(F.col("date_key") != -1).select(
        F.col("full_date").alias("_day"), F.col("date_key").alias("_dk")))
    joined = rows.join(days, rows[date_col] == days["_day"], "left")
    return joined.withColumn("date_key", F.coalesce(F.col("_dk"), F.lit(-1))).drop("_day", "_dk")


def approval_rate(approved, enrolled):
    """approved / enrolled rounded half-up to 10 places when enrolled > 0, else NULL."""
    rate = F.try_divide(approved.cast("decimal(9,4)"), enrolled)
    return F.when(enrolled > 0, F.round(rate, 10)).cast("decimal(15,10)")


def program_of(rows: DataFrame, dim_program: DataFrame) -> DataFrame:
    """Course text -> program key; NULL or blank course is the Unknown program."""
    with_code = rows.withColumn("_code", F.when(present("course"), F.col("course")))
    resolved = resolve_key(with_code, dim_program, "_code", "program_code", "program_key")
    return resolved.drop("_code")


def load_fact_student_term(current: DataFrame | None, student_feed: DataFrame,
                           dim_student: DataFrame, dim_program: DataFrame
                           ) -> tuple[DataFrame, Rejections]:
    """Two term rows per student row (even when all measures are NULL), upserted on
    (student_key, term_number)."""
    rows = student_feed.filter(present("student_id"))
    _, rejections = reject_repeated_keys(
        rows.select("student_id", BATCH_ORDER), ["student_id"], "fact_student_term")
    rows = rows.join(F.broadcast(rejections.rows.select(BATCH_ORDER).distinct()),
                     BATCH_ORDER, "left_anti")
    terms = F.array(*[F.struct(
        F.lit(t).cast("tinyint").alias("term_number"),
        *[safe_number(f"sem{t}_units_{src}", typ).alias(name)
          for name, (src, typ) in TERM_MEASURES.items()]) for t in (1, 2)])
    latest = latest_per_key(
        rows.select("student_id", "course", "load_batch_id", BATCH_ORDER, *[
            f"sem{t}_units_{src}" for t in (1, 2) for src, _ in TERM_MEASURES.values()]),
        ["student_id"],
        ["course", "load_batch_id", *[f"sem{t}_units_{src}" for t in (1, 2)
                                      for src, _ in TERM_MEASURES.values()]])
    long = latest.select("student_id", "course", "load_batch_id", BATCH_ORDER, FIRST_BATCH,
                         F.inline(terms))
    long = long.withColumn("approval_rate",
                           approval_rate(F.col("units_approved"), F.col("units_enrolled")))
    long = resolve_key(long, dim_student, "student_id", "student_id", "student_key", "inner")
    long = program_of(long, dim_program)
    changes = long.select("student_key", "term_number", *TERM_VALUES, BATCH_ORDER, FIRST_BATCH)
    return upsert(current, changes, ["student_key", "term_number"], TERM_VALUES), rejections


def load_fact_student_outcome(current: DataFrame | None, student_feed: DataFrame,
                              dim_student: DataFrame, dim_program: DataFrame
                              ) -> tuple[DataFrame, Rejections]:
    """One outcome per student whose target is exactly Dropout, Enrolled or Graduate;
    other targets are skipped so an earlier outcome stays."""
    rows = student_feed.filter(present("student_id") & F.col("target").isin(*OUTCOMES))
    accepted, rejections = reject_repeated_keys(
        rows.select("student_id", "course", "target", "unemployment_rate", "inflation_rate",
                    "gdp", "load_batch_id", BATCH_ORDER), ["student_id"],
        "fact_student_outcome")
    latest = latest_per_key(accepted, ["student_id"],
                            ["course", "target", "unemployment_rate", "inflation_rate", "gdp",
                             "load_batch_id"])
    typed = latest.select(
        "student_id", "course", F.col("target").alias("outcome_status"),
        F.when(F.col("target") == "Dropout", 1).otherwise(0).alias("is_dropout"),
        safe_number("unemployment_rate", "decimal(6,2)").alias("unemployment_rate"),
        safe_number("inflation_rate", "decimal(6,2)").alias("inflation_rate"),
        safe_number("gdp", "decimal(8,2)").alias("gdp"),
        "load_batch_id", BATCH_ORDER, FIRST_BATCH)
    typed = resolve_key(typed, dim_student, "student_id", "student_id", "student_key", "inner")
    typed = program_of(typed, dim_program)
    changes = typed.select("student_key", *OUTCOME_VALUES, BATCH_ORDER, FIRST_BATCH)
    return upsert(current, changes, ["student_key"], OUTCOME_VALUES), rejections


def valid_gifts(donation_feed: DataFrame) -> DataFrame:
    """Staged gifts with a donation id and an amount that parses as decimal(12,2)."""
    return donation_feed.filter(
        present("donation_id") & safe_number("amount", "decimal(12,2)").isNotNull())


def load_fact_donation(current: DataFrame | None, donation_feed: DataFrame,
                       dim_donor: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Drop gifts without an id or a parseable amount, keep one row per id: the newest
    run's, and within a run the smallest by the staged texts. Outliers stay.

    Both choices are one aggregate on donation_id: the row with the smallest (minus run
    rank, staged texts). Gifts are dealt out by id first, so they are sorted once, in small tasks.
    """
    gifts = valid_gifts(donation_feed)
    rank = (F.col("batch_rank") if "batch_rank" in gifts.columns else F.lit(0))
    pick = F.struct((-rank).alias("_r"), *DONATION_TEXT)
    latest = gifts.repartition("donation_id").groupBy("donation_id").agg(
        F.min_by(F.struct(*DONATION_TEXT, "load_batch_id", BATCH_ORDER), pick).alias("_row"),
        F.min(BATCH_ORDER).alias(FIRST_BATCH))
    latest = latest.select("donation_id", "_row.*", FIRST_BATCH)
    typed = latest.select(
        "donation_id", "donor_id", safe_date("donation_date").alias("_date"), "campaign",
        "payment_method", safe_flag("is_recurring").alias("is_recurring"),
        safe_number("amount", "decimal(12,2)").alias("amount"), "load_batch_id",
        BATCH_ORDER, FIRST_BATCH)
    typed = resolve_key(typed, dim_donor, "donor_id", "donor_id", "donor_key")
    typed = resolve_date(typed, "_date", dim_date)
    changes = typed.select("donation_id", *DONATION_VALUES, BATCH_ORDER, FIRST_BATCH)
    return upsert(current, changes, ["donation_id"], DONATION_VALUES)


def load_fact_staff_hours(current: DataFrame | None, staff_hours_feed: DataFrame,
                          dim_employee: DataFrame, dim_date: DataFrame
                          ) -> tuple[DataFrame, Rejections]:
    """Weekly hours upserted on (employee_key, date_key); NULL hours are kept; a run
    with two rows on one grain is refused and its keys reported."""
    rows = staff_hours_feed.filter(present("employee_id")).select(
        "employee_id", safe_date("week_ending_date").alias("_date"),
        safe_number("hours_logged", "decimal(6,2)").alias("hours_logged"),
        "program_area", "load_batch_id", BATCH_ORDER)
    rows = resolve_key(rows, dim_employee, "employee_id", "employee_id", "employee_key")
    rows = resolve_date(rows, "_date", dim_date)
    accepted, rejections = reject_repeated_keys(rows, ["employee_key", "date_key"],
                                                "fact_staff_hours")
    changes = latest_per_key(accepted, ["employee_key", "date_key"], HOURS_VALUES)
    return upsert(current, changes, ["employee_key", "date_key"], HOURS_VALUES), rejections
