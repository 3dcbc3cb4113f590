"""The five raw text feeds, the course lookup and the warehouse's history tables.

A feed table is a stack of load batches: every row carries the lineage columns
``src_file_name``, ``load_batch_id`` (one id per load run, shared by all feeds of the
run) and ``loaded_at_utc``. Feed values are nullable text exactly as received.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.parsing import normalize_nulls

LINEAGE_COLUMNS = ("src_file_name", "load_batch_id", "loaded_at_utc")

# Feed name -> (source table, staging table, business columns in order).
FEED_COLUMNS = {
    "donor": ("donor_feed", "donor_raw",
              ["donor_id", "donor_name", "donor_since", "donor_type", "region", "email"]),
    "donation": ("donation_feed", "donation_raw",
                 ["donation_id", "donor_id", "donation_date", "amount", "campaign",
                  "payment_method", "is_recurring"]),
    "employee": ("employee_feed", "employee_raw",
                 ["employee_id", "employee_name", "department", "job_title", "hire_date",
                  "termination_date", "employment_status", "is_full_time"]),
    "staff_hours": ("staff_hours_feed", "staff_hours_raw",
                    ["employee_id", "week_ending_date", "hours_logged", "program_area"]),
    "student": ("student_feed", "student_raw",
                ["student_id", "marital_status", "application_mode", "application_order",
                 "course", "attendance_type", "previous_qualification",
                 "previous_qualification_grade", "nationality", "mothers_qualification",
                 "fathers_qualification", "mothers_occupation", "fathers_occupation",
                 "admission_grade", "displaced", "educational_special_needs", "debtor",
                 "tuition_fees_up_to_date", "gender", "scholarship_holder",
                 "age_at_enrollment", "international",
                 *[f"sem{t}_units_{m}" for t in (1, 2) for m in (
                     "credited", "enrolled", "evaluations", "approved", "grade",
                     "without_evaluations")],
                 "unemployment_rate", "inflation_rate", "gdp", "target"]),
}

HISTORY_TABLES = ("check_results", "run_log", "score_history")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stage_feed(raw: DataFrame, feed: str) -> DataFrame:
    """Business columns with missing-value tokens turned into NULL, plus lineage."""
    _, _, columns = FEED_COLUMNS[feed]
    present_cols = [c for c in columns if c in raw.columns]
    staged = raw.select(*present_cols, *LINEAGE_COLUMNS)
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        staged = staged.withColumns({c: F.lit(None).cast("string") for c in missing})
    staged = normalize_nulls(staged, present_cols)
    return staged.select(*columns, *LINEAGE_COLUMNS)


@dataclass(frozen=True)
class Feeds:
    """Null-normalised feed tables (all batches) and the course lookup."""

    donor: DataFrame
    donation: DataFrame
    employee: DataFrame
    staff_hours: DataFrame
    student: DataFrame
    course_lookup: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Feeds":
        staged = {feed: stage_feed(read_table(spark, folder, table), feed)
                  for feed, (table, _, _) in FEED_COLUMNS.items()}
        lookup = read_table(spark, folder, "course_lookup").select(
            "course_code", "program_name", "program_area")
        return cls(course_lookup=lookup, **staged)

    def feed_items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self) if f.name != "course_lookup"]

    def map(self, fn) -> "Feeds":
        """Apply ``fn(feed_name, df)`` to every feed (not the lookup)."""
        return Feeds(course_lookup=self.course_lookup,
                     **{name: fn(name, df) for name, df in self.feed_items()})
