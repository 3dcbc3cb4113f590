"""Small hand-built feed tables for tests (made-up rows, not real records)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from starhouse.functions.parsing import normalize_nulls
from starhouse.sources.feeds import FEED_COLUMNS, Feeds

RUN_TIMES = {
    "run1": dt.datetime(2026, 1, 5, 6, 0, 0),
    "run2": dt.datetime(2026, 1, 12, 6, 0, 0),
    "run3": dt.datetime(2026, 1, 19, 6, 0, 0),
}
LOOKUP = [("1", "Applied Robotics", "Technology"), ("2", "Coastal Ecology", "Sciences"),
          ("3", "Urban Planning", "Social Sciences")]


def feed_frame(spark: SparkSession, feed: str, rows: list[dict]):
    """rows: dicts of feed columns (missing columns are NULL) plus 'run'."""
    table, _, cols = FEED_COLUMNS[feed]
    data = []
    for r in rows:
        run = r["run"]
        data.append(tuple(r.get(c) for c in cols)
                    + (f"{table}_{run}.csv", run, RUN_TIMES[run]))
    schema = ", ".join(f"{c} string" for c in cols) + \
        ", src_file_name string, load_batch_id string, loaded_at_utc timestamp_ntz"
    return normalize_nulls(spark.createDataFrame(data, schema), cols)


def make_feeds(spark: SparkSession, donors=(), gifts=(), employees=(), hours=(), students=(),
               lookup=LOOKUP) -> Feeds:
    return Feeds(
        donor=feed_frame(spark, "donor", list(donors)),
        donation=feed_frame(spark, "donation", list(gifts)),
        employee=feed_frame(spark, "employee", list(employees)),
        staff_hours=feed_frame(spark, "staff_hours", list(hours)),
        student=feed_frame(spark, "student", list(students)),
        course_lookup=spark.createDataFrame(
            lookup, "course_code string, program_name string, program_area string"))
