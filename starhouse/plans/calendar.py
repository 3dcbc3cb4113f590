"""The day calendar dimension with a July fiscal year and an Unknown member."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions import calendar as cal

CALENDAR_START = dt.date(2015, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

DIM_DATE_COLUMNS = [
    "date_key", "full_date", "day_of_month", "day_of_week", "day_name", "week_of_year",
    "month_number", "month_name", "quarter_number", "calendar_year", "fiscal_year",
    "fiscal_quarter", "is_weekend"]

# The Unknown day: key -1 on 1900-01-01, names 'Unknown', years 1900, not a weekend,
# every other part 1.
UNKNOWN_DAY = {
    "date_key": -1, "full_date": dt.date(1900, 1, 1), "day_of_month": 1, "day_of_week": 1,
    "day_name": "Unknown", "week_of_year": 1, "month_number": 1, "month_name": "Unknown",
    "quarter_number": 1, "calendar_year": 1900, "fiscal_year": 1900, "fiscal_quarter": 1,
    "is_weekend": False,
}


def calendar_days(spark: SparkSession, start: dt.date = CALENDAR_START,
                  end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from start to end, both included, with every calendar part."""
    n_days = (end - start).days + 1
    d = F.col("full_date")
    days = spark.range(n_days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
    return days.select(
        cal.date_key(d).alias("date_key"), d,
        F.dayofmonth(d).cast("tinyint").alias("day_of_month"),
        cal.day_of_week(d).cast("tinyint").alias("day_of_week"),
        cal.day_name(d).alias("day_name"),
        cal.week_of_year(d).cast("tinyint").alias("week_of_year"),
        F.month(d).cast("tinyint").alias("month_number"),
        cal.month_name(d).alias("month_name"),
        F.quarter(d).cast("tinyint").alias("quarter_number"),
        F.year(d).cast("smallint").alias("calendar_year"),
        cal.fiscal_year(d).cast("smallint").alias("fiscal_year"),
        cal.fiscal_quarter(d).cast("tinyint").alias("fiscal_quarter"),
        cal.day_of_week(d).isin(1, 7).alias("is_weekend"))


def unknown_day(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([tuple(UNKNOWN_DAY[f.name] for f in schema.fields)], schema)


def build_dim_date(spark: SparkSession, current: DataFrame | None = None,
                   start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Insert the missing days (and the Unknown day) into ``current``; existing rows stay."""
    days = calendar_days(spark, start, end)
    days = days.unionByName(unknown_day(spark, days.schema))
    if current is None:
        return days.select(*DIM_DATE_COLUMNS)
    fresh = days.join(current.select("date_key"), "date_key", "left_anti")
    return current.select(*DIM_DATE_COLUMNS).unionByName(fresh.select(*DIM_DATE_COLUMNS))


def known_days(dim_date: DataFrame) -> DataFrame:
    """The calendar without its Unknown member."""
    return dim_date.filter(F.col("date_key") != -1)
