import datetime as dt

from pyspark.sql import functions as F

from starhouse.plans.calendar import build_dim_date, calendar_days


def _day(spark, d):
    return calendar_days(spark, d, d).first()


def test_calendar_size_and_unknown_member(spark):
    dim = build_dim_date(spark)
    assert dim.count() == 5845
    unknown = dim.filter(F.col("date_key") == -1).first()
    assert unknown.full_date == dt.date(1900, 1, 1)
    assert (unknown.day_name, unknown.month_name) == ("Unknown", "Unknown")
    assert (unknown.calendar_year, unknown.fiscal_year, unknown.is_weekend) == (1900, 1900, False)
    assert unknown.week_of_year == unknown.quarter_number == unknown.fiscal_quarter == 1


def test_fiscal_year_turns_in_july(spark):
    june, july = _day(spark, dt.date(2024, 6, 30)), _day(spark, dt.date(2024, 7, 1))
    assert (june.fiscal_year, june.fiscal_quarter) == (2024, 4)
    assert (july.fiscal_year, july.fiscal_quarter) == (2025, 1)
    oct_, jan = _day(spark, dt.date(2024, 10, 1)), _day(spark, dt.date(2025, 1, 1))
    assert (oct_.fiscal_quarter, jan.fiscal_quarter) == (2, 3)


def test_weeks_start_on_sunday_with_week_one_holding_new_year(spark):
    assert _day(spark, dt.date(2028, 12, 31)).week_of_year == 54
    first = _day(spark, dt.date(2028, 1, 1))   # a Saturday
    second = _day(spark, dt.date(2028, 1, 2))  # the next Sunday starts week 2
    assert (first.week_of_year, second.week_of_year) == (1, 2)
    assert (first.day_of_week, first.is_weekend, first.day_name) == (7, True, "Saturday")


def test_insert_only_keeps_existing_rows(spark):
    current = build_dim_date(spark, None, dt.date(2015, 1, 1), dt.date(2015, 1, 31))
    changed = current.withColumn("day_name", F.when(F.col("date_key") == 20150101, "Kept")
                                 .otherwise(F.col("day_name")))
    grown = build_dim_date(spark, changed, dt.date(2015, 1, 1), dt.date(2015, 2, 28))
    assert grown.count() == 59 + 1
    assert grown.filter(F.col("date_key") == 20150101).first().day_name == "Kept"
