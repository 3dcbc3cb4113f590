"""Reports on warehouse members: when they were loaded, and whose timesheets are missing."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.merge import CREATED_AT, UPDATED_AT
from starhouse.plans.warehouse import BUSINESS_KEYS, SURROGATES, Warehouse

MEMBERS = ("dim_donor", "dim_employee", "dim_student")


def member_load_times(wh: Warehouse) -> DataFrame:
    """When each donor, employee and student was first loaded and last sent, as their rows say."""
    return reduce(DataFrame.unionByName, [
        getattr(wh, table).filter(F.col(SURROGATES[table]) != -1).select(
            F.lit(table).alias("table_name"), F.col(BUSINESS_KEYS[table]).alias("member_id"), CREATED_AT, UPDATED_AT)
        for table in MEMBERS])


def missing_timesheets(wh: Warehouse, as_of: dt.date, weeks: int = 104) -> DataFrame:
    """Employees with weeks they should have logged hours for but did not.

    Hours are due for each of the last ``weeks`` Fridays up to ``as_of`` on which a person
    was employed; an unknown hire or termination date sets no bound. An employee's logged
    Fridays are at most ``weeks`` dates, so gaps are found inside one row.
    """
    last = as_of - dt.timedelta(days=(as_of.weekday() - 4) % 7)
    first = last - dt.timedelta(weeks=weeks - 1)
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    keys = [int(d.strftime("%Y%m%d")) for d in (first, last)]
    logged = (wh.fact_staff_hours.filter(F.col("date_key").between(*keys))
              .select("employee_key", day.alias("day")).filter(F.dayofweek("day") == 6)
              .groupBy("employee_key").agg(F.collect_set("day").alias("logged")))
    departments = wh.dim_department.select("department_key", "department_name")
    hired = F.greatest(F.lit(first), F.col("hire_date"))
    start = F.date_add(hired, F.pmod(F.datediff(F.lit(last), hired), F.lit(7)))
    left = F.least(F.lit(last), F.col("termination_date"))
    due = F.when(start <= left, F.sequence(start, left, F.expr("interval 7 days")))
    staff = (wh.dim_employee.filter(F.col("employee_key") != -1)
             .join(departments, "department_key", "left").join(logged, "employee_key", "left"))
    staff = staff.withColumn("due", due).filter("due is not null").withColumn(
        "missing", F.array_except("due", F.coalesce("logged", F.array().cast("array<date>"))))
    # Numbering the missing weeks makes every unbroken run of them share one start.
    run_start = F.transform("missing", lambda d, i: F.date_sub(d, i * 7))
    longest = F.array_max(F.transform(F.array_distinct("starts"), lambda s: F.size(
        F.filter("starts", lambda x: x == s))))
    return staff.filter(F.size("missing") > 0).withColumn("starts", run_start).select(
        "employee_id", "employee_name", "department_name", F.size("due").alias("expected_weeks"),
        F.size("missing").alias("missing_weeks"), F.array_min("missing").alias("first_missing_week"),
        F.array_max("missing").alias("last_missing_week"), longest.alias("longest_gap_weeks"))
