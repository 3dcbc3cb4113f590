"""Findings for data stewards: what the sources sent, as opposed to what the warehouse made of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.parsing import present, safe_date, safe_flag, safe_number
from starhouse.operators.linked import linked_groups
from starhouse.operators.merge import BATCH_ORDER, LOADED_AT, reject_repeated_keys
from starhouse.plans.batches import tag_batches
from starhouse.plans.dimensions import STUDENT_FLAGS, donor_attributes, employee_attributes, student_attributes
from starhouse.plans.facts import TERM_MEASURES
from starhouse.sources.feeds import FEED_COLUMNS, Feeds

# Columns whose texts are labels that reports group by.
LABELS = {"donor": ["donor_type", "region"], "donation": ["campaign", "payment_method"],
          "employee": ["department", "employment_status"], "staff_hours": ["program_area"],
          "student": ["course", "gender", "attendance_type", "target"]}


def typed_columns() -> dict[str, dict[str, Column]]:
    """Per feed the text columns that loads turn into dates, numbers and flags, and how."""
    terms = {f"sem{t}_units_{source}": safe_number(f"sem{t}_units_{source}", kind)
             for t in (1, 2) for source, kind in TERM_MEASURES.values()}
    numbers = {"age_at_enrollment": "smallint", "admission_grade": "decimal(6,2)",
               "previous_qualification_grade": "decimal(6,2)", "unemployment_rate": "decimal(6,2)",
               "inflation_rate": "decimal(6,2)", "gdp": "decimal(8,2)"}
    return {
        "donor": {"donor_since": safe_date("donor_since")},
        "donation": {"donation_date": safe_date("donation_date"), "amount": safe_number("amount", "decimal(12,2)"),
                     "is_recurring": safe_flag("is_recurring")},
        "employee": {"hire_date": safe_date("hire_date"), "termination_date": safe_date("termination_date"),
                     "is_full_time": safe_flag("is_full_time")},
        "staff_hours": {"week_ending_date": safe_date("week_ending_date"),
                        "hours_logged": safe_number("hours_logged", "decimal(6,2)")},
        "student": {**{c: safe_flag(c) for c in STUDENT_FLAGS.values()},
                    **{c: safe_number(c, kind) for c, kind in numbers.items()}, **terms},
    }


def unreadable_values(feeds: Feeds) -> DataFrame:
    """Delivered texts that the loads can't read as a date, number or flag and turn into NULL.

    One row per run, column and distinct text, with the number of the run's rows that hold it.
    """
    parts = []
    for feed, columns in typed_columns().items():
        bad = F.array(*[F.when(present(c) & read.isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                        for c, read in columns.items()])
        parts.append(getattr(feeds, feed).select("load_batch_id", F.explode(F.array_compact(bad)).alias("cell"))
                     .groupBy("load_batch_id", "cell").agg(F.count("*").alias("row_count"))
                     .select("load_batch_id", F.lit(FEED_COLUMNS[feed][1]).alias("feed"), "cell.*", "row_count"))
    return reduce(DataFrame.unionByName, parts)


def label_variants(feeds: Feeds) -> DataFrame:
    """Labels that differ only in case or outer spaces, each with the spelling most rows use.

    Equal texts are counted first, so a group holds one row per spelling.
    """
    parts = []
    for feed, columns in LABELS.items():
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in columns])
        parts.append(getattr(feeds, feed).select(F.inline(cells)).filter(present("label")).groupBy("column_name", "label")
                     .agg(F.count("*").alias("row_count")).withColumn("feed", F.lit(FEED_COLUMNS[feed][0])))
    same = Window.partitionBy("feed", "column_name", F.lower(F.trim("label")))
    main = F.min_by("label", F.struct(-F.col("row_count"), "label")).over(same)
    return (reduce(DataFrame.unionByName, parts).withColumns({"main_label": main, "_spellings": F.count("*").over(same)})
            .filter("_spellings > 1").select("feed", "column_name", "label", "main_label", "row_count"))


def donor_households(feeds: Feeds) -> DataFrame:
    """Donors who share an email address, directly or through others, as one household.

    Every row ever sent counts, so an address that a donor has given up still links. Emails
    are compared without outer spaces and case.
    """
    rows = feeds.donor.filter(present("donor_id"))
    email = F.when(present("email"), F.lower(F.trim("email"))).alias("email")
    grouped = linked_groups(rows.select("donor_id", email), "donor_id", "email", "household_id")
    sizes = grouped.groupBy("household_id").agg(F.count("*").alias("household_size"))
    return grouped.join(sizes, "household_id").select("donor_id", "household_id", "household_size")


def member_history(feeds: Feeds) -> DataFrame:
    """Every value that an attribute of a donor, employee or student has had, and when.

    Runs that a dimension refuses change nothing. A value holds from the load time of the
    run that set it to that of the run that replaced it; the present one has no end. Sending
    a value again doesn't start a new span.
    """
    tagged = tag_batches(feeds)
    department = F.when(present("department"), F.col("department")).otherwise("Unknown")
    employees = employee_attributes(tagged.employee).withColumn("department_name", department).drop("department")
    parts = []
    for table, key, rows in (("dim_donor", "donor_id", donor_attributes(tagged.donor)),
                             ("dim_employee", "employee_id", employees),
                             ("dim_student", "student_id", student_attributes(tagged.student))):
        accepted, _ = reject_repeated_keys(rows, [key], table)
        attributes = [c for c in rows.columns if c not in (key, "load_batch_id", LOADED_AT, BATCH_ORDER)]
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in attributes])
        parts.append(accepted.select(F.lit(table).alias("table_name"), F.col(key).alias("member_id"), BATCH_ORDER,
                                     F.col(LOADED_AT).alias("valid_from_utc"), F.inline(cells)))
    order = Window.partitionBy("table_name", "member_id", "column_name").orderBy(BATCH_ORDER)
    before = F.lag(F.struct("value")).over(order)
    starts = (reduce(DataFrame.unionByName, parts).withColumn("_before", before)
              .filter(F.col("_before").isNull() | ~F.col("_before.value").eqNullSafe(F.col("value"))))
    return starts.select("table_name", "member_id", "column_name", "value", "valid_from_utc",
                         F.lead("valid_from_utc").over(order).alias("valid_to_utc"))
