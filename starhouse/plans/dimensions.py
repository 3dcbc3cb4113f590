"""Dimension loads: donors, departments, employees, programs and students.

Each load takes the current dimension (or None for a first load) and feed rows tagged
with ``batch_order``; rows of several runs may arrive together. Business keys are
compared as exact text. The Unknown member (surrogate key -1) is always present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.parsing import present, safe_date, safe_flag, safe_number
from starhouse.operators.merge import (
    BATCH_ORDER, FIRST_BATCH, LOADED_AT, Rejections, insert_missing, latest_per_key,
    reject_repeated_keys, upsert, with_member)

DONOR_VALUES = ["donor_name", "donor_type", "region", "donor_since_date", "load_batch_id"]
UNKNOWN_DONOR = {"donor_key": -1, "donor_id": "UNKNOWN", "donor_name": "Unknown Donor",
                 "donor_type": "Unknown", BATCH_ORDER: "", FIRST_BATCH: ""}

EMPLOYEE_VALUES = ["employee_name", "department", "department_key", "job_title", "hire_date",
                   "termination_date", "employment_status", "is_full_time", "load_batch_id"]
UNKNOWN_EMPLOYEE = {"employee_key": -1, "employee_id": "UNKNOWN",
                    "employee_name": "Unknown Employee", "department_key": -1,
                    BATCH_ORDER: "", FIRST_BATCH: ""}

UNKNOWN_DEPARTMENT = {"department_key": -1, "department_name": "Unknown",
                      FIRST_BATCH: ""}

UNKNOWN_PROGRAM = {"program_key": -1, "program_code": None, "program_name": "Unknown",
                   "program_area": "Unknown", FIRST_BATCH: ""}

STUDENT_TEXT = ["gender", "marital_status", "nationality", "attendance_type",
                "application_mode", "previous_qualification", "mothers_qualification",
                "fathers_qualification"]
# Dimension flag -> feed column.
STUDENT_FLAGS = {
    "is_international": "international", "is_displaced": "displaced",
    "has_special_needs": "educational_special_needs",
    "is_scholarship_holder": "scholarship_holder", "is_debtor": "debtor",
    "tuition_fees_up_to_date": "tuition_fees_up_to_date",
}
STUDENT_VALUES = [
    "gender", "age_at_enrollment", "marital_status", "nationality", "is_international",
    "is_displaced", "has_special_needs", "is_scholarship_holder", "is_debtor",
    "tuition_fees_up_to_date", "attendance_type", "application_mode", "admission_grade",
    "previous_qualification", "previous_qual_grade", "mothers_qualification",
    "fathers_qualification", "load_batch_id"]
UNKNOWN_STUDENT = {"student_key": -1, "student_id": "UNKNOWN", "gender": "Unknown",
                   BATCH_ORDER: "", FIRST_BATCH: ""}


def donor_attributes(donor_feed: DataFrame) -> DataFrame:
    """Typed dimension attributes of staged donor rows; email is not kept."""
    return donor_feed.filter(present("donor_id")).select(
        "donor_id", "donor_name", "donor_type", "region",
        safe_date("donor_since").alias("donor_since_date"), "load_batch_id", LOADED_AT, BATCH_ORDER)


def load_dim_donor(current: DataFrame | None, donor_feed: DataFrame
                   ) -> tuple[DataFrame, Rejections]:
    """Upsert donors on donor_id."""
    accepted, rejections = reject_repeated_keys(donor_attributes(donor_feed), ["donor_id"], "dim_donor")
    changes = latest_per_key(accepted, ["donor_id"], DONOR_VALUES)
    table = upsert(current, changes, ["donor_id"], DONOR_VALUES, "donor_key")
    if current is None:
        table = with_member(table, UNKNOWN_DONOR, "donor_key")
    return table, rejections


def load_dim_department(current: DataFrame | None, employee_feed: DataFrame) -> DataFrame:
    """Insert every distinct non-blank department text (untrimmed, exact) once."""
    names = (employee_feed.filter(present("department"))
             .groupBy(F.col("department").alias("department_name"))
             .agg(F.min(BATCH_ORDER).alias(FIRST_BATCH)))
    table = insert_missing(current, names, ["department_name"], "department_key")
    table = table.select("department_key", "department_name", FIRST_BATCH)
    if current is None:
        table = with_member(table, UNKNOWN_DEPARTMENT, "department_key")
    return table


def employee_attributes(employee_feed: DataFrame) -> DataFrame:
    """Typed dimension attributes of staged employee rows, with the department's text."""
    return employee_feed.filter(present("employee_id")).select(
        "employee_id", "employee_name", "department", "job_title",
        safe_date("hire_date").alias("hire_date"),
        safe_date("termination_date").alias("termination_date"),
        "employment_status", safe_flag("is_full_time").alias("is_full_time"),
        "load_batch_id", LOADED_AT, BATCH_ORDER)


def load_dim_employee(current: DataFrame | None, employee_feed: DataFrame,
                      dim_department: DataFrame) -> tuple[DataFrame, Rejections]:
    """Upsert employees on employee_id; the department text resolves to its member."""
    accepted, rejections = reject_repeated_keys(
        employee_attributes(employee_feed), ["employee_id"], "dim_employee")
    latest = latest_per_key(accepted, ["employee_id"],
                            [v for v in EMPLOYEE_VALUES if v != "department_key"])
    depts = dim_department.filter(F.col("department_key") != -1).select(
        F.col("department_name").alias("_dept"), "department_key",
        F.col(FIRST_BATCH).alias("_dept_first"))
    resolved = latest.join(
        depts, (latest["department"] == depts["_dept"])
        & (depts["_dept_first"] <= latest[BATCH_ORDER]), "left")
    changes = resolved.withColumn(
        "department_key", F.coalesce(F.col("department_key"), F.lit(-1).cast("bigint"))
    ).drop("_dept", "_dept_first")
    table = upsert(current, changes, ["employee_id"], EMPLOYEE_VALUES, "employee_key")
    if current is None:
        table = with_member(table, UNKNOWN_EMPLOYEE, "employee_key")
    return table, rejections


def load_dim_program(current: DataFrame | None, student_feed: DataFrame,
                     course_lookup: DataFrame | None = None) -> DataFrame:
    """Insert the lookup's codes and every distinct non-blank course text as programs,
    named by the lookup.

    The lookup exists before any run, so its codes are numbered first; a program therefore
    has the same key whether runs are loaded together or one by one.
    """
    codes = (student_feed.filter(present("course"))
             .groupBy(F.col("course").alias("program_code"))
             .agg(F.min(BATCH_ORDER).alias(FIRST_BATCH)))
    if course_lookup is not None:
        listed = course_lookup.select(F.col("course_code").alias("program_code"),
                                      F.lit("").alias(FIRST_BATCH))
        codes = listed.unionByName(codes).groupBy("program_code").agg(
            F.min(FIRST_BATCH).alias(FIRST_BATCH))
    members = current.filter(F.col("program_key") != -1) if current is not None else None
    table = insert_missing(members, codes, ["program_code"], "program_key")
    if current is None:
        table = table.withColumns({"program_name": F.lit(None).cast("string"),
                                   "program_area": F.lit(None).cast("string")})
    table = table.withColumn("program_name", F.coalesce("program_name", "program_code"))
    if course_lookup is not None:
        table = _named_by_lookup(table, course_lookup)
    table = table.select("program_key", "program_code", "program_name", "program_area", FIRST_BATCH)
    return with_member(table, UNKNOWN_PROGRAM, "program_key")


def _named_by_lookup(programs: DataFrame, course_lookup: DataFrame) -> DataFrame:
    """Name and area from the lookup where it has the code. It is a small fixed table."""
    lookup = F.broadcast(course_lookup.select(
        F.col("course_code").alias("program_code"), F.lit(True).alias("_listed"),
        F.col("program_name").alias("_name"), F.col("program_area").alias("_area")))
    return programs.join(lookup, "program_code", "left").withColumns({
        "program_name": F.coalesce("_name", "program_name"),
        "program_area": F.when(F.col("_listed"), F.col("_area")).otherwise(F.col("program_area")),
    }).drop("_listed", "_name", "_area")


def apply_program_lookup(programs: DataFrame, course_lookup: DataFrame) -> DataFrame:
    """Name and group programs by the lookup, matching the durable program_code.

    Matched codes take the lookup's name and area and keep their keys; lookup codes with
    no member are inserted with new keys; other members keep their values. Applying it
    again changes nothing.
    """
    members = _named_by_lookup(programs.filter(F.col("program_key") != -1), course_lookup)
    listed = course_lookup.select(F.col("course_code").alias("program_code"), "program_name",
                                  "program_area", F.lit("").alias(FIRST_BATCH))
    return insert_missing(members, listed, ["program_code"], "program_key")


def student_attributes(student_rows: DataFrame) -> DataFrame:
    """Typed dimension attributes of staged student rows."""
    return student_rows.filter(present("student_id")).select(
        "student_id", *STUDENT_TEXT,
        safe_number("age_at_enrollment", "smallint").alias("age_at_enrollment"),
        *[safe_flag(src).alias(dst) for dst, src in STUDENT_FLAGS.items()],
        safe_number("admission_grade", "decimal(6,2)").alias("admission_grade"),
        safe_number("previous_qualification_grade", "decimal(6,2)").alias("previous_qual_grade"),
        "load_batch_id", LOADED_AT, BATCH_ORDER)


def load_dim_student(current: DataFrame | None, student_feed: DataFrame
                     ) -> tuple[DataFrame, Rejections]:
    """Upsert students on student_id with 17 typed attributes."""
    accepted, rejections = reject_repeated_keys(student_attributes(student_feed), ["student_id"], "dim_student")
    changes = latest_per_key(accepted, ["student_id"], STUDENT_VALUES)
    table = upsert(current, changes, ["student_id"], STUDENT_VALUES, "student_key")
    if current is None:
        table = with_member(table, UNKNOWN_STUDENT, "student_key")
    return table, rejections
