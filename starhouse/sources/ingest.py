"""Staging from CSV files as the sources deliver them.

A load run is a folder with one header CSV per feed, or a folder of part files in its
place. Every cell is staged as the text it is. The student source has headers of its own,
lacks two columns and has no key, so its rows are renamed, filled up and numbered.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.parsing import normalize_nulls
from starhouse.operators.keys import number_rows
from starhouse.session import path_exists
from starhouse.sources.feeds import FEED_COLUMNS
from starhouse.sources.staging import StagingError, StagingResult, stage_run

# The file that a run's folder holds for each feed.
DELIVERED_FILES = {"donor": "donors.csv", "donation": "donations.csv", "employee": "employees.csv",
                   "staff_hours": "staff_hours.csv", "student": "student_dropout_raw.csv"}

# Header of the public student-dropout dataset -> staged column name (35 columns).
STUDENT_SOURCE_HEADERS = {
    "Marital status": "marital_status",
    "Application mode": "application_mode",
    "Application order": "application_order",
    "Course": "course",
    "Daytime/evening attendance": "attendance_type",
    "Previous qualification": "previous_qualification",
    "Nacionality": "nationality",
    "Mother's qualification": "mothers_qualification",
    "Father's qualification": "fathers_qualification",
    "Mother's occupation": "mothers_occupation",
    "Father's occupation": "fathers_occupation",
    "Displaced": "displaced",
    "Educational special needs": "educational_special_needs",
    "Debtor": "debtor",
    "Tuition fees up to date": "tuition_fees_up_to_date",
    "Gender": "gender",
    "Scholarship holder": "scholarship_holder",
    "Age at enrollment": "age_at_enrollment",
    "International": "international",
    "Curricular units 1st sem (credited)": "sem1_units_credited",
    "Curricular units 1st sem (enrolled)": "sem1_units_enrolled",
    "Curricular units 1st sem (evaluations)": "sem1_units_evaluations",
    "Curricular units 1st sem (approved)": "sem1_units_approved",
    "Curricular units 1st sem (grade)": "sem1_units_grade",
    "Curricular units 1st sem (without evaluations)": "sem1_units_without_evaluations",
    "Curricular units 2nd sem (credited)": "sem2_units_credited",
    "Curricular units 2nd sem (enrolled)": "sem2_units_enrolled",
    "Curricular units 2nd sem (evaluations)": "sem2_units_evaluations",
    "Curricular units 2nd sem (approved)": "sem2_units_approved",
    "Curricular units 2nd sem (grade)": "sem2_units_grade",
    "Curricular units 2nd sem (without evaluations)": "sem2_units_without_evaluations",
    "Unemployment rate": "unemployment_rate",
    "Inflation rate": "inflation_rate",
    "GDP": "gdp",
    "Target": "target",
}
# Staged student columns the dataset does not provide; they load as NULL.
STUDENT_ABSENT_COLUMNS = ["previous_qualification_grade", "admission_grade"]


def read_raw_csv(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """A header CSV with every column as text; quoted fields may hold commas and doubled quotes.

    With ``line_breaks`` they may hold those too, but each file is then read whole by one
    task, so a large source should come in many files. All files must have the same header.
    """
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", line_breaks)
            .option("inferSchema", False).option("enforceSchema", False).csv(path))


def conform_columns(df: DataFrame, rename_map: dict[str, str],
                    null_columns: list[str] = ()) -> DataFrame:
    """Rename source headers and add the named absent columns as NULL text."""
    renamed = df.withColumnsRenamed({k: v for k, v in rename_map.items() if k in df.columns})
    missing = {c: F.lit(None).cast("string") for c in null_columns if c not in renamed.columns}
    return renamed.withColumns(missing) if missing else renamed


def file_position() -> list[Column]:
    """``_file``, ``_split`` and ``_row`` of a DataFrame read straight from files.

    They are the file, the split's start offset and the row's position within its split,
    which together order rows as they are in the files.
    """
    return [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_row")]


def lineage(batch_id: str, loaded_at: dt.datetime) -> list[Column]:
    """``src_file_name``, ``load_batch_id`` and ``loaded_at_utc`` of a DataFrame read straight from files."""
    return [F.col("_metadata.file_name").alias("src_file_name"), F.lit(batch_id).alias("load_batch_id"),
            F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at_utc")]


def assign_row_ids(df: DataFrame, out: str = "student_id", fmt: str = "STU%05d") -> DataFrame:
    """Number rows 1, 2, ... in file order and format the number as an id.

    Ids are positions: reordering the source file reassigns them, so a source with a
    durable key of its own should use that instead. ``df`` must have the columns of
    :func:`file_position`.
    """
    numbered = number_rows(df, ["_file", "_split", "_row"], out="_n")
    ided = numbered.withColumn(out, F.format_string(fmt, F.col("_n")))
    return ided.select(out, *[c for c in df.columns if c not in ("_file", "_split", "_row", out)])


def read_delivered_feed(spark: SparkSession, folder: str, feed: str, batch_id: str,
                        loaded_at: dt.datetime) -> DataFrame:
    """One feed of a run's folder with the staged column names, missing values as NULL, and lineage."""
    path = f"{folder}/{DELIVERED_FILES[feed]}"
    if not path_exists(spark, path):
        raise StagingError(f"expected source file not found: {path}")
    raw = read_raw_csv(spark, path, line_breaks=True)
    expected = [*STUDENT_SOURCE_HEADERS] if feed == "student" else FEED_COLUMNS[feed][2]
    if sorted(raw.columns) != sorted(expected):
        raise StagingError(f"{path}: the header lacks {sorted(set(expected) - set(raw.columns))} "
                           f"and has {sorted(set(raw.columns) - set(expected))} instead")
    placed = raw.select("*", *file_position(), *lineage(batch_id, loaded_at))
    if feed == "student":
        placed = assign_row_ids(conform_columns(placed, STUDENT_SOURCE_HEADERS, STUDENT_ABSENT_COLUMNS))
    return normalize_nulls(placed, FEED_COLUMNS[feed][2])


def stage_delivery(spark: SparkSession, folder: str, batch_id: str, loaded_at: dt.datetime,
                   root: str) -> StagingResult:
    """Stage the CSV files of a run's folder: all five feeds or none.

    A file with only a header is an empty delivery. A missing file or a header with other
    columns fails the run; the feeds' steps are logged either way.
    """
    return stage_run(spark, lambda feed: read_delivered_feed(spark, folder, feed, batch_id, loaded_at),
                     batch_id, root)


def control_totals(spark: SparkSession, runs: Iterable[tuple[str, str]]) -> DataFrame:
    """Totals per staged column of some runs, given as pairs of run id and snapshot folder.

    ``row_count``, ``filled_count``, ``distinct_count`` and ``character_count`` compared with
    those of the source show text that was lost or has moved to another column. Columns of
    feeds without rows have zeros. Equal texts are counted first, so a column costs one
    row per distinct text in the shuffle.
    """
    runs = list(runs)
    parts = []
    for _, table, columns in FEED_COLUMNS.values():
        staged = spark.read.parquet(*[f"{path}/{table}" for _, path in runs])
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
        counted = (staged.select("load_batch_id", cells.alias("cell")).groupBy("load_batch_id", "cell")
                   .agg(F.count("*").alias("n")).select("load_batch_id", "cell.*", "n"))
        none = spark.createDataFrame([(batch_id, c, None, 0) for batch_id, _ in runs for c in columns],
                                     "load_batch_id string, column_name string, value string, n long")
        parts.append(counted.unionByName(none).select("load_batch_id", F.lit(table).alias("feed"), "column_name", "value", "n"))
    filled = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    return reduce(DataFrame.unionByName, parts).groupBy("load_batch_id", "feed", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(filled).alias("filled_count"), F.count("value").alias("distinct_count"),
        F.coalesce(F.sum(F.col("n") * F.char_length("value")), F.lit(0)).alias("character_count"))
