"""CSV export of report rows for people and tools outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def export_csv(df: DataFrame, path: str) -> None:
    """Header CSV: fields with commas or quotes are quoted (inner quotes doubled), NULL
    is an empty field, dates ISO, no index column."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    (text.write.mode("errorifexists").option("header", True).option("quote", '"')
     .option("escape", '"').option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd").csv(path))


# Null marker for reading that never occurs in text: with it, an unquoted empty field
# reads as NULL and a quoted empty field ("") as an empty string.
NEVER_IN_TEXT = "\u0000"


def read_exported_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported folder back with every column as text, NULLs and empty strings
    kept apart."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.schema(schema).option("header", True).option("quote", '"')
            .option("escape", '"').option("multiLine", True)
            .option("nullValue", NEVER_IN_TEXT).csv(path))
