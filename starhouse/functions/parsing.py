"""Safe conversions from raw feed text to typed values.

Every feed column arrives as nullable text. These expressions never raise: text that
does not fit the rule or the target type becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell values that a CSV reader treats as missing (whole cell, case-sensitive).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Numbers: optional minus, digits, optional point followed by digits.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
INTEGER_TEXT = r"^-?[0-9]+\z"

# Accepted date layouts, each guarded by the shape of the text.
DATE_LAYOUTS = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", "yyyy-M-d"),
    (r"^[0-9]{8}\z", "yyyyMMdd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "MM/dd/yyyy"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token_to_null(c: Column | str) -> Column:
    """NULL when the whole cell is one of the missing-value tokens; other text unchanged."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def normalize_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply :func:`null_token_to_null` to the given (default: all string) columns."""
    names = columns if columns is not None else [
        f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({n: null_token_to_null(n) for n in names})


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or only spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def present(c: Column | str) -> Column:
    """True when the text holds something other than spaces."""
    c = _col(c)
    return c.isNotNull() & (F.trim(c) != "")


def safe_number(c: Column | str, data_type: str) -> Column:
    """Text to a number type; NULL when malformed or out of the type's range.

    Integer types accept no decimal point; decimals round half-up to their scale.
    """
    text = F.trim(_col(c))
    pattern = DECIMAL_TEXT if data_type.startswith("decimal") else INTEGER_TEXT
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def safe_flag(c: Column | str) -> Column:
    """Text to boolean: true/false in any case, or an integer text (non-zero is true)."""
    text = F.lower(F.trim(_col(c)))
    return (F.when(text == "true", F.lit(True))
            .when(text == "false", F.lit(False))
            .when(text.rlike(INTEGER_TEXT), text.rlike("[1-9]")))


def safe_date(c: Column | str) -> Column:
    """Text to date in one of :data:`DATE_LAYOUTS`; impossible dates become NULL."""
    text = F.trim(_col(c))
    parsed = [F.when(text.rlike(shape), F.try_to_date(text, fmt))
              for shape, fmt in DATE_LAYOUTS]
    return F.coalesce(*parsed)
