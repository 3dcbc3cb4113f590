import datetime as dt
from decimal import Decimal

from starhouse.functions.parsing import (
    is_blank, normalize_nulls, safe_date, safe_flag, safe_number)


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_null_tokens_become_null_and_other_text_stays(spark):
    values = ["", "NA", "N/A", "#N/A", "NaN", "null", "None", "n/a", "NULL", " ", "na", "x ", None]
    out = normalize_nulls(_one_col(spark, values)).collect()
    got = [r.v for r in out]
    assert got == [None] * 9 + [" ", "na", "x ", None]


def test_safe_number_rules(spark):
    values = ["12", " 7 ", "12.0", "-1", "99999", "1e2", "13,5", "$25.00", "abc", "", None, ".5"]
    df = _one_col(spark, values).select(
        safe_number("v", "smallint").alias("s"), safe_number("v", "decimal(6,2)").alias("d"))
    rows = [(r.s, r.d) for r in df.collect()]
    assert rows == [
        (12, Decimal("12.00")), (7, Decimal("7.00")), (None, Decimal("12.00")),
        (-1, Decimal("-1.00")), (None, None), (None, None), (None, None), (None, None),
        (None, None), (None, None), (None, None), (None, None)]


def test_safe_number_rounds_half_up_and_rejects_overflow(spark):
    df = _one_col(spark, ["1.005", "2.675", "10000.00", "9999.994"]).select(
        safe_number("v", "decimal(6,2)").alias("d"))
    assert [r.d for r in df.collect()] == [Decimal("1.01"), Decimal("2.68"), None,
                                          Decimal("9999.99")]


def test_safe_flag_rules(spark):
    values = ["True", "false", " TRUE ", "1", "0", "2", "-3", "00", "yes", "t", "", None]
    df = _one_col(spark, values).select(safe_flag("v").alias("f"))
    assert [r.f for r in df.collect()] == [True, False, True, True, False, True, True, False,
                                          None, None, None, None]


def test_safe_date_layouts_and_impossible_dates(spark):
    values = ["2024-03-05", "2024-3-5", "20240305", "03/05/2024", " 2024-03-05 ", "2024-02-30",
              "2024-03", "2024-03-05x", "3/5/2024", "bad-date", "13/01/2024", None]
    df = _one_col(spark, values).select(safe_date("v").alias("d"))
    d = dt.date(2024, 3, 5)
    assert [r.d for r in df.collect()] == [d, d, d, d, d, None, None, None, None, None, None,
                                          None]


def test_is_blank(spark):
    df = _one_col(spark, ["", "   ", "IT ", None]).select(is_blank("v").alias("b"))
    assert [r.b for r in df.collect()] == [True, True, False, True]


def test_text_with_a_line_feed_is_no_number_flag_or_date(spark):
    df = _one_col(spark, ["12\n", "1\n", "2024-01-02\n"]).select(
        safe_number("v", "int").alias("n"), safe_number("v", "decimal(6,2)").alias("d"), safe_flag("v").alias("f"),
        safe_date("v").alias("day"))
    assert {tuple(r) for r in df.collect()} == {(None, None, None, None)}
