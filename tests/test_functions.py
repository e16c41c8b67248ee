"""Column functions for hand-typed text, rounding, ratios and calendar names."""

import datetime as dt

from pyspark.sql import functions as F

from tallyho.functions import (blank_to_null, first_digits, id_array, month_name, money, pct, ratio,
                               round_half_up, unit_number, week_start_monday, weekday_name)


def _one_col(spark, values, kind, fn):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_blank_to_null(spark):
    got = _one_col(spark, ["x", "", "  ", "null", "NULL", None, " y "], "string", blank_to_null)
    assert got == ["x", None, None, None, None, None, " y "]


def test_id_array(spark):
    got = _one_col(spark, ["4", "1, 5", "2,6", "", "null", None, "3, x", " 7 ,8,7"], "string", id_array)
    assert got == [[4], [1, 5], [2, 6], None, None, None, None, [7, 8, 7]]


def test_unit_number(spark):
    got = _one_col(spark, ["20km", "13.4 km", "13.4", "25KM", "null", "", None, "km", ".5"], "string",
                   lambda c: unit_number(c, "km"))
    assert [None if g is None else float(g) for g in got] == [20.0, 13.4, 13.4, 25.0, None, None, None, None, 0.5]


def test_first_digits(spark):
    got = _one_col(spark, ["32 minutes", "27mins", "15 minute", "10", "null", "", None], "string", first_digits)
    assert got == [32, 27, 15, 10, None, None, None]


def test_round_half_up_on_the_written_decimal(spark):
    got = _one_col(spark, [1.005, -1.005, 2.675, 0.125, None], "double", round_half_up)
    assert got == [1.01, -1.01, 2.68, 0.13, None]


def test_ratio_and_pct_are_null_for_zero_denominators(spark):
    df = spark.createDataFrame([(1, 4), (3, 0), (2, None)], "n int, d int")
    got = [tuple(r) for r in df.select(ratio(F.col("n"), F.col("d")), pct(F.col("n"), F.col("d"))).collect()]
    assert got == [(0.25, 25.0), (None, None), (None, None)]


def test_money_is_exact(spark):
    from decimal import Decimal
    got = _one_col(spark, [123456789012345, -5, 0], "bigint", money)
    assert got == [Decimal("1234567890123.45"), Decimal("-0.05"), Decimal("0.00")]


def test_calendar_names(spark):
    days = [dt.date(2020, 3, 1), dt.date(2020, 3, 2), dt.date(2021, 1, 1)]
    assert _one_col(spark, days, "date", weekday_name) == ["Sunday", "Monday", "Friday"]
    assert _one_col(spark, days, "date", month_name) == ["March", "March", "January"]
    assert _one_col(spark, days, "date", week_start_monday) == [dt.date(2020, 2, 24), dt.date(2020, 3, 2),
                                                               dt.date(2020, 12, 28)]
