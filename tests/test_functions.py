import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from controlscope.functions import (
    add_dates, add_timestamps, aging_bucket, iso_date_text, norm, parse_amount, parse_number, risk_rating,
)


def _one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def _parsed(spark, values, add):
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    return [r.out for r in add(df, {"out": "v"}).orderBy("i").collect()]


def test_norm_strips_unicode_white_space_and_is_idempotent(spark):
    values = [None, "", "  Yes ", "\tNO ", " Terminated　", "a b"]
    got = _one_col(spark, values, norm)
    assert got == ["", "", "yes", "no", "terminated", "a b"]
    twice = _one_col(spark, values, lambda c: norm(norm(c)))
    assert twice == got


def test_parse_date_formats_and_century(spark):
    values = ["2026-1-5", "1/5/2026", "1/5/68", "1/5/69", "2026-02-30", "1/5/26", " 2026-01-05 ",
              "2026-01-05 10:00:00", "tbd", None, ""]
    got = _parsed(spark, values, add_dates)
    assert got == [dt.date(2026, 1, 5), dt.date(2026, 1, 5), dt.date(2068, 1, 5), dt.date(1969, 1, 5),
                   None, dt.date(2026, 1, 5), dt.date(2026, 1, 5), None, None, None, None]


def test_parse_timestamp_layouts(spark):
    values = ["2026-05-20", "5/20/2026", "2026-05-20 08:15:00", "2026-05-20T08:15:00Z",
              "2026-05-20T08:15:00+02:00", "2025-02-29", "never", "N/A", "1/10/2026T08:15:00Z",
              "6/28/26", "2026-5-2", "2026-05-20 08:15:60", "2026-05-20 24:00:00"]
    got = _parsed(spark, values, add_timestamps)
    assert got == [
        dt.datetime(2026, 5, 20), dt.datetime(2026, 5, 20), dt.datetime(2026, 5, 20, 8, 15),
        dt.datetime(2026, 5, 20, 8, 15), dt.datetime(2026, 5, 20, 8, 15), None, None, None, None,
        dt.datetime(2026, 6, 28), dt.datetime(2026, 5, 2), None, None,
    ]


def test_iso_date_text_blank_for_null(spark):
    got = _one_col(spark, [dt.date(2026, 1, 5), None], iso_date_text, "date")
    assert got == ["2026-01-05", ""]


def test_parse_amount_accounting_forms(spark):
    values = ["$1,200.50", "($90)", "(-5)", "abc", None, " 12.5 ", "NaN", "inf", "1_000", "",
              "-90.00", "($12.00)", "0.005", "-0.005", "0.004"]
    got = _one_col(spark, values, parse_amount)
    assert got == [Decimal("1200.50"), Decimal("-90.00"), Decimal("0.00"), Decimal("0.00"),
                   Decimal("0.00"), Decimal("12.50"), Decimal("0.00"), Decimal("0.00"),
                   Decimal("0.00"), Decimal("0.00"), Decimal("-90.00"), Decimal("-12.00"),
                   Decimal("0.01"), Decimal("-0.01"), Decimal("0.00")]


def test_parse_number_accepts_decimals_only(spark):
    got = _one_col(spark, ["4.0", "2.5", " 3 ", "often", "", None, "1e1", "-2"], parse_number)
    assert got == [4.0, 2.5, 3.0, None, None, None, None, -2.0]


def test_aging_buckets_inclusive(spark):
    got = _one_col(spark, [0, 1, 30, 31, 60, 61, 90, 91, 120, 121, -5, None], aging_bucket, "int")
    assert got == ["Current", "1-30", "1-30", "31-60", "31-60", "61-90", "61-90", "91-120",
                   "91-120", "120+", "Current", "Unknown"]


def test_risk_rating_gaps_are_unknown(spark):
    got = _one_col(spark, [0.0, 1.0, 4.0, 4.5, 5.0, 9.6, 10.0, 19.0, 20.0, 25.0, None], risk_rating,
                   "double")
    assert got == ["Unknown", "Low", "Low", "Unknown", "Medium", "Unknown", "High", "High",
                   "Critical", "Critical", "Unknown"]
