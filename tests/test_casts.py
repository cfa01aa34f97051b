"""Lenient casts from raw text, on hand-picked values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow.functions import casts


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("x")).first()["x"]


@pytest.mark.parametrize("value, expected", [
    ("CSH", None), ("2", 2.0), ("1.9", 1.9), (" 2 ", 2.0), ("1e2", 100.0), ("-3.5", -3.5),
    (".5", 0.5), ("1.", 1.0), ("1,234.50", None), ("$12.30", None), ("abc", None), ("", None),
    (None, None), ("1d", None), ("Infinity", None), ("NaN", None),
])
def test_float(spark, value, expected):
    got = one(spark, casts.text_to_float, value)
    assert got == (pytest.approx(expected) if expected is not None else None)


@pytest.mark.parametrize("value, expected", [
    ("1.9", 1), ("n/a", None), ("1d", None), (" 42", 42), ("264.0", 264), ("-1", -1), ("-1.9", -1),
    ("0", 0), ("NV", None), ("007", 7), ("9", 9), ("1e2", None), ("", None), (None, None),
    ("2147483647", 2147483647), ("2147483648", None), (".5", 0), ("-.5", 0), ("+3", 3),
])
def test_int(spark, value, expected):
    assert one(spark, casts.text_to_int, value) == expected


@pytest.mark.parametrize("value, expected", [
    ("2018-01-01 23:59:59", dt.date(2018, 1, 1)), ("x", None), ("  2017-03-04 10:00:00", dt.date(2017, 3, 4)),
    ("2017-02-30 10:00:00", None), ("0000-00-00 00:00:00", None), ("17/01/2017 10:00:00", None),
    ("NULL", None), ("", None), ("2016-07-01", dt.date(2016, 7, 1)), ("2016-7-01 10:00:00", None),
])
def test_date(spark, value, expected):
    assert one(spark, casts.text_to_date, value) == expected


@pytest.mark.parametrize("value, epoch", [
    ("2018-01-01 23:59:59", 1514851199), (" 2018-01-01 00:00:00 ", 1514764800), ("2017-02-30 10:00:00", None),
    ("2018-01-01", None), ("2018-01-01 24:00:00", None), ("2018-01-01T10:00:00", None), (None, None),
])
def test_utc_timestamp(spark, value, epoch):
    got = one(spark, lambda c: F.unix_seconds(casts.text_to_utc_timestamp(c)), value)
    assert got == epoch


def test_checked_int_raises_beyond_32_bits(spark):
    df = spark.createDataFrame([(2**31,)], "v bigint")
    with pytest.raises(Exception, match="does not fit a 32-bit int"):
        df.select(casts.checked_int(F.col("v"), "pickup_datetime")).collect()


def test_both_timestamp_casts_agree(spark):
    texts = ["2018-03-11 02:30:00", " 2018-11-04 01:30:00 ", "2016-02-29 23:59:59", "2018-02-29 10:00:00", "0000-01-01 00:00:00",
             "0001-01-01 00:00:00", "1582-10-10 00:00:00", "9999-12-31 23:59:59", "2016-12-31 23:59:60", "2018-13-01 00:00:00",
             "2018-01-01 24:00:00", "2018-01-01T00:00:00", "2018-01-01 00:00:00Z", "2018-01-01 00:00:00\n", "2018-01-01", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    both = rows.select("t", F.unix_micros(casts.text_to_utc_timestamp("t")).alias("a"), F.unix_micros(casts.wide_row_timestamp("t")).alias("b")).collect()
    assert [r.a for r in both] == [r.b for r in both] and sum(r.b is not None for r in both) == 6
