"""The column helpers: parsing, durations and rounding with exactly defined results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deskflow.functions.expr import fixed2, lenient_int, minutes_between, parse_time, round2


def test_minutes_count_whole_second_boundaries(spark):
    df = spark.createDataFrame(
        [("2025-01-01 00:00:00.900", "2025-01-01 00:00:01.100"),
         ("2025-01-01 00:00:01.100", "2025-01-01 00:00:00.900"),
         ("2025-03-09 01:59:59.900", "2025-03-09 03:00:00.100"),
         ("2025-01-01 00:00:00", None)],
        "a string, b string",
    ).select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    got = [r[0] for r in df.select(minutes_between("a", "b")).collect()]
    assert got == [1 / 60, -1 / 60, 3601 / 60, None]


def test_minutes_ignore_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-03-09 01:30:00", "2025-03-09 03:30:00")], "a string, b string")
        df = df.select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
        assert df.select(minutes_between("a", "b")).first()[0] == 120.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("text, expected", [
    ("12", 12), ("12.0", 12), (" 7 ", 7), ("-3", -3), ("12.5", None), ("", None), ("N/A", None), (None, None),
    ("1e3", None),
])
def test_lenient_integer_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(lenient_int("v", df.schema["v"].dataType)).first()[0] == expected


@pytest.mark.parametrize("text, ok", [
    ("2025-01-15 10:00:00.000", True), ("2025-01-15 10:00:00", True), ("2025-02-30 10:00:00", False),
    ("31/12/2025 10:00", False), ("N/A", False), ("", False), (" 2025-01-15 10:00:00", False),
    ("2025-01-15", False), ("2025-01-15 24:00:00", False),
])
def test_time_text(spark, text, ok):
    df = spark.createDataFrame([(text,)], "v string")
    value = df.select(parse_time("v", df.schema["v"].dataType)).first()[0]
    assert (value is not None) == ok


def test_rounding_halves_on_the_double_and_no_negative_zero(spark):
    df = spark.createDataFrame([(1.005,), (-0.001,), (2.675,), (0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got[:2] == [1.0, 0.0] and str(got[1]) == "0.0"
    assert got[3] == 0.13 and got[4] is None


def test_two_decimal_text(spark):
    df = spark.createDataFrame([(1234.5,), (-0.5,), (12345678.9,)], "x double")
    assert [r[0] for r in df.select(fixed2("x")).collect()] == ["1234.50", "-0.50", "12345678.90"]
