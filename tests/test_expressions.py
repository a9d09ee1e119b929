"""Scalar expressions: calendar buckets, guarded ratios, display and landing text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake import functions as X


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_month_start_and_date_of_stay_zone_free(spark):
    ts = dt.datetime(2024, 3, 10, 2, 30, 0, 5)
    assert one(spark, X.month_start, ts, "timestamp_ntz") == dt.datetime(2024, 3, 1)
    assert one(spark, X.date_of, ts, "timestamp_ntz") == dt.date(2024, 3, 10)
    assert one(spark, X.month_start_date, dt.date(2024, 2, 29), "date") == dt.date(2024, 2, 1)


@pytest.mark.parametrize("part,whole,expected", [(1, 3, 100 / 3), (0, 5, 0.0), (2, 0, None), (None, 4, None)])
def test_percent_of_guards_zero(spark, part, whole, expected):
    got = spark.createDataFrame([(part, whole)], "p bigint, w bigint").select(X.percent_of("p", "w")).first()[0]
    assert got == (pytest.approx(expected) if expected is not None else None)


@pytest.mark.parametrize("cur,prev,expected", [
    ("150.00", "100.00", 50.0), ("10.00", "300.00", (10 - 300) / 300 * 100), ("5.00", None, 0.0),
    ("5.00", "0.00", 0.0), ("5.00", "-1.00", 0.0), (None, "10.00", None)])
def test_percent_change(spark, cur, prev, expected):
    row = (Decimal(cur) if cur else None, Decimal(prev) if prev else None)
    got = spark.createDataFrame([row], "c decimal(25,2), p decimal(25,2)").select(
        X.percent_change("c", "p")).first()[0]
    assert got == (pytest.approx(expected) if expected is not None else None)


def test_display_text(spark):
    assert one(spark, X.currency_text, Decimal("1234567.8"), "decimal(25,2)") == "$1,234,567.80"
    assert one(spark, X.currency_text, None, "decimal(25,2)") is None
    assert one(spark, X.count_text, 12750, "bigint") == "12,750"
    assert one(spark, X.count_text, 0, "bigint") == "0"


@pytest.mark.parametrize("value,text", [
    (dt.datetime(2024, 3, 10, 2, 30), "2024-03-10T02:30:00"),
    (dt.datetime(2024, 3, 10, 2, 30, 0, 5), "2024-03-10T02:30:00.000005"),
    (dt.datetime(2025, 12, 31, 23, 59, 59, 999999), "2025-12-31T23:59:59.999999"),
    (None, None)])
def test_iso_text_keeps_microseconds(spark, value, text):
    assert one(spark, X.iso_timestamp_text, value, "timestamp_ntz") == text


def test_flags_lines_and_exact_text(spark):
    assert one(spark, X.python_bool_text, True, "boolean") == "True"
    assert one(spark, X.python_bool_text, False, "boolean") == "False"
    assert one(spark, X.one_line, "1 Main St\nApt 2\r\nTown", "string") == "1 Main St, Apt 2, Town"
    assert one(spark, lambda c: X.is_exactly(c, "Active"), "Active ", "string") is False
    assert one(spark, lambda c: X.is_exactly(c, "Active"), None, "string") is False


def test_wall_clock_instant_round_trips_the_day(spark):
    ts = dt.datetime(2024, 3, 10, 2, 30, 15, 123456)
    got = spark.createDataFrame([(ts,)], "v timestamp_ntz").select(
        F.unix_micros(X.wall_clock_instant("v")).alias("m"), X.instant_date(X.wall_clock_instant("v")).alias("d")
    ).first()
    assert got["m"] == int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    assert got["d"] == dt.date(2024, 3, 10)
