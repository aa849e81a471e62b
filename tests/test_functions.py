"""Column functions: parsing, standardization, delay and rounding."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from plantpulse.functions import (
    delay_days,
    parse_date_exact,
    parse_timestamp_exact,
    round_half_even,
    standardize_delivery_status,
    standardize_order_status,
)


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize(
    "label,expected",
    [
        ("\tOpen\n", "OPEN"),
        ("in  progress", "UNKNOWN"),
        ("In Progress", "IN_PROGRESS"),
        (" CONFIRMED", "CONFIRMED"),
        ("ＯＰＥＮ", "UNKNOWN"),  # full-width letters
        ("IN_PROGRESS", "UNKNOWN"),
        ("", "UNKNOWN"),
        (None, "UNKNOWN"),
        ("cancelled", "UNKNOWN"),
    ],
)
def test_order_status(spark, label, expected):
    assert _one(spark, standardize_order_status, label) == expected


@pytest.mark.parametrize(
    "label,expected",
    [
        (" delivered ", "DELIVERED"),
        ("Complete", "DELIVERED"),
        ("completed", "DELIVERED"),
        ("LATE\t", "LATE"),
        ("on time", "ON_TIME"),
        ("ONTIME", "ON_TIME"),
        ("On  Time", "UNKNOWN"),
        ("ON_TIME", "UNKNOWN"),
        ("Partially Delivered", "UNKNOWN"),
    ],
)
def test_delivery_status(spark, label, expected):
    assert _one(spark, standardize_delivery_status, label) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-05 10:00:00", datetime(2024, 1, 5, 10)),
        ("2024-02-29 23:59:59", datetime(2024, 2, 29, 23, 59, 59)),
        ("2024-02-30 10:00:00", None),
        ("2024-13-01 00:00:00", None),
        ("2024-01-05T10:00:00", None),
        ("2024/01/05 10:00:00", None),
        ("05.01.2024 10:00", None),
        (" 2024-01-05 10:00:00", None),
        ("2024-01-05 10:00:00\n", None),
        ("2024-01-05  10:00:00", None),
        ("2024-1-5 10:00:00", None),
        ("2024-01-05 24:00:00", None),
        ("", None),
        ("not-a-date", None),
        (None, None),
    ],
)
def test_parse_timestamp_exact(spark, text, expected):
    assert _one(spark, parse_timestamp_exact, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("2024-01-05", datetime(2024, 1, 5)), ("TBD", None), ("2024-13-01", None), ("2024-01-05 00:00:00", None)],
)
def test_parse_date_exact(spark, text, expected):
    assert _one(spark, parse_date_exact, text) == expected


@pytest.mark.parametrize(
    "expected_at,actual_at,days",
    [
        ("2024-01-05 00:00:00", "2024-01-04 23:00:00", -1),
        ("2024-01-05 00:00:00", "2024-01-05 23:00:00", 0),
        ("2024-01-05 00:00:00", "2024-01-03 23:00:00", -2),
        ("2024-01-02 12:00:00", "2024-01-03 06:00:00", 0),
    ],
)
def test_delay_is_floored(spark, expected_at, actual_at, days):
    df = spark.createDataFrame([(expected_at, actual_at)], "e string, a string").select(
        F.col("e").cast("timestamp_ntz").alias("e"), F.col("a").cast("timestamp_ntz").alias("a")
    )
    assert df.select(delay_days("a", "e")).collect()[0][0] == days


@pytest.mark.parametrize(
    "num,den,places,expected",
    [(4, 32, 2, 0.12), (15, 24, 2, 0.62), (15, 40, 2, 0.38), (23, 40, 2, 0.57), (28, 43, 4, 0.6512), (-1, 300, 2, 0.0)],
)
def test_round_half_even(spark, num, den, places, expected):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    got = df.select(round_half_even(F.col("n") / F.col("d"), places).alias("r")).collect()[0]["r"]
    assert got == expected
    assert str(got) != "-0.0"
