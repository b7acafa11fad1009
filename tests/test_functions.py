"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime
import math

import pytest

from coldbrew.functions import (
    format_timestamp,
    lenient_date,
    lenient_timestamp,
    most_popular_order_type,
    order_size,
    promo_flag,
    real_total_cost,
    round_to_grid,
    strict_receipt_time,
    tokens,
    weather_date,
    year_prefix_filter,
)

D = datetime.date
T = datetime.datetime

LENIENT_CASES = [
    ("2022-05-16 11:20:33", T(2022, 5, 16, 11, 20, 33)),
    ("2022-02-30 10:00:00", T(2022, 3, 2, 10, 0, 0)),
    ("2022-01-02 25:00:00", T(2022, 1, 3, 1, 0, 0)),
    ("2022-1-2 3:4:5", T(2022, 1, 2, 3, 4, 5)),
    ("2022-01-02 03:04:05 junk", T(2022, 1, 2, 3, 4, 5)),
    ("2022-01-02 03:04:05 UTC", T(2022, 1, 2, 3, 4, 5)),
    ("2022-01-02 03:04:05.000", T(2022, 1, 2, 3, 4, 5)),
    (" 2022-01-02 03:04:05", T(2022, 1, 2, 3, 4, 5)),
    ("2022-01-02 \t03:04:05", T(2022, 1, 2, 3, 4, 5)),
    ("2022-01-31 24:00:00", T(2022, 2, 1, 0, 0, 0)),
    ("2022-04-31 12:00:00", T(2022, 5, 1, 12, 0, 0)),
    ("2022-01-02 03:04:0512", T(2022, 1, 2, 3, 12, 32)),
    ("2022-00-00 00:00:00", T(2021, 11, 30, 0, 0, 0)),
    ("2022-13-01 00:00:00", T(2023, 1, 1, 0, 0, 0)),
    ("0000-13-01 00:00:00", T(1, 1, 1, 0, 0, 0)),
    ("000002022-01-02 03:04:05", T(2022, 1, 2, 3, 4, 5)),
    ("9999-12-31 23:59:59", T(9999, 12, 31, 23, 59, 59)),
    ("9999-12-31 23:59:60", None),
    ("10000-01-01 00:00:00", None),
    ("2022-01-01 00:00:99999999999999999999", None),
    ("2022-01-02T03:04:05", None),
    ("2022-01-02", None),
    ("02/01/2022", None),
    ("n/a", None),
    ("??", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_reading(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _ in LENIENT_CASES], "t string")
        rows = df.select("t", lenient_timestamp("t").alias("ts"), lenient_date("t").alias("d")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    got = {r.t: (r.ts, r.d) for r in rows}
    for text, expected in LENIENT_CASES:
        ts, day = got[text]
        assert ts == expected, text
        assert day == (expected.date() if expected else None), text


def test_strict_receipt_time(spark):
    cases = [
        ("2022-01-02 03:04:05", True),
        ("2022-02-30 10:00:00", False),
        ("2022-01-02 24:00:00", False),
        ("2022-1-2 3:4:5", False),
        ("2022-01-02 03:04:05 UTC", False),
        (" 2022-01-02 03:04:05", False),
        (None, False),
    ]
    df = spark.createDataFrame(cases, "t string, e boolean")
    for row in df.select("e", strict_receipt_time("t").alias("s")).collect():
        assert row.s == row.e


def test_grid_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(40.715, 40.72), (-0.125, -0.13), (-0.001, 0.0), (1.005, 1.01), (None, None)], "x double, e double")
    for row in df.select("e", round_to_grid("x").alias("r")).collect():
        assert row.r == row.e
        if row.r == 0.0:
            assert math.copysign(1.0, row.r) == 1.0


def test_weather_date(spark):
    cases = [(20220516, D(2022, 5, 16)), (20221340, None), (2022023, None), (20220231, None), (0, None), (99999999, None), (None, None)]
    df = spark.createDataFrame(cases, "w int, e date")
    for row in df.select("e", weather_date("w").alias("d")).collect():
        assert row.d == row.e


def test_year_prefix_filter_matches_text_prefix(spark):
    values = [2022, 20221, 202212, 2022123, 20221231, 202212311, 2022123112, 2023, 12022, 0, -2022, 2147483647, None]
    df = spark.createDataFrame([(v,) for v in values], "w int")
    got = {r.w for r in df.where(year_prefix_filter("w", 2022)).collect()}
    assert got == {v for v in values if v is not None and str(v).startswith("2022")}


def test_money_size_and_flags(spark):
    rows = [
        (10.0, 1.5, None, -5.0, "Erroneous"),
        (None, 0.1, -1, None, "Erroneous"),
        (10.0, None, 0, None, "Erroneous"),
        (42.5, 0.05, 1, 40.375, "Tiny"),
        (1.0, 0.0, 3, 1.0, "Small"),
        (1.0, 0.0, 4, 1.0, "Medium"),
        (1.0, 0.0, 10, 1.0, "Medium"),
        (1.0, 0.0, 11, 1.0, "Large"),
    ]
    df = spark.createDataFrame(rows, "t double, d double, n int, cost double, size string")
    for row in df.select("cost", "size", real_total_cost("t", "d").alias("c"), order_size("n").alias("s")).collect():
        assert row.c == row.cost
        assert row.s == row.size


def test_popularity_is_precedence_not_mode(spark):
    df = spark.createDataFrame([(0, 3, 0, 0, 1), (5, 0, 0, 0, 0), (0, 0, 2, 1, 0)], "Erroneous long, Tiny long, Small long, Medium long, Large long")
    labels = [r[0] for r in df.select(most_popular_order_type()).collect()]
    assert labels == ["Large", "Erroneous", "Medium"]


def test_promo_flag(spark):
    df = spark.createDataFrame([(25.0,), (25.1,), (None,), (float("nan"),), (-3.0,)], "t double")
    assert [r[0] for r in df.select(promo_flag("t")).collect()] == [False, True, False, True, False]


def test_tokens_follow_the_space_split_rule(spark):
    # Made-up lines covering every separator case.
    cases = [
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a   ", ["a"]),
        ("   ", []),
        ("", [""]),
        ("a\tb", ["a\tb"]),
        ("x\r", ["x\r"]),
        ("Tea tea Milk", ["Tea", "tea", "Milk"]),
    ]
    df = spark.createDataFrame(cases, "v string, e array<string>")
    for row in df.select("e", tokens("v").alias("t")).collect():
        assert row.t == row.e


def test_format_timestamp_truncates(spark):
    df = spark.createDataFrame([(T(2022, 6, 15, 23, 59, 59, 900000),), (None,)], "a timestamp_ntz")
    got = [r[0] for r in df.select(format_timestamp("a", "yyyy-MM-dd")).collect()]
    assert got == ["2022-06-15", None]
    got = [r[0] for r in df.select(format_timestamp("a", "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == ["2022-06-15 23:59:59", None]
