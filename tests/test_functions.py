"""Tests for column expressions, using inputs small enough to verify by hand."""

import datetime

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from latebird.functions import temporal
from latebird.functions.columns import any_flag_set, round_stable, same_value_flag
from latebird.functions.geo import great_circle_km
from latebird.functions.holidays import holiday_flag, is_observed_holiday
from latebird.functions.labels import delay_band, threshold_label
from latebird.functions.text import parse_us_date, parse_year
from latebird.operators.reshape import create_small_df
from tests.support import settings


def evaluate(spark, schema, inputs, expression):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in create_small_df(spark, rows, schema).select(expression).collect()
    ]


@pytest.mark.parametrize(
    ("function", "kind", "cases"),
    [
        (
            temporal.hhmm_to_hour,
            "int",
            {5: 0, 959: 9, 2359: 23, 2400: 0, 2500: 25, -1: -1},
        ),
        (temporal.raw_hour, "int", {2400: 24, None: None}),
        (
            temporal.is_clock_time,
            "int",
            {0: True, 2400: True, 2401: False, 60: False, None: False},
        ),
        (temporal.weekend_flag, "int", {1: 0, 5: 0, 6: 1, 7: 1, None: 0}),
        (
            temporal.extended_weekend_flag,
            "int",
            {1: 1, 2: 0, 5: 1, 6: 0, 7: 0, None: 0},
        ),
        (temporal.week_of_month, "int", {1: 1, 7: 1, 8: 2, 28: 4, 29: 5, None: None}),
        (
            temporal.day_band,
            "int",
            {3: "night", 4: "early_morning", 20: "evening", 24: None},
        ),
        (threshold_label, "double", {-5.0: 0, 15.0: 0, 15.5: 1, None: None}),
        (
            delay_band,
            "double",
            {15.0: "on_time", 60.0: "small", 61.0: "large", None: None},
        ),
        (
            parse_year,
            "string",
            {"1999": 1999, "0000": None, "None": None, "1999\n": None},
        ),
        (
            parse_us_date,
            "string",
            {
                "02/29/2004": datetime.date(2004, 2, 29),
                "02/29/2003": None,
                "2/9/2004": None,
            },
        ),
    ],
)
def test_single_column_functions(spark, function, kind, cases):
    assert evaluate(spark, f"x {kind}", cases, function("x")) == list(cases.values())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_dates_are_null(spark, ansi):
    parts = [
        (2004, 2, 29),
        (2003, 2, 29),
        (2004, 13, 1),
        (0, 1, 1),
        (10000, 1, 1),
        (2004, None, 1),
    ]
    date_col = temporal.date_from_parts("y", "m", "d")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        dates = evaluate(spark, "y int, m int, d int", parts, date_col)
    assert dates == [datetime.date(2004, 2, 29), None, None, None, None, None]


def collect_holidays(spark, year, predicate):
    days = sequence(lit(datetime.date(year, 1, 1)), lit(datetime.date(year, 12, 31)))
    holidays_df = spark.range(1).select(explode(days).alias("day")).filter(predicate)
    return [f"{row.day:%m-%d}" for row in holidays_df.collect()]


def test_holidays_in_2004(spark):
    assert " ".join(collect_holidays(spark, 2004, holiday_flag("day") == 1)) == (
        "01-01 01-19 02-16 05-31 07-04 07-05 09-06 10-11 11-11 11-25 12-24 12-25 12-31"
    )
    assert collect_holidays(spark, 2004, is_observed_holiday("day")) == [
        "07-05",
        "12-24",
        "12-31",
    ]


def test_holidays_are_flagged_from_their_effective_year(spark):
    date_parts = [
        (1985, 1, 21),
        (1986, 1, 20),
        (2020, 6, 19),
        (2021, 6, 18),
        (2021, 6, 19),
    ]
    dates = [*(datetime.date(*parts) for parts in date_parts), None]
    assert evaluate(spark, "day date", dates, holiday_flag("day")) == [0, 1, 0, 1, 1, 0]


def test_great_circle_distance(spark):
    schema = "a double, b double, c double, d double"
    points = [
        (0.0, 0.0, 0.0, 1.0),
        (0.0, 0.0, 0.0, 180.0),
        (-12.0, -94.0, 12.0, 86.0),
        (40.0, -74.0, 34.0, -118.0),
        (8.0, 0.0, 8.0, 0.0),
        (8.0, None, 8.0, 0.0),
    ]
    distances = evaluate(spark, schema, points, great_circle_km("a", "b", "c", "d"))
    assert distances[:4] == pytest.approx(
        [111.195, 20015.118, 20015.118, 3923.613], abs=1e-3
    )
    assert distances[4:] == [0.0, None]
    assert distances == evaluate(
        spark, schema, points, great_circle_km("c", "d", "a", "b")
    )


def test_flags_treat_null_as_unset(spark):
    pairs = [(1, 1), (1, 0), (None, 1), (None, None)]
    assert evaluate(spark, "a int, b int", pairs, same_value_flag("a", "b")) == [
        1,
        0,
        0,
        0,
    ]
    assert evaluate(spark, "a int, b int", pairs, any_flag_set("a", "b")) == [
        True
    ] * 3 + [False]


def test_rounding_ignores_floating_point_noise(spark):
    values = [2.675, 2.6749999999999, -0.125, 1e300]
    rounded = evaluate(spark, "x double", values, round_stable(col("x"), 2))
    assert rounded == [2.68, 2.68, -0.13, 1e300]
