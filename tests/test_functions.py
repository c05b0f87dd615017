from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardwright.functions.money import exact_mean, reported_mean
from cardwright.functions.parsing import (
    parse_as,
    parse_cvv,
    parse_expiry,
    parse_iso_date,
    parse_user_number,
)
from cardwright.functions.places import EARTH_RADIUS_KM, great_circle_km
from cardwright.functions.text import collated, folded
from cardwright.functions.times import is_on_dates, seconds_between


def assert_converts(spark, convert, expected):
    input_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("text"))
    assert dict(input_df.select("text", convert(F.col("text"))).collect()) == expected


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


def test_two_digit_expiry_year_pivots_at_70(spark):
    expected = {
        "12/31/69": date(2069, 12, 31),
        "1/1/70": date(1970, 1, 1),
        "02/29/00": date(2000, 2, 29),
    }
    assert_converts(spark, parse_expiry, expected)


def test_invalid_or_malformed_expiry_parses_to_null(spark):
    assert_converts(
        spark,
        parse_expiry,
        dict.fromkeys(["02/29/23", "", "1/1/2024", "1/1/24\n", "31/10/26", "a/b/cd"]),
    )


def test_iso_date_parsing_requires_exact_format_and_valid_date(spark):
    invalid_cases = dict.fromkeys(
        ["2029-2-28", "2029-02-29", "2029-02", "0000-01-01", "2029-02-28 00:00:00"]
    )
    assert_converts(
        spark, parse_iso_date, {"2028-02-29": date(2028, 2, 29), **invalid_cases}
    )


def test_integer_parsing_strips_leading_zeros_and_rejects_invalid_input(spark):
    assert_converts(
        spark,
        parse_cvv,
        {"007": 7, "12x": None, " 12": None, "-12": None, "١٢": None, "1" * 10: None},
    )
    assert_converts(
        spark,
        parse_user_number,
        {"007": 7, "9" * 18: 10**18 - 1, "0" * 19: None, "7b": None, "": None},
    )


def test_decimal_parsing_returns_null_instead_of_rounding_or_overflowing(spark):
    expected = {
        "-0.5": Decimal("-0.50"),
        "99999999.99": Decimal("99999999.99"),
        "1.234": None,
        "100000000": None,
    }
    assert_converts(spark, lambda text: parse_as(text, "decimal(10,2)"), expected)


def test_collated_equality_ignores_case_and_accents_but_not_spaces(spark):
    expected = {
        "GERMANY": True,
        "Gérmany": True,
        "Gérmany": True,
        "Germany ": False,
        "Germania": False,
    }
    assert_converts(spark, lambda text: collated(text) == "Germany", expected)


def test_folding_trims_lowercases_and_strips_accents_across_scripts(spark):
    expected = {
        " Türkiye ": "turkiye",
        "TÜRKİYE": "turkiye",
        "Ёлка": "елка",
        "a  b": "a  b",
        "한": "한",
    }
    assert_converts(spark, folded, expected)


@pytest.mark.parametrize(
    ("total", "count", "expected"),
    [
        ("0.01", 20, "0.001"),
        ("-0.01", 20, "-0.001"),
        ("9.99", 20_000, "0.001"),
        ("9.98", 20_000, "0.000"),
        ("123456789012345678.91", 2_000_000_000_000, "61728.395"),
    ],
)
def test_mean_is_rounded_half_away_from_zero_twice(spark, total, count, expected):
    assert evaluate_column(
        spark, reported_mean(F.lit(Decimal(total)), F.lit(count).cast("bigint"))
    ) == Decimal(expected)


def test_mean_is_null_when_count_is_zero(spark):
    assert evaluate_column(spark, exact_mean(F.lit(Decimal(0)), F.lit(0))) is None


def test_elapsed_time_ignores_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    start, end = (
        F.lit(text).cast("timestamp_ntz")
        for text in ("2024-03-10 01:30:00", "2024-03-10 03:30:00.5")
    )
    assert evaluate_column(spark, seconds_between(start, end)) == 7200.5


def test_date_filter_includes_start_of_day_and_excludes_next_midnight(spark):
    expected = {
        "2015-04-29 00:00:00": True,
        "2015-04-29 23:59:59.999999": True,
        "2015-04-30 00:00:00": False,
    }
    assert_converts(
        spark,
        lambda text: is_on_dates(text.cast("timestamp_ntz"), [date(2015, 4, 29)]),
        expected,
    )


def test_antipodal_distance_is_half_earth_circumference(spark):
    distance = great_circle_km(F.lit(48.1), F.lit(11.5), F.lit(-48.1), F.lit(-168.5))
    assert evaluate_column(spark, distance) == pytest.approx(math.pi * EARTH_RADIUS_KM)
