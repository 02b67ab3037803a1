"""Tests for money, rounding, text and date expressions, using Python arithmetic as the reference.

The malformed numbers and dates are synthetic test data.
"""

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import at
from tillwise.distributed.constants import literal_table
from tillwise.functions import money, numeric, text, times


def evaluate(spark, expression, schema, inputs):
    records = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in literal_table(spark, records, schema).select(expression).collect()
    ]


def assert_evaluates_to(spark, expression, schema, expected):
    assert (
        dict(zip(expected, evaluate(spark, expression, schema, expected))) == expected
    )


def test_line_total_is_exact_for_typical_and_extreme_values(spark):
    rng = random.Random(3)
    prices = [round(rng.uniform(0, 500), rng.randrange(7)) for _ in range(500)]
    prices += [
        0.00004,
        0.00005,
        1.00005,
        2.34565,
        -2.34565,
        0.1 + 0.2,
        1e9,
        123456789012.3456,
    ]
    inputs = [
        (quantity, price) for price in prices for quantity in (1, -7, 10**12, 2**63 - 1)
    ]
    context = Context(prec=60, rounding=ROUND_HALF_UP)
    expected = [
        context.multiply(
            quantity, context.quantize(Decimal(repr(price)), Decimal("0.0001"))
        )
        for quantity, price in inputs
    ]
    total = money.line_total(F.col("quantity"), F.col("price"))
    assert evaluate(spark, total, "quantity bigint, price double", inputs) == expected


@pytest.mark.parametrize("places", [1, 2])
def test_round_half_even_matches_numpy(spark, places):
    values = np.arange(-3000, 3000) / 1000
    result = evaluate(
        spark, numeric.round_half_even("x", places), "x double", values.tolist()
    )
    assert result == values.round(places).tolist()


def test_percent_returns_null_for_zero_denominator(spark):
    expected = {(3, 7): 42.9, (0, 0): None, (1, 0): None}
    assert_evaluates_to(spark, numeric.percent("a", "b"), "a int, b int", expected)


def test_strips_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {
        "7": "7",
        "\t7 ": "7",
        "\xa07\u3000\n": "7",
        " a b ": "a b",
        "~ ": "~",
        "é\x85": "é",
        "\u200b7": "\u200b7",
        "  ": "",
        "": "",
        None: None,
    }
    assert_evaluates_to(spark, text.strip_whitespace(F.col("x")), "x string", expected)


def test_parse_integer_accepts_only_plain_64_bit_integers(spark):
    expected = {
        " +12 ": 12,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    expected |= dict.fromkeys(
        [str(2**63), "1.0", "1e3", "12 pcs", "\t1", "1\n", "- 1", "٣", " "]
    )
    assert_evaluates_to(spark, text.parse_integer(F.col("x")), "x string", expected)


def test_parse_decimal_accepts_only_decimal_and_scientific_notation(spark):
    expected = {" 2.50": 2.5, ".5": 0.5, "5.": 5.0, "-1E-2": -0.01, "+3": 3.0}
    expected |= dict.fromkeys(
        ["4,75", "1d", "2f", "0x1p3", "Infinity", "NaN", ".", "1e", "\t1"]
    )
    assert_evaluates_to(spark, text.parse_decimal(F.col("x")), "x string", expected)


def test_parse_time_accepts_only_valid_timestamps_in_till_formats(spark):
    expected = {
        "1/3/2011 9:00": at("2011-01-03 09:00"),
        " 02/29/2024 09:05 ": at("2024-02-29 09:05"),
        "3/10/2024 2:30": at("2024-03-10 02:30"),
        "2024-03-10T02:30:15": at("2024-03-10 02:30:15"),
    }
    expected |= dict.fromkeys(
        ["2/30/2024 9:15", "13/1/2024 9:15", "1/1/2024 24:00", "1/1/24 9:00"]
    )
    expected |= dict.fromkeys(
        ["2024-01-01", "2024-1-1 09:00:00", "2024-01-01 09:00:00Z"]
    )
    expected |= dict.fromkeys(["2024-01-01 09:00:60", "1/1/2024 9:5", "now"])
    assert_evaluates_to(spark, text.parse_time(F.col("x")), "x string", expected)


def test_whole_days_between_floors_elapsed_24_hour_periods(spark):
    expected = {
        (at("2011-12-08 18:00"), at("2011-12-10 12:50")): 1,
        (at("2011-12-10 18:00"), at("2011-12-10 12:00")): -1,
        (at("2024-03-09 12:00"), at("2024-03-10 12:00")): 1,
        (at("2024-11-02 12:00"), at("2024-11-03 12:00") - timedelta(microseconds=1)): 0,
        (None, at("2024-01-01")): None,
    }
    elapsed = times.whole_days_between(F.col("a"), F.col("b"))
    assert_evaluates_to(spark, elapsed, "a timestamp_ntz, b timestamp_ntz", expected)


def test_weeks_start_on_monday(spark):
    expected = {
        at("2024-12-29 23:59"): date(2024, 12, 23),
        at("2025-01-01"): date(2024, 12, 30),
    }
    assert_evaluates_to(
        spark, times.week_start(F.col("x")), "x timestamp_ntz", expected
    )
