import json
import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyspark import DateRange, Scope
from tallyspark.functions import dates, json_values, text, tolerance
from tallyspark.functions.arrays import median
from tallyspark.functions.tiers import DEFAULT_PRICES, PriceList, tier_of_price
from tallyspark.functions.tolerance import DEFAULT_TOLERANCE

COUNTS_SCHEMA = "first bigint, second bigint"


@pytest.fixture
def check(spark):
    """Assert that a column function maps each input (scalar or tuple) to its expected result."""

    def assert_maps(column_func, schema: str, expected: dict) -> None:
        rows = [key if isinstance(key, tuple) else (key,) for key in expected]
        df = spark.createDataFrame(rows, schema)
        results = df.select(column_func(*map(F.col, df.columns))).collect()
        assert {key: result for key, (result,) in zip(expected, results)} == expected

    return assert_maps


def test_tolerance_allows_five_mismatches_and_rejects_null_counts(check):
    cases = {
        (0, 0): True,
        (0, 5): True,
        (0, 6): False,
        (None, 0): False,
        (3, None): False,
    }
    check(DEFAULT_TOLERANCE.agree, COUNTS_SCHEMA, cases)


def test_tolerance_threshold_is_inclusive(check):
    check(
        DEFAULT_TOLERANCE.allowed,
        "n bigint",
        {40_000: 433.0, 0: 5.0, -3: 5.0, None: None},
    )
    check(
        DEFAULT_TOLERANCE.agree,
        COUNTS_SCHEMA,
        {(40_000, 39_567): True, (40_000, 39_566): False},
    )


def test_tolerance_is_symmetric_and_scales_with_larger_count(check):
    def is_within_tolerance(first, second):
        expected = max(first, second) / 100
        return abs(first - second) <= max(5, expected + 1.65 * math.sqrt(expected))

    counts = [0, 5, 6, 237, 243, 303, 309, 310, 9_883, 9_884, 10_000]
    check(
        DEFAULT_TOLERANCE.agree,
        COUNTS_SCHEMA,
        {pair: is_within_tolerance(*pair) for pair in product(counts, counts)},
    )


def test_one_sided_tolerance_allows_surplus_but_limits_shortfall(check):
    check(
        DEFAULT_TOLERANCE.keeps_up,
        COUNTS_SCHEMA,
        {(10, 900): True, (10, 5): True, (10, 4): False},
    )


def test_allowed_pct_returns_tolerance_as_percentage(check):
    check(DEFAULT_TOLERANCE.allowed_pct, "n bigint", {0: 100.0, 50: 10.0, None: None})


def test_percentages_handle_zero_and_null_counts(check):
    null_cases = {(None, 0): None, (0, None): None, (None, 4): None, (4, None): None}
    check(
        tolerance.ratio_pct,
        COUNTS_SCHEMA,
        {(0, 0): 100.0, (3, 0): 0.0, (8, 4): 200.0, **null_cases},
    )
    check(
        tolerance.match_pct,
        COUNTS_SCHEMA,
        {(0, 0): 100.0, (8, 4): 50.0, (4, 8): 50.0, **null_cases},
    )


def test_rounded_pct_rounds_half_up(check):
    def expected_pct(numerator, denominator):
        return (Decimal(100 * numerator) / denominator).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )

    pairs = product([0, 1, 23, 107, 201, 5_000], [3, 32, 160, 800, 4_000, 20_000])
    check(
        tolerance.rounded_pct,
        COUNTS_SCHEMA,
        {pair: expected_pct(*pair) for pair in pairs},
    )


def test_strict_date_parses_only_valid_iso_dates(check):
    invalid = [
        "2025-02-30",
        "2025-3-1",
        "2025-03-01 ",
        "2025-03-01\n",
        "0000-01-01",
        "2025",
        None,
    ]
    check(
        dates.strict_date,
        "t string",
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_strict_clock_time_preserves_timestamps_in_dst_gap(check):
    invalid = [
        "2025-03-09 24:00:00",
        "2025-03-09T02:30:00",
        "2025-03-09 02:30:00.5",
        "2025-03-09",
    ]
    expected = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        **dict.fromkeys(invalid),
    }
    check(dates.strict_clock_time, "t string", expected)


def test_epoch_date_is_null_for_zero_or_out_of_range_seconds(check):
    expected = {86_399: date(1970, 1, 1), -1: date(1969, 12, 31), 0: None, 10**17: None}
    check(dates.epoch_date, "s bigint", expected)


def test_week_starts_on_monday_across_year_boundary(check):
    monday = date(2024, 12, 30)
    check(dates.week_start, "d date", {monday: monday, date(2025, 1, 5): monday})


def test_email_normalization_trims_unicode_whitespace_and_lowercases_only_ascii(check):
    padded = f"{chr(0x3000)}\tA@B.example{chr(0xA0)}"
    expected = {
        padded: "a@b.example",
        "ÉA@b.example": "Éa@b.example",
        " ": None,
        None: None,
    }
    check(text.normal_email, "t string", expected)


def test_median_of_odd_and_even_lengths(spark):
    df = spark.createDataFrame(
        [([9, 1, 2],), ([9, 1, 2, 5],), ([7],)], "days array<bigint>"
    )
    assert [value for (value,) in df.select(median(F.col("days"))).collect()] == [
        2,
        3.5,
        7,
    ]


def test_json_validation_requires_single_complete_object(check):
    # Synthetic payloads, truncated at every position or otherwise deliberately malformed.
    payload = json.dumps(
        {"a": 1, "list": [{"b": "}"}, {"b": True}], "inner": {"c": None}}
    )
    invalid = [payload[:length] for length in range(len(payload))]
    invalid += [
        None,
        "null",
        "[]",
        f"[{payload}]",
        f"{payload}x",
        f"{payload}}}",
        payload * 2,
    ]
    invalid += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        '{"z": "\t"}',
        "<html>",
    ]
    invalid += [
        '{"a":1},"b":2',
        '{"a":1},{"b":2}',
        '{"a":1}],"b":[2',
        '{"a":1}]}',
        '{"a":"x"},{}',
    ]
    valid = [
        payload,
        f"\n {payload} ",
        "{}",
        '{"a": "wrong type"}',
        '{"list": [1, [2], {"b": 3}]}',
    ]
    expected = dict.fromkeys(invalid, False) | dict.fromkeys(valid, True)

    def is_parsed(body):
        return json_values.parse_object(
            body, "a int, list array<struct<b: string>>"
        ).isNotNull()

    check(json_values.is_json_object, "t string", expected)
    check(is_parsed, "t string", expected)


def test_json_counts_must_be_integers_or_digit_strings(check):
    invalid = ["1.5", "12.0", '" 12"', '"-3"', '""', "true", "null", "[1]"]
    expected = {"12": 12, '"012"': 12, "-3": -3, **dict.fromkeys(invalid)}
    check(lambda col: json_values.as_count(F.parse_json(col)), "t string", expected)


def test_tier_upper_bounds_are_inclusive(check):
    cases = {
        (1, "-1"): 99,
        (1, "10000"): 99,
        (1, "10000.01"): 499,
        (1, "50000.01"): 1299,
        (1, "500000.01"): 2499,
        (1, "3000000"): 2499,
        (1, "3000000.01"): 3999,
        (10039, "1000000"): 1299,
        (10039, "1000000.01"): 2499,
        (30000, "100000"): 499,
        (30000, "100000.01"): 1299,
    }
    expected = {
        (tenant, Decimal(revenue)): tier for (tenant, revenue), tier in cases.items()
    }
    check(DEFAULT_PRICES.tier, "tenant bigint, revenue decimal(28,2)", expected)


def test_tier_of_price_rounds_half_to_even(check):
    check(
        tier_of_price,
        "p decimal(18,2)",
        {Decimal("498.50"): 498, Decimal("99.50"): 100},
    )


@pytest.mark.parametrize("bounds", [(5,), (9, 5)])
def test_price_list_rejects_missing_or_unsorted_bounds(bounds):
    with pytest.raises(ValueError):
        PriceList(tiers=(1, 2, 3), bounds=bounds)


def test_trailing_scope_ends_yesterday():
    days = Scope.trailing(date(2025, 1, 2), days=3).days
    assert days.dates() == [date(2024, 12, 30), date(2024, 12, 31), date(2025, 1, 1)]


def test_date_range_rejects_start_after_end():
    with pytest.raises(ValueError):
        DateRange(date(2025, 1, 2), date(2025, 1, 1))
