"""Table-driven tests for column expressions, run with ANSI mode on and off."""

import datetime
import math

import pytest
from pyspark.sql.functions import col, lit, struct

from quotemill.functions import dates, labels, names, numbers, parsing
from tests.compare import collect_rows
from tests.markets import day, create_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, settings):
    settings("spark.sql.ansi.enabled", request.param)

    def check_cases(column_fn, input_type, cases):
        input_df = create_df(
            spark, f"value {input_type}", [(value,) for value in cases]
        )
        results = [
            result
            for (result,) in collect_rows(input_df.select(column_fn(col("value"))))
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return check_cases


def test_pct_change_from_zero_is_null(check):
    check(
        lambda initial: numbers.pct_change(initial, lit(5.0)),
        "double",
        {4.0: 25.0, 0.0: None, -1.0: -600.0},
    )


def test_round_pct_rounds_ties_toward_positive_infinity(check):
    ties = {
        2.5: 3,
        -2.5: -2,
        -0.5: 0,
        2.4999999999: 3,
        -2.5000000001: -2,
        2.49999: 2,
        -2.50001: -3,
    }
    extremes = {
        2.0**52 + 1: 2**52 + 1,
        -(2.0**63): -(2**63),
        2.0**63: None,
        math.inf: None,
        math.nan: None,
    }
    check(numbers.round_pct, "double", {**ties, **extremes, None: None})


def test_two_decimal_text_rounds_ties_away_from_zero(check):
    cases = {
        1.005: "1.01",
        -1.005: "-1.01",
        1.0049999999: "1.01",
        -0.001: "0.00",
        1e10: "10000000000.00",
        None: "NaN",
    }
    check(labels.two_decimal_text, "double", cases)


def test_trend_label_adds_plus_sign_only_for_gains(check):
    check(
        lambda pct: labels.format_trend_label(lit(2017), pct),
        "bigint",
        {3: "2017: +3%", -1: "2017: -1%", 0: "2017: 0%"},
    )


@pytest.mark.parametrize("bound", [0.8, 1.2, 5.0])
def test_threshold_checks_match_rounded_comparisons(check, bound):
    boundaries = [float(f"{bound + offset:.9f}") for offset in (-5e-9, 0, 5e-9)]
    values = [
        value
        for boundary in boundaries
        for value in (
            math.nextafter(boundary, 0),
            boundary,
            math.nextafter(boundary, 9),
        )
    ]

    def matches_rounded_comparison(value):
        rounded = numbers.round_float_noise(value)
        actual = struct(numbers.at_least(value, bound), numbers.at_most(value, bound))
        return actual == struct(rounded >= bound, rounded <= bound)

    check(matches_rounded_comparison, "double", dict.fromkeys(values, True))


def test_clamp_preserves_null(check):
    check(
        lambda value: numbers.clamp(value, 0.5),
        "double",
        {2.0: 0.5, -2.0: -0.5, 0.1: 0.1, None: None},
    )


def test_parse_price_accepts_only_finite_decimals(check):
    invalid = [
        "",
        " 1",
        "1 ",
        "1\n",
        "x",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1,204.50",
        ".",
        "1e",
        "١",
    ]
    valid = {"1": 1.0, "-1.5": -1.5, "+.5": 0.5, "5.": 5.0, "1.3823E+02": 138.23}
    check(parsing.parse_price, "string", {**valid, **dict.fromkeys(invalid)})


def test_parse_volume_accepts_only_64_bit_integers(check):
    invalid = ["", "1.5", "1.0", "1e3", " 1", "12,300", str(2**63)]
    check(
        parsing.parse_volume,
        "string",
        {"+007": 7, "-1": -1, str(2**63 - 1): 2**63 - 1, **dict.fromkeys(invalid)},
    )


def test_parse_date_accepts_only_valid_zero_padded_dates(check):
    invalid = [
        "",
        "2016-02-30",
        "2015-02-29",
        "2016-1-4",
        "2016-01",
        "15/01/2018",
        "2016-01-04 00:00",
        "0000-01-01",
    ]
    check(
        parsing.parse_date,
        "string",
        {"2016-02-29": day("2016-02-29"), **dict.fromkeys(invalid)},
    )


def test_utc_buckets_ignore_session_time_zone(check):
    end_of_day = datetime.datetime(2019, 1, 14, 23, 59, 59, 999999, datetime.UTC)
    pre_epoch = datetime.datetime(1969, 12, 31, 23, 30, tzinfo=datetime.UTC)
    expected_hours = {
        end_of_day: datetime.datetime(2019, 1, 14, 23),
        pre_epoch: datetime.datetime(1969, 12, 31, 23),
    }
    check(dates.utc_hour, "timestamp", expected_hours)
    check(
        dates.utc_date,
        "timestamp",
        {end_of_day: day("2019-01-14"), pre_epoch: day("1969-12-31")},
    )


def test_name_key_normalizes_spelling_variants_and_preserves_words(check):
    variants = [
        "Acme & Sons Corp.",
        " ACME AND SONS CORPORATION",
        "The Ácme &amp; Son&#39;s, Corp",
        "ＡCME&SONS CORP",
    ]
    edge_cases = {
        "Straße L.P.": "STRASSELP",
        "UNLIMITED THE": "UNLIMITEDTHE",
        "𠮷 CO": "𠮷CO",
        "?!": "?!",
    }
    check(
        names.name_key,
        "string",
        {**dict.fromkeys(variants, "ACMEANDSONSCORP"), **edge_cases},
    )
