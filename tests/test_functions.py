"""Tests for column expressions."""

import csv
import io
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimloom.functions.addresses import normalize_address
from claimloom.functions.codes import is_valid_npi, zip5
from claimloom.functions.numbers import percent, to_integer, to_number
from claimloom.functions.spelling import normalized_edit_distance, normalize_letters
from claimloom.functions.times import gap_exceeds, utc_date, format_utc_timestamp
from claimloom.session import session_settings
from tests.made_up import at, table


def assert_expression_maps(
    spark, expression, expected: dict, dtype: str = "string"
) -> None:
    """Assert that the expression, evaluated on column ``x``, maps each key of ``expected`` to its value."""
    results = table(spark, f"x {dtype}", zip(expected)).select(expression).collect()
    assert dict(zip(expected, (row[0] for row in results))) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_number_parses_leniently_to_exact_decimals(spark, ansi):
    valid_cases = {
        "12": "12",
        " 4 ": "4",
        "-1.5": "-1.5",
        "+.5": "0.5",
        "5.": "5",
        "1.2E1": "12",
        "25e-1": "2.5",
    }
    valid_cases |= {
        "0.0000005": "0.000001",
        "0.0000004": "0",
        "1e-999999999": "0",
        "9" * 22: "9" * 22,
    }
    invalid_inputs = [
        "1,234",
        "NaN",
        "Infinity",
        "N/A",
        "",
        " ",
        ".",
        "1e",
        "1d",
        "0x1",
        "1e22",
        "1e999999999",
        "\t1",
        None,
    ]
    expected = {
        **{text: Decimal(value) for text, value in valid_cases.items()},
        **dict.fromkeys(invalid_inputs),
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_maps(spark, to_number("x"), expected)


def test_to_integer_truncates_fractional_part(spark):
    valid_cases = {
        "00100": 100,
        " 12 ": 12,
        "12.7": 12,
        "-3.9": -3,
        "1998.0": 1998,
        "2147483647": 2**31 - 1,
    }
    invalid_inputs = [
        "J1100",
        "0001F",
        "1e3",
        "1,200",
        ".5",
        "",
        "2147483648",
        "12\n",
        None,
    ]
    assert_expression_maps(
        spark, to_integer("x", "int"), {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


def test_percent_rounds_half_up_and_returns_zero_for_zero_denominator(spark):
    assert_expression_maps(
        spark,
        percent(F.lit(5), F.col("x"), scale=1),
        {6: 83.3, 400: 1.3, 0: 0.0},
        "bigint",
    )


def test_zip5_truncation_and_npi_validation(spark):
    assert_expression_maps(
        spark, zip5("x"), {"004170001": "00417", "417": "417", "": "", None: None}
    )
    malformed = [
        " 1000000001",
        "100000001",
        "1000000001\n",
        "100000000A",
        "١" * 10,
        None,
    ]
    assert_expression_maps(
        spark,
        is_valid_npi(F.col("x")),
        {"1000000001": True, **dict.fromkeys(malformed, False)},
    )


def test_normalize_address_standardizes_case_punctuation_and_street_suffixes(spark):
    expected = {
        " 12  Oak Street. ": "12 OAK ST",
        "1 Streeter Avenue,": "1 STREETER AVE",
        " ., ": "",
        None: None,
    }
    assert_expression_maps(spark, normalize_address(F.col("x")), expected)


def test_letter_normalization_and_edit_distance(spark):
    assert_expression_maps(
        spark,
        normalize_letters(F.col("x")),
        {"d'Évry-Ko": "DÉVRYKO", "Nan": "NAN", "NaN": None, " 1": None},
    )
    assert_expression_maps(
        spark,
        normalized_edit_distance(F.col("x"), F.lit("ABCD")),
        {"ABCD": 0.0, "ABD": 0.25, "X": 1.0, None: None},
    )


def test_time_functions_use_utc_regardless_of_session_time_zone(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        x = F.col("x")
        assert_expression_maps(
            spark,
            utc_date(x),
            {at(1): date(2018, 1, 1), before_epoch: date(1969, 12, 31)},
            "timestamp",
        )
        expected_strings = {
            at(1): "2018-01-01 00:01:00",
            before_epoch: "1969-12-31 23:59:59.5",
            None: None,
        }
        assert_expression_maps(
            spark, format_utc_timestamp(x), expected_strings, "timestamp"
        )
        is_gap_exceeded = gap_exceeds(F.lit(at(0)), x, timedelta(minutes=30))
        assert_expression_maps(
            spark,
            is_gap_exceeded,
            {at(30): False, at(30) + timedelta(microseconds=1): True},
            "timestamp",
        )
