"""Test column functions against Python reference implementations and hand-calculated results."""

from __future__ import annotations

import random
import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import concat_ws

from smeltery import functions
from smeltery.plans.silver import cleanse_sales, standardize_value
from smeltery.session import create_small_dataframe
from smeltery.sources.feeds import SALES
from tests.support import collect_tuples

# Prefixes and suffixes used to generate malformed test input.
PADDING = [
    "",
    "",
    "",
    " ",
    "  ",
    "\t",
    "\n",
    "\r",
    "\x00",
    "\x7f",
    "\xa0",
    "0",
    "+",
    "-",
    ".",
    "L",
]


def applied(spark, expr, inputs):
    df = create_small_dataframe(spark, [(text,) for text in inputs], "text string")
    # The shuffle stops Spark from constant-folding the expression, so the generated code runs.
    return dict(collect_tuples(df.repartition(1).select("text", expr)))


def generate_padded_values(base_values):
    rng = random.Random(0)
    padded_values = {
        rng.choice(PADDING) + value + rng.choice(PADDING) for value in base_values * 40
    }
    return [*padded_values, *base_values, None]


def parse_integer(text, bits):
    if text is None or not re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def parse_date(text, pattern):
    match = re.fullmatch(pattern, text or "")
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


@pytest.fixture(params=["spark", "as_if_large"])
def session(request):
    """Provide a Spark session, parametrized to cover ANSI mode on and off."""
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("rule", "bits"), [(functions.to_int, 32), (functions.to_bigint, 64)]
)
def test_integers_are_parsed_strictly(session, rule, bits):
    boundaries = [2**31, 2**63, *(10**exponent for exponent in range(20))]
    numbers = [
        str(boundary + offset) for boundary in boundaries for offset in (-1, 0, 1)
    ]
    inputs = generate_padded_values([*numbers, "", "1.0", "1e3", "1 2", "٣", "0x1F"])
    expected = {text: parse_integer(text, bits) for text in inputs}
    assert applied(session, rule("text"), inputs) == expected


@pytest.mark.parametrize(
    ("rule", "pattern"),
    [
        (functions.iso_date, r" *([0-9]{4})-([0-9]{2})-([0-9]{2}) *"),
        (functions.digit_date, r"([0-9]{4})([0-9]{2})([0-9]{2}) *"),
    ],
)
def test_dates_are_parsed_strictly(session, rule, pattern):
    years = [
        "0000",
        "0001",
        "999",
        "1582",
        "1900",
        "2000",
        "2023",
        "2024",
        "9999",
        "12024",
    ]
    month_days = [
        "00-10",
        "01-00",
        "01-31",
        "02-29",
        "04-31",
        "10-10",
        "12-31",
        "13-01",
        "3-1",
        "03",
    ]
    dashed_dates = [f"{year}-{month_day}" for year in years for month_day in month_days]
    inputs = generate_padded_values(
        [
            *dashed_dates,
            *(text.replace("-", "") for text in dashed_dates),
            "2024-01-31T00",
            "0",
        ]
    )
    expected = {text: parse_date(text, pattern) for text in inputs}
    assert applied(session, rule("text"), inputs) == expected


def test_digit_date_validates_every_character(session):
    valid_date = "20240111"
    noise_chars = [*PADDING, "T", "/", ":", "é", "٣"]
    inputs = [
        valid_date[:position] + first + second + valid_date[position + num_replaced :]
        for position in range(len(valid_date) + 1)
        for first, second in product(noise_chars, repeat=2)
        for num_replaced in range(3)
    ]
    expected = {
        text: parse_date(text, r"([0-9]{4})([0-9]{2})([0-9]{2}) *") for text in inputs
    }
    assert applied(session, functions.digit_date("text"), expected) == expected


def test_amounts_are_repaired_from_raw_values(session):
    cases = {
        ("20", "2", "10"): (20, 2, 10),
        (None, "2", "10"): (20, 2, 10),
        ("-7", "2", "10"): (20, 2, 10),
        ("19", "2", "10"): (20, 2, 10),
        ("20", "2", "-10"): (20, 2, 10),
        ("20", "2", None): (20, 2, 10),
        ("20", "2", "0"): (0, 2, 10),
        ("20", "0", None): (20, 0, None),
        ("20", None, "10"): (20, None, 10),
        ("bad", "2", "10"): (None, 2, 10),
        ("20", "2", "bad"): (20, 2, None),
        ("-7", "2", "0"): (0, 2, -3),
        (None, "70000", "70000"): (None, 70000, 70000),
        ("5", "70000", "70000"): (5, 70000, 70000),
        ("-2147483648", "-1", None): (None, -1, None),
    }
    raw_df = create_small_dataframe(
        session, [(None,) * 6 + row for row in cases], SALES.bronze_schema
    )
    repaired_df = cleanse_sales(raw_df).select("sls_sales", "sls_quantity", "sls_price")
    assert collect_tuples(repaired_df) == list(cases.values())


def test_codes_are_standardized_and_unknown_codes_map_to_na(spark):
    expected = {
        "m": "Male",
        " FEMALE ": "Female",
        "\tM": "n/a",
        "x": "n/a",
        "": "n/a",
        None: "n/a",
    }
    assert applied(spark, standardize_value("gen", "text"), expected) == expected


def test_unknown_countries_are_trimmed_and_preserved(spark):
    expected = {
        "Germany ": "DE",
        "us": "USA",
        " Peru ": "Peru",
        "  ": "n/a",
        None: "n/a",
    }
    assert applied(spark, standardize_value("cntry", "text"), expected) == expected


def test_standardize_handles_quotes_and_backslashes(spark):
    expr = functions.standardize("text", {"Côte d'Ivoire": ["c\\i", "d'i"]})
    expected = {"C\\I": "Côte d'Ivoire", "D'I": "Côte d'Ivoire", "CI": "n/a"}
    assert applied(spark, expr, expected) == expected


@pytest.mark.parametrize(
    ("ignore_case", "lower_case"), [(False, "nasK1"), (True, "K1")]
)
def test_prefix_is_stripped_once(spark, ignore_case, lower_case):
    expr = functions.strip_prefix("text", "NAS", ignore_case=ignore_case)
    expected = {
        "NASK1": "K1",
        "NASNASK1": "NASK1",
        "XNAS": "XNAS",
        "nasK1": lower_case,
        None: None,
    }
    assert applied(spark, expr, expected) == expected


def test_splits_composite_key_and_defaults_invalid_integer(spark):
    key_parts = concat_ws("|", *functions.split_key("text", width=2))
    expected = {"AB-CD-1": "AB|CD-1", "AB-": "AB|", "A": "A|", None: ""}
    assert applied(spark, key_parts, expected) == expected
    expected = {" 7": 7, "7.5": -1, None: -1}
    assert applied(spark, functions.to_int_or("text", -1), expected) == expected


def test_loose_keys_ignore_only_ascii_case_and_trailing_spaces(spark):
    expected = {"Kn1  ": "kn1", " KN1": " kn1", "KÉ": "kÉ", "K\t": "k\t", None: None}
    assert applied(spark, functions.loose_key("text"), expected) == expected


def test_survivor_returns_first_populated_value(spark):
    rows = [("Male", "Female"), ("n/a", "Female"), (None, "Male"), ("n/a", None)]
    actual_df = create_small_dataframe(spark, rows, "a string, b string").select(
        functions.survivor("a", "b")
    )
    assert collect_tuples(actual_df) == [("Male",), ("Female",), ("Male",), ("n/a",)]
