"""Test column expressions on the kinds of values found in real register data."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from stakeline.functions import numbers, parsing, text
from stakeline.sources import spreadsheet
from tests.made_up import make_df

NBSP = "\N{NO-BREAK SPACE}"


@pytest.fixture
def check(spark):
    def check_cases(column_fn, cases, data_type="string"):
        input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
        results = input_df.select(column_fn(col("value"))).collect()
        assert dict(zip(cases, (row[0] for row in results), strict=True)) == cases

    return check_cases


def test_clean_code_trims_whitespace(check):
    check(
        text.clean_code,
        {f" 0170{NBSP}": "0170", f"{NBSP} ": None, "": None, "a b": "a b"},
    )


def test_name_key_ignores_case_spaces_and_punctuation(check):
    cases = {
        "Blå-Øy 2 a/s": "BLÅØY2AS",
        "Groß GmbH": "GROGMBH",
        "ООО Мир": "",
        None: None,
    }
    check(text.name_key, cases)


def test_first_name_extracts_first_word(check):
    cases = {
        "  åse  Lie": "ÅSE",
        "Ann-Mari Lie": "ANN-MARI",
        "Weiß": "WEIẞ",
        " ": "",
        None: None,
    }
    check(text.first_name, cases)


def test_title_case_capitalizes_after_any_non_letter(check):
    cases = {
        "ØVST-B2B A/S": "Øvst-B2B A/S",
        " o'NEIL  ЁЖ\n": " O'Neil  Ёж\n",
        "": "",
        None: None,
    }
    check(text.title_case, cases)


def test_initials_split_on_hyphens_and_whitespace(check):
    cases = {
        "ZOVRA TREL-GALT": "Z.T.G.",
        f"åse{NBSP}\tLie": "å.L.",
        " - ": "?",
        None: "?",
    }
    check(text.initials, cases)


def test_parse_number_accepts_only_finite_decimals(check):
    valid_cases = {
        " 12 ": 12.0,
        "1e3": 1000.0,
        "-.5": -0.5,
        "+7.": 7.0,
        "60000000000": 6e10,
    }
    invalid_inputs = [
        "12,00",
        "1 000",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x1p3",
        "1\n",
        "",
    ]
    check(
        parsing.parse_number,
        {**valid_cases, **dict.fromkeys(invalid_inputs), None: None},
    )


def test_parse_amount_accepts_decimal_comma_or_point(check):
    cases = {
        "1234,5": 1234.5,
        " -2.25": -2.25,
        "1.000,5": None,
        "kr 500": None,
        "0 - 500": None,
    }
    check(parsing.parse_amount, cases)


def test_parse_headcount_rounds_half_away_from_zero(check):
    cases = {
        "7.5": 8,
        "-2.5": -3,
        " 12 ": 12,
        "1e2": 100,
        "2.49999999999999999999": 2,
        "1e-99": 0,
    }
    check(
        parsing.parse_headcount,
        {**cases, "5-9": None, "1e30": None, "3e9": 3_000_000_000},
    )
    check(
        lambda value: parsing.parse_headcount(value, "int"), {"3e9": None, "12.0": 12}
    )


def test_parse_date_accepts_only_valid_day_month_year_dates(check):
    valid_cases = {" 1.2.2026 ": date(2026, 2, 1), "29.02.2024": date(2024, 2, 29)}
    invalid_inputs = [
        "31.02.2026",
        "29.2.1500",
        "2026-02-01",
        "1.2.26",
        "001.2.2026",
        "1.1.0000",
        "",
    ]
    check(parsing.parse_date, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_whole_units_rounds_half_to_even(check):
    check(
        numbers.whole_units, {0.5: 0, 1.5: 2, -2.5: -2, 2.75: 3, 1e300: None}, "double"
    )


def test_percentage_rounds_half_up(check):
    check(
        lambda count: numbers.percentage(count, lit(20_000), 2),
        {201: 1.01, 1: 0.01},
        "long",
    )


def test_correlation_skips_incomplete_pairs_and_is_null_for_constant_column(spark):
    rows = [(1.0, 2.0, 0.1), (2.0, 4.0, 0.1), (3.0, 6.0, 0.1), (None, -50.0, 7.0)]
    x = col("x")
    y = col("y")
    constant = col("constant")
    pairs_df = make_df(spark, "x double, y double, constant double", rows)
    result = pairs_df.agg(
        numbers.correlation(x, y), numbers.correlation(x, constant)
    ).first()
    assert tuple(result) == (pytest.approx(1), None)


def test_spreadsheet_numbers_round_to_one_place_with_decimal_comma(check):
    cases = {
        12.0: "12",
        1.25: "1,3",
        -1.25: "-1,2",
        -0.04: "0",
        100.0: "100",
        1e10: "10000000000",
    }
    blank_cases = {None: "", float("inf"): ""}
    check(
        lambda _: spreadsheet.format_decimal_cell("value"),
        {**cases, **blank_cases},
        "double",
    )


def test_spreadsheet_text_is_quoted_only_when_needed(check):
    cases = {
        "a;b": '"a;b"',
        'a"b': '"a""b"',
        "a\nb": '"a\nb"',
        " a,\rb ": " a,\rb ",
        None: "",
    }
    check(spreadsheet.text_cell, cases)
