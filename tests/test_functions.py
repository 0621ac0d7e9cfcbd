"""Unit tests for the column expressions. Invalid inputs are synthetic."""

from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanstrata.functions import dates, loans, numbers, text
from loanstrata.functions.sql import literal
from loanstrata.session import with_defaults
from loanstrata.sources.tables import create_small_table
from tests.support import parse_utc

NON_WHITESPACE_CHARS = (
    "a~!\x00\x7fé\N{ZERO WIDTH SPACE}\N{BYTE ORDER MARK}\N{GRINNING FACE}"
)


def evaluate_rule(spark, rule, values, data_type="string") -> list:
    df = create_small_table(spark, [[value] for value in values], f"x {data_type}")
    return [row[0] for row in df.select(rule("x")).collect()]


def assert_rule_outputs(spark, rule, cases: dict, data_type="string") -> None:
    assert (
        dict(zip(cases, evaluate_rule(spark, rule, cases, data_type), strict=True))
        == cases
    )


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with with_defaults(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.text(text.WHITE_SPACE + NON_WHITESPACE_CHARS, max_size=6), min_size=60)
)
def test_strip_matches_python_strip(spark, values):
    assert evaluate_rule(spark, text.strip, values) == [
        value.strip() for value in values
    ]


def test_whitespace_pattern_matches_python_isspace(spark):
    characters = [chr(code) for code in range(0x3100)]
    matches = evaluate_rule(
        spark, lambda name: F.col(name).rlike(text.SPACE_PATTERN), characters
    )
    assert matches == [character.isspace() for character in characters]


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash",
        "new\nline",
        "${spark.app.name}",
        0.1,
        float("inf"),
        -3,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_parse_percentage(either_ansi_mode):
    valid = {
        "10.5%": 10.5,
        " 7 %": 7,
        "%+.5%%": 0.5,
        "\xa0-1e1%\N{EM SPACE}": -10,
        "3.": 3,
        "1%2": 12,
    }
    invalid = [
        None,
        "",
        "%",
        "nan",
        "inf",
        "10d",
        "10f",
        "0x1p3",
        "12,50%",
        "1e50",
        "1 2",
    ]
    assert_rule_outputs(
        either_ansi_mode, text.parse_percentage, valid | dict.fromkeys(invalid)
    )
    assert evaluate_rule(
        either_ansi_mode, text.parse_percentage, [13.5, float("nan")], "double"
    ) == [13.5, None]


def test_parse_decimal(either_ansi_mode):
    invalid = [None, "", "$5000", "5%", "10d", "NaN", "-", "1e39", "5\n"]
    assert_rule_outputs(
        either_ansi_mode,
        text.parse_decimal,
        {" 5000 ": 5000, "-2.5E2": -250} | dict.fromkeys(invalid),
    )


def test_parse_month_year(either_ansi_mode):
    valid = {
        "Jan-2015": date(2015, 1, 1),
        "dEC-1999": date(1999, 12, 1),
        "\xa0May-9999\n": date(9999, 5, 1),
    }
    invalid = [
        None,
        "",
        "January-2015",
        "Jan-15",
        "Jan 2015",
        "2015-01",
        "Foo-2015",
        "Jan-0000",
        "Jan-20155",
    ]
    assert_rule_outputs(
        either_ansi_mode, dates.parse_month_year, valid | dict.fromkeys(invalid)
    )


def test_first_integer_parses_loan_terms(either_ansi_mode):
    cases = {
        " 36 months": 36,
        "term 60 months (2 signers)": 60,
        "360mo": 360,
        "open": None,
        "40000": None,
        None: None,
    }
    assert_rule_outputs(either_ansi_mode, text.first_integer, cases)


def test_label_mappings_require_exact_match(spark):
    assert_rule_outputs(
        spark,
        loans.employment_years,
        {"< 1 year": 0, "5 years": 5, "10+ years": 10, "10 years": None},
    )
    assert_rule_outputs(
        spark,
        loans.outcome_flag,
        {"Default": 1, "Fully Paid": 0, "fully paid": None, "Current": None},
    )


def test_risk_band_upper_bounds_are_inclusive(spark):
    cases = {
        0: None,
        629: "Poor",
        629.5: "Fair",
        689: "Fair",
        719: "Good",
        850: "Excellent",
        851: None,
        None: None,
    }
    assert_rule_outputs(
        spark,
        lambda x: F.substring_index(loans.risk_band(F.col(x)), " ", 1),
        cases,
        "float",
    )


def test_credit_history_uses_30_day_months_and_rounds_half_to_even(spark):
    spans = [
        (date(2000, 1, 1), date(2015, 1, 1)),
        (date(2012, 3, 1), date(2015, 3, 1)),
        (date(9999, 1, 1), date.min),
    ]
    months_df = create_small_table(spark, spans, "since date, issued date").select(
        loans.credit_history_months("since", "issued")
    )
    assert [row[0] for row in months_df.collect()] == [183, 36, None]


def test_rounded_percent_rounds_half_to_even(spark):
    assert_rule_outputs(
        spark,
        lambda x: numbers.rounded_percent(F.lit(1), x),
        {32: 3.12, 3: 33.33, 0: None},
        "bigint",
    )


def test_utc_date_and_week_start_ignore_session_time_zone(spark):
    cases = {
        parse_utc("2019-06-30T23:59:59.999999"): date(2019, 6, 24),
        parse_utc("2019-07-01"): date(2019, 7, 1),
    }
    cases[parse_utc("1969-12-28T23:00")] = date(1969, 12, 22)
    assert_rule_outputs(
        spark, lambda x: dates.week_start(dates.utc_date(F.col(x))), cases, "timestamp"
    )


def test_round_to_significant_bits_preserves_order(spark):
    floats = (
        np.random.default_rng(0)
        .integers(0, 2**32, 5000, dtype=np.uint32)
        .view(np.float32)
    )
    values = [
        float("-inf"),
        *np.sort(floats[np.isfinite(floats)]).tolist(),
        float("inf"),
    ]
    rounded = evaluate_rule(
        spark,
        lambda x: numbers.round_to_significant_bits(F.col(x), 12),
        values,
        "float",
    )
    assert rounded == sorted(rounded)
    assert rounded == pytest.approx(values, rel=2**-12, abs=0)
