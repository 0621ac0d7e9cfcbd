"""Tests for bronze-to-silver cleaning and the marts built from the silver layer."""

from datetime import date

import pytest

from loanstrata.operators.imputation import FillPolicy
from loanstrata.plans import marts
from loanstrata.plans.cleaning import (
    SILVER_COLUMNS,
    clean_loans,
    typed_loans,
    get_rejected_loans,
)
from loanstrata.reports.slicers import saved_filter_kpis, sliced_kpis
from loanstrata.schema import MissingColumnsError
from loanstrata.sources.tables import create_small_table
from tests.support import make_bronze_df, make_loan, to_sorted_rows


def make_silver_df(spark, *loans):
    return typed_loans(make_bronze_df(spark, loans))


def get_last_cleaned_row(spark, loans, *columns, policy=FillPolicy()) -> tuple:
    tagged_loans = [*loans[:-1], {**loans[-1], "id": "last"}]
    return tuple(
        clean_loans(make_bronze_df(spark, tagged_loans), ["id", *columns], policy)
        .filter("id = 'last'")
        .first()
    )[1:]


def test_trims_casts_and_adds_derived_columns(spark):
    row = (
        make_silver_df(
            spark,
            make_loan(
                id="\t87654321 ", loan_status="\xa0Charged Off", issue_d="may-2015"
            ),
        )
        .first()
        .asDict()
    )
    assert tuple(row) == SILVER_COLUMNS
    expected = {
        "id": "87654321",
        "int_rate": 10.5,
        "issue_d": date(2015, 5, 1),
        "term": "36 months",
        "issue_year": 2015,
        "issue_quarter": 2,
        "issue_month": 5,
        "credit_history_months": 187,
        "emp_length_num": 5,
        "term_months": 36,
        "is_default": 1,
        "fico_mid": 702,
        "risk_band": "Good (690–719)",
    }
    assert {name: row[name] for name in expected} == expected


def test_invalid_rows_are_quarantined_with_first_failure_reason(spark):
    loans = [
        make_loan(id="blank status", loan_status="  "),
        make_loan(id="a", loan_amnt=float("nan"), loan_status=None),
        make_loan(id="b", loan_status=None, issue_d=None),
        make_loan(id="c", issue_d=None),
        make_loan(id="d", issue_d=""),
    ]
    assert to_sorted_rows(
        make_silver_df(spark, *loans), "id", "loan_status", "is_default"
    ) == [("blank status", "", None)]
    reasons = dict(
        to_sorted_rows(get_rejected_loans(make_bronze_df(spark, loans)), "id", "reason")
    )
    assert reasons == {
        "a": "missing_amount",
        "b": "missing_status",
        "c": "missing_issue_date",
        "d": "bad_issue_date",
    }


@pytest.mark.parametrize(("others", "filled"), [(19, 9), (18, None)])
def test_imputes_only_when_null_rate_is_at_most_five_percent(spark, others, filled):
    loans = [*[make_loan(dti=float(i)) for i in range(others)], make_loan(dti=None)]
    assert get_last_cleaned_row(spark, loans, "dti") == (filled,)


def test_median_excludes_rejected_rows(spark):
    loans = (
        [make_loan(dti=1.0)] * 19
        + [make_loan(dti=99.0, issue_d=None)] * 30
        + [make_loan(dti=float("nan"))]
    )
    assert get_last_cleaned_row(spark, loans, "dti") == (1,)


def test_integer_column_median_rounds_half_to_even(spark):
    loans = [make_loan(emp_length="5 years", term="4")] * 10 + [
        make_loan(emp_length="6 years", term="5")
    ] * 10
    assert get_last_cleaned_row(
        spark,
        [*loans, make_loan(emp_length=None, term=None)],
        "emp_length_num",
        "term_months",
    ) == (6, 4)


def test_default_flag_is_imputed_unless_excluded_by_policy(spark):
    loans = [make_loan()] * 19 + [make_loan(loan_status="Current")]
    assert get_last_cleaned_row(spark, loans, "is_default") == (0,)
    assert get_last_cleaned_row(
        spark, loans, "is_default", policy=FillPolicy(leave_unfilled=["is_default"])
    ) == (None,)


def test_imputed_fico_score_has_null_risk_band(spark):
    assert get_last_cleaned_row(
        spark,
        [make_loan()] * 19 + [make_loan(fico_range_low=None)],
        "fico_mid",
        "risk_band",
    ) == (702, None)


def test_missing_required_column_raises_with_column_name(spark):
    with pytest.raises(MissingColumnsError, match="issue_d"):
        typed_loans(make_bronze_df(spark, [make_loan()]).drop("issue_d"))
    with pytest.raises(MissingColumnsError, match="credit_summary.*fico_mid"):
        marts.credit_summary(
            typed_loans(make_bronze_df(spark, [make_loan()]).drop("fico_range_low"))
        )


def test_monthly_rates_handle_edge_cases(spark):
    silver_df = make_silver_df(
        spark,
        *[make_loan(issue_d="Jan-2015")] * 31,
        make_loan(issue_d="Jan-2015", loan_status="Default", recoveries=750.0),
        make_loan(issue_d="Jan-2015", loan_status="Current"),
        make_loan(issue_d="Feb-2015", funded_amnt=None),
        make_loan(
            issue_d="Dec-2014",
            loan_status="Default",
            id=None,
            funded_amnt=0.0,
            recoveries=5.0,
        ),
    )
    summary_df = marts.credit_summary(silver_df).select(
        "total_loans", "total_funded", "default_rate", "avg_recovery_rate"
    )
    assert summary_df.collect() == [
        (0, 0, None, 0),
        (32, 320_000, 3.12, 7.5),
        (1, 0, 0, None),
    ]


def test_dominant_risk_band_is_computed_across_grades_with_ties_to_higher_risk(spark):
    poor_fico = {"fico_range_low": 600.0, "fico_range_high": 604.0}
    excellent_fico = {"fico_range_low": 800.0, "fico_range_high": 804.0}
    null_fico_loans = [make_loan(grade="C", fico_range_low=None)] * 3
    silver_df = make_silver_df(
        spark,
        make_loan(grade=None, **poor_fico),
        make_loan(**excellent_fico),
        *null_fico_loans,
    )
    result_df = marts.grade_performance(silver_df).select(
        "grade", "loan_count", "risk_band_dominant"
    )
    assert result_df.collect() == [("B", 1, "Poor (<630)"), ("C", 3, "Poor (<630)")]


def test_states_sort_by_descending_volume_and_purpose_ties_break_alphabetically(spark):
    loans = [
        make_loan(addr_state="TX", purpose=purpose)
        for purpose in ("wedding", "car", None, None)
    ]
    loans += [
        make_loan(addr_state="NY", purpose=None),
        make_loan(addr_state="AK"),
        make_loan(addr_state="FL", loan_status="Current"),
    ]
    states_df = marts.geo_distribution(make_silver_df(spark, *loans)).select(
        "addr_state", "dominant_purpose"
    )
    assert states_df.collect() == [("TX", "car"), ("AK", "car"), ("NY", None)]


@pytest.mark.parametrize(
    ("mart", "key"),
    [("geo_distribution", "addr_state"), ("vintage_analysis", "issue_year")],
)
def test_mart_without_grouping_key_is_empty_with_same_schema(spark, mart, key):
    silver_df = make_silver_df(spark, make_loan())
    build_mart = marts.MARTS[mart]
    assert build_mart(silver_df.drop(key)).collect() == []
    assert build_mart(silver_df.drop(key)).dtypes == build_mart(silver_df).dtypes


@pytest.mark.parametrize(
    ("mart", "optional"),
    [
        ("credit_summary", "recoveries"),
        ("grade_performance", "risk_band"),
        ("geo_distribution", "purpose"),
    ],
)
def test_mart_without_optional_input_omits_only_last_column(spark, mart, optional):
    silver_df = make_silver_df(spark, make_loan(), make_loan(loan_status="Default"))
    build_mart = marts.MARTS[mart]
    assert build_mart(silver_df.drop(optional)).collect() == [
        row[:-1] for row in build_mart(silver_df).collect()
    ]


def test_sliced_kpis_accepts_arbitrary_dimensions_and_filter(spark):
    silver_df = make_silver_df(
        spark,
        make_loan(),
        make_loan(addr_state=None, loan_status="Default"),
        make_loan(dti=50.0),
    )
    slices_df = sliced_kpis(silver_df, ["addr_state"], "dti < 20")
    expected = {(0, "CA", 1, 0), (0, None, 1, 100), (1, None, 2, 50)}
    assert (
        set(
            to_sorted_rows(
                slices_df, "rolled_up", "addr_state", "total_loans", "default_rate"
            )
        )
        == expected
    )
    assert to_sorted_rows(sliced_kpis(silver_df, []), "rolled_up", "total_loans") == [
        (0, 3)
    ]


def test_saved_filters_handle_too_many_amount_bounds_to_bucket(spark):
    silver_df = make_silver_df(
        spark, *[make_loan(loan_amnt=float(amount)) for amount in range(100)]
    )
    filters_df = create_small_table(
        spark,
        [
            (filter_id, None, None, None, None, None, None, float(filter_id))
            for filter_id in range(80)
        ],
        "filter_id bigint, grades array<string>, states array<string>, purposes array<string>, "
        "issued_from date, issued_to date, min_amount double, max_amount double",
    )
    counts = dict(
        to_sorted_rows(
            saved_filter_kpis(silver_df, filters_df), "filter_id", "total_loans"
        )
    )
    assert counts == {filter_id: filter_id + 1 for filter_id in range(80)}
