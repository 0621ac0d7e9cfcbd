"""Test quality checks and reports on small synthetic loan datasets against hand-computed results."""

import math
from datetime import date

import pytest
from pyspark.sql import DataFrame

from loanstrata.operators.profiling import null_profile
from loanstrata.plans.cleaning import typed_loans
from loanstrata.quality import bronze_checks, silver_checks
from loanstrata.reports import distributions, geography, overview, slicers
from loanstrata.risk import timing
from loanstrata.servicing import restatement, statuses
from loanstrata.sources.storage import materialize
from loanstrata.sources.tables import create_small_table
from tests.support import (
    assert_rows,
    make_bronze_df,
    make_feed_df,
    make_loan,
    make_message,
    to_sorted_rows,
)

# Four settled loans (one missing its id, one missing grade, state, rate and funded amount), one open, and two invalid.
LOAN_BOOK = [
    make_loan(id="1", grade="A", funded_amnt=1000.0, loan_amnt=1000.0, int_rate="6%"),
    make_loan(
        id="2",
        grade="A",
        funded_amnt=3000.0,
        int_rate="8%",
        loan_status=" Default ",
        recoveries=300.0,
    ),
    make_loan(
        id=None,
        funded_amnt=4000.0,
        int_rate="16%",
        loan_status="Charged Off",
        issue_d="Mar-2015",
        addr_state="ca",
    ),
    make_loan(
        id="4",
        grade=None,
        funded_amnt=math.nan,
        int_rate="junk",
        issue_d="Apr-2015",
        addr_state=None,
    ),
    make_loan(id="5", grade=" ", loan_status=""),
    make_loan(id="6", grade="Z", loan_status=None, loan_amnt=None),
    make_loan(id="7", grade="Z", loan_amnt=math.nan, issue_d="Jan-15"),
]


@pytest.fixture(scope="module")
def bronze(spark) -> DataFrame:
    return make_bronze_df(spark, LOAN_BOOK)


@pytest.fixture(scope="module")
def silver(bronze) -> DataFrame:
    return materialize(typed_loans(bronze), "silver")


def test_null_profile_is_sorted_by_null_rate_then_column_name(bronze):
    single_null_profiles = [
        (name, 1, 14.29)
        for name in ("addr_state", "funded_amnt", "grade", "id", "loan_status")
    ]
    assert null_profile(bronze).collect() == [
        ("loan_amnt", 2, 28.57),
        *single_null_profiles,
    ]


def test_outcomes_and_reconciliation_account_for_every_row(bronze):
    assert set(to_sorted_rows(bronze_checks.outcome_distribution(bronze))) == {
        (0, 3),
        (1, 2),
        (None, 2),
    }
    assert to_sorted_rows(bronze_checks.row_reconciliation(bronze)) == [
        (7, 5, 2, 2, 1, 1)
    ]


def test_category_dictionary_encodes_blanks_and_excludes_nulls_and_dropped_rows(silver):
    grades_df = silver_checks.category_dictionary(silver).filter("column = 'grade'")
    assert set(to_sorted_rows(grades_df, "value", "code")) == {
        ("", 0),
        ("A", 1),
        ("B", 2),
    }


def test_portfolio_kpis_count_non_null_ids_but_sum_all_rows(silver):
    assert to_sorted_rows(overview.portfolio_kpis(silver)) == [
        (3, 8000, 2, 66.67, 10, 7750)
    ]


def test_period_trend_compares_across_gaps_and_splits_at_quarter_boundary(silver):
    assert set(to_sorted_rows(overview.period_trend(silver))) == {
        ("month", date(2015, 1, 1), 2, 4000, 1, 50, None, None),
        ("month", date(2015, 3, 1), 0, 4000, 1, None, 0, None),
        ("month", date(2015, 4, 1), 1, 0, 0, 0, -4000, None),
        ("quarter", date(2015, 1, 1), 2, 8000, 2, 100, None, None),
        ("quarter", date(2015, 4, 1), 1, 0, 0, 0, -8000, -100),
        ("year", date(2015, 1, 1), 3, 8000, 2, 66.67, None, None),
    }


def test_grade_mix_and_defaulted_profile_exclude_null_grade(silver):
    assert to_sorted_rows(overview.grade_mix_pricing(silver)) == [
        ("A", 2, 4000, 100, 50, 50, 6, 7, 8),
        ("B", 0, 4000, 0, 50, None, 16, 16, 16),
    ]
    assert to_sorted_rows(overview.defaulted_loan_profile(silver)) == [
        ("A", 1, 3000, 300, 10, 15, 702),
        ("B", 0, 4000, 0, 0, 15, 702),
    ]


def test_rollup_distinguishes_null_state_from_subtotal(spark, silver):
    regions_df = create_small_table(
        spark, [("CA", "West"), ("NY", "East")], "addr_state string, region_name string"
    )
    assert set(to_sorted_rows(geography.regional_rollup(silver, regions_df))) == {
        ("state", "West", "CA", 2, 4000, 1, 50),
        ("state", "Unassigned", "ca", 0, 4000, 1, None),
        ("state", "Unassigned", None, 1, 0, 0, 0),
        ("region", "West", None, 2, 4000, 1, 50),
        ("region", "Unassigned", None, 1, 4000, 1, 100),
        ("all", None, None, 3, 8000, 2, 66.67),
    }


def test_sliced_kpis_distinguish_null_grade_from_grand_total(silver):
    slices = to_sorted_rows(
        slicers.sliced_kpis(silver, ["grade"]),
        "rolled_up",
        "grade",
        "total_loans",
        "total_funded",
    )
    assert set(slices) == {
        (0, "A", 2, 4000),
        (0, "B", 0, 4000),
        (0, None, 1, 0),
        (1, None, 3, 8000),
    }


def test_amount_bounds_are_inclusive_with_many_saved_filters(spark):
    silver_df = typed_loans(
        make_bronze_df(
            spark, [make_loan(loan_amnt=amount / 2) for amount in range(500)]
        )
    )
    schema = (
        "filter_id long, min_amount double, max_amount double, issued_from date, issued_to date, "
        "grades array<string>, states array<string>, purposes array<string>"
    )
    filters_df = create_small_table(
        spark, [(low, float(low), low + 2.0, *[None] * 5) for low in range(150)], schema
    )
    assert (
        to_sorted_rows(slicers.saved_filter_kpis(silver_df, filters_df), "total_loans")
        == [(5,)] * 150
    )


def test_prepayment_curve_excludes_unknown_ages_and_has_no_gaps(spark):
    last_payments = ["Jan-2015", "Mar-2015", "May-2015", None, "Dec-2014"]
    loans = [make_loan(term="4 months", last_pymnt_d=month) for month in last_payments]
    loans.append(
        make_loan(term="4 months", loan_status="Default", last_pymnt_d="Jan-2015")
    )
    loans.append(
        make_loan(
            term="4 months",
            loan_status="Current",
            issue_d="Nov-2018",
            last_pymnt_d=None,
        )
    )
    curve_df = timing.prepayment_curve(typed_loans(make_bronze_df(spark, loans)))
    expected = [(0, 5, 1, 20), (1, 4, 0, 0), (2, 2, 1, 50), (3, 1, 0, 0)]
    assert (
        to_sorted_rows(curve_df, "age_months", "at_risk", "prepaid", "monthly_pct")
        == expected
    )


def test_defaults_are_assigned_to_month_after_last_payment(spark):
    loans = [
        make_loan(loan_status="Default", last_pymnt_d=month)
        for month in (None, "Mar-2015")
    ]
    silver_df = typed_loans(
        make_bronze_df(
            spark,
            [
                *loans,
                make_loan(last_pymnt_d="Feb-2015"),
                make_loan(loan_status="Current"),
            ],
        )
    )
    assert to_sorted_rows(timing.default_survival_curve(silver_df)) == [
        ("B", 1, 4, 1, 0.75),
        ("B", 3, 2, 1, 0.375),
    ]
    curve_df = timing.vintage_default_curve(silver_df, max_age=3)
    assert to_sorted_rows(curve_df, "age_months", "defaults", "default_pct") == [
        (1, 1, 25),
        (2, 1, 25),
        (3, 2, 50),
    ]


def test_roll_rates_use_latest_status_per_month_and_skip_gaps(spark):
    updates = [
        ("1", "2019-01-31T23:59:59", "Current"),
        ("1", "2019-02-01", "Current"),
        ("1", "2019-02-01", "Default"),
        ("2", "2019-01-05", "Current"),
        ("2", "2019-02-05", "Current"),
        ("2", "2019-03-05", None),
        ("2", "2019-04-05", "Default"),
    ]
    feed_df = make_feed_df(
        spark,
        [
            make_message(i, event_time, id=loan_id, loan_status=status)
            for i, (loan_id, event_time, status) in enumerate(updates)
        ],
    )
    assert to_sorted_rows(statuses.status_roll_rates(feed_df)) == [
        ("Current", "Current", 1, 0.5),
        ("Current", "Default", 1, 0.5),
    ]


def test_histogram_keeps_empty_bins_and_has_unbounded_outer_bins(silver_with):
    rows = [(-5, 0), (2499, 1), (2500, None), (40_000, 0), (1_000_000, 0), (None, 1)]
    empty_bins = [(start, 0, 0, 0, 0, 60) for start in range(5000, 40_000, 2500)]
    assert_rows(
        distributions.funded_amount_histogram(
            silver_with("funded_amnt is_default", rows)
        ),
        [
            (0, 1, 1, 0, 2494, 40),
            (2500, 0, 0, 1, 2500, 60),
            *empty_bins,
            (40_000, 2, 0, 0, 1_040_000, 100),
        ],
    )


def test_rate_quantiles_interpolate_and_weighted_mean_uses_only_positive_amounts(
    silver_with,
):
    rows = [
        ("A", 10, 100),
        ("A", 10, 200),
        ("A", 20, None),
        ("A", 30, 0),
        ("A", 40, 100),
        ("B", 7, -1),
    ]
    loans_df = silver_with(
        "grade int_rate funded_amnt", [*rows, ("A", None, 100), (None, 9, 100)]
    )
    assert_rows(
        distributions.interest_rate_quantiles(loans_df),
        [(2015, "A", 5, 10, 10, 20, 30, 36, 17.5), (2015, "B", 1, 7, 7, 7, 7, 7, None)],
    )


def test_heatmap_has_column_for_null_risk_band(silver_with):
    poor = "Poor (<630)"
    excellent = "Excellent (720+)"
    rows = [("B2", poor, 1), ("B2", poor, 0), ("B2", excellent, 0), ("B2", None, 1)]
    loans_df = silver_with(
        "sub_grade risk_band is_default", [*rows, ("B2", poor, None), (None, poor, 1)]
    )
    assert_rows(
        distributions.risk_heatmap(loans_df),
        [("B2", 2, 0, 0, 1, 1, 50, None, None, 0, 100)],
    )


def test_trailing_year_kpis_use_twelve_month_window_and_reset_ytd_in_january(
    silver_with,
):
    jan_2015 = date(2015, 1, 1)
    dec_2015 = date(2015, 12, 1)
    jan_2016 = date(2016, 1, 1)
    rows = [
        ("1", "CA", jan_2015, 100, 1),
        ("2", "CA", dec_2015, 10, 0),
        (None, "CA", jan_2016, 1, 0),
    ]
    rows += [
        ("4", "NY", jan_2016, 5, 0),
        ("5", None, date(2010, 1, 1), 7, 0),
        ("6", "CA", date(2018, 1, 1), 7, None),
    ]
    report_df = geography.trailing_year_kpis(
        silver_with("id addr_state issue_d funded_amnt is_default", rows)
    )
    kpis_by_key = {row[:2]: row[2:] for row in to_sorted_rows(report_df)}
    assert len(kpis_by_key) == 2 * 13
    assert kpis_by_key["CA", dec_2015] == (10, 0, 110, 110, 2, 50)
    assert kpis_by_key["CA", jan_2016] == (1, 100, 1, 11, 1, 0)
    assert kpis_by_key["NY", jan_2015] == (0, 0, 0, 0, 0, None)


def test_eventual_default_handles_cycles_and_treats_default_as_absorbing(spark):
    transitions = [
        ("Current", "Late"),
        ("Current", "Fully Paid"),
        ("Late", "Current"),
        ("Late", "Default"),
    ]
    transitions += [("Default", "Current"), ("Frozen", "Frozen"), ("Current", None)]
    messages = [
        make_message(
            2 * loan_id + month,
            f"2019-0{month + 1}-15",
            id=str(loan_id),
            loan_status=status,
        )
        for loan_id, transition in enumerate(transitions)
        for month, status in enumerate(transition)
    ]
    # A quarter of the open loans remain open after two months.
    absorption_prob = 1 - 4**-6
    assert_rows(
        statuses.eventual_default_by_status(make_feed_df(spark, messages)),
        [
            ("Current", absorption_prob / 3, 1 / 3),
            ("Late", 2 * absorption_prob / 3, 2 / 3),
            ("Default", 1, 1),
            ("Fully Paid", 0, 0),
            ("Frozen", 0, 0),
        ],
    )


def test_restatement_threshold_is_one_currency_unit(spark):
    book_df = make_bronze_df(
        spark, [make_loan(id=grade, grade=grade) for grade in "ABCD"]
    )
    messages = [
        make_message(1, "2019-01-01", id="A", grade="A", loan_status="Charged Off"),
        make_message(2, "2019-01-01", id="B", grade="E"),
        make_message(3, "2019-01-01", id="C", grade="C", funded_amnt=10_000.5),
        make_message(4, "2019-01-01", id="D", grade="D", funded_amnt=9.0),
        make_message(5, "2019-01-01", id="D", grade="D", funded_amnt=10_001.0),
    ]
    assert_rows(
        restatement.preview_restatement(book_df, make_feed_df(spark, messages)),
        [
            ("2015-Q1", "A", "restated", 1, 1, 0, 1, 10_000, 10_000, 0, 100),
            ("2015-Q1", "B", "removed", 1, None, 0, None, 10_000, None, 0, None),
            ("2015-Q1", "D", "restated", 1, 1, 0, 0, 10_000, 10_001, 0, 0),
            ("2015-Q1", "E", "added", None, 1, None, 0, None, 10_000, None, 0),
        ],
    )


def test_as_known_view_excludes_message_sent_at_cutoff(spark):
    book_df = make_bronze_df(
        spark,
        [
            make_loan(loan_status="Current"),
            make_loan(loan_status="Current"),
            make_loan(id=None),
        ],
    )
    feed_df = make_feed_df(
        spark,
        [
            make_message(
                1,
                "2019-01-31T23:59:59",
                "2019-02-01",
                loan_status="Default",
                funded_amnt=500.0,
            )
        ],
    )
    kpis_by_key = {
        row[:2]: row[2:]
        for row in to_sorted_rows(restatement.portfolio_as_known(book_df, feed_df))
    }
    assert kpis_by_key.pop((date(2019, 2, 1), "known")) == (3, 0, 1, 2, 0)
    assert list(kpis_by_key.values()) == [(2, 1, 1, 0, 500)] * 23
