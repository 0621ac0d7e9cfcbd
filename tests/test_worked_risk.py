"""Test risk analyses on small synthetic loan datasets against hand-computed results."""

from datetime import date
from math import log, sqrt

from loanstrata.risk import (
    cash_flows,
    concentration,
    factors,
    losses,
    mix,
    peers,
    timing,
)
from tests.support import assert_rows


def test_runoff_starts_after_as_of_month_and_ends_at_zero_balance(silver_with):
    # At 1% monthly interest, a balance of 201 amortizes in two principal payments of 100 and 101.
    october, november, december = (date(2018, month, 1) for month in (10, 11, 12))
    rows = [("A", month, 12, None) for month in (october, november, december, december)]
    rows += [
        (None, december, 12, None),
        ("A", december, 0, None),
        ("A", december, 12, 0),
    ]
    loans_df = silver_with(
        "grade issue_d int_rate is_default funded_amnt term_months",
        [(*row, 201, 2) for row in rows],
    )
    assert_rows(
        cash_flows.active_book_runoff(loans_df),
        [
            ("A", date(2019, 1, 1), 3, 5.03, 301, 202),
            ("A", date(2019, 2, 1), 2, 2.02, 202, 0),
        ],
    )


def test_expected_loss_requires_thirty_settled_peers(silver_with):
    # Total loss is 300, against funded amounts of 3,000 in sub-grade A1, 5,900 in grade A, and 6,000 overall.
    settled_rows = (
        [("A", "A1", 1, 0)] * 3 + [("A", "A1", 0, 90)] * 27 + [("A", "A2", 0, 110)] * 29
    )
    settled_rows += [("A", "A2", 1, None), ("B", "B1", 1, 150)]
    rows = [("TX", 100, *row) for row in settled_rows]
    rows += [
        ("CA", 1000, "A", "A1", None, 0),
        ("NY", 590, "A", "A2", None, 0),
        (None, 200, "B", None, None, 0),
    ]
    loans_df = silver_with(
        "addr_state funded_amnt grade sub_grade is_default total_pymnt", rows
    )
    assert_rows(
        losses.active_book_expected_loss(loans_df),
        [("CA", 1, 1000, 100), ("NY", 1, 590, 30), (None, 1, 200, 10)],
    )


def test_realized_return_nets_gains_against_losses(silver_with):
    rows = [("A", 0, 100, 120), ("A", 1, 300, 60), ("a", 0, 100, 100)]
    rows += [("A", 0, 0, 9), ("A", 1, 9, None), ("A", None, 9, 1), (None, 1, 9, 1)]
    assert_rows(
        cash_flows.realized_return_by_grade(
            silver_with("grade is_default funded_amnt total_pymnt", rows)
        ),
        [(2015, "A", 2, 400, 20, -240, -55), (2015, "a", 1, 100, 0, 0, 0)],
    )


def test_irr_handles_balloon_payment_gain_partial_loss_and_total_loss(silver_with):
    rows = [
        ("A", 0, 121, date(2017, 1, 1)),
        ("B", 100, 300, date(2015, 3, 1)),
        ("C", 9, 50, None),
        ("C", 9, 50, None),
    ]
    rows += [("D", 9, 0, None), ("E", -1, 50, None), ("F", 9, None, None)]
    loans_df = silver_with(
        "funded_amnt grade installment total_pymnt last_pymnt_d",
        [(100, *row) for row in rows],
    )
    expected = [("A", 1, 1.1), ("B", 1, 2**12), ("C", 2, 2**-12), ("D", 1, 0)]
    assert_rows(
        cash_flows.vintage_internal_return(loans_df),
        [("2015-Q1", *row) for row in expected],
    )


def test_state_mix_adjustment_treats_null_sub_grade_as_peer_group(silver_with):
    rows = [
        ("CA", "A1", 1),
        ("CA", "A1", 0),
        ("NY", "A1", 0),
        ("NY", "A1", 0),
        ("CA", None, 1),
        ("NY", None, 0),
    ]
    rows += [("TX", "a1", 0), (None, "A1", 1), ("CA", "A1", None)]
    standard_error = sqrt(2 * 0.25 * 0.75 + 0.5 * 0.5)
    assert_rows(
        mix.state_mix_adjusted_defaults(
            silver_with("addr_state sub_grade is_default", rows)
        ),
        [
            ("CA", 3, 2, 1, 2, standard_error),
            ("NY", 3, 0, 1, 0, standard_error),
            ("TX", 1, 0, 0, None, 0),
        ],
    )


def test_zip_concentration_half_share_threshold_is_inclusive(silver_with):
    rows = [
        (2015, "big", 5),
        (2015, "big", 6),
        *[(2015, f"{zip_prefix}xx", 1) for zip_prefix in range(11)],
    ]
    rows += [
        (2016, "a", 1),
        (2016, "A", 1),
        (2016, "b", 1),
        (2016, "c", 0),
        (2016, "", 9),
        (2016, None, 9),
    ]
    assert_rows(
        concentration.zip_concentration(
            silver_with("issue_year zip_code funded_amnt", rows)
        ),
        [(2015, 12, (121 + 11) / 484, 20 / 22, 1), (2016, 3, 1 / 3, 1, 2)],
    )


def test_riskiest_segments_break_ties_by_size_then_name_and_require_twenty_rows(
    silver_with,
):
    rows = [
        (*segment, outcome)
        for segment in [("A", 60), ("B", None), ("B", None), ("C", None)]
        for outcome in (0, 1)
    ]
    loans_df = silver_with(
        "grade term_months is_default",
        rows * 10 + [("D", None, 1)] * 19 + [(None, None, 1)] * 20,
    )
    assert_rows(
        concentration.riskiest_segments(loans_df, ["grade", "term_months"], top=4),
        [
            (1, "grade=B", 40, 20, 50),
            (2, "grade=A", 20, 10, 50),
            (3, "grade=A & term_months=60", 20, 10, 50),
            (4, "grade=C", 20, 10, 50),
        ],
    )


def test_largest_losses_include_all_ties_at_last_rank(silver_with):
    amounts = [*range(20, 11, -1), 10, 10, 6, 0, -50, None]
    rows = [("CA", 1, amount, 0) for amount in amounts] + [
        ("CA", 0, 99, 0),
        (None, 1, 99, 0),
    ]
    top_losses_df = losses.largest_losses_by_state(
        silver_with("addr_state is_default funded_amnt total_pymnt", rows)
    )
    ranked_losses = [(rank, 21 - rank) for rank in range(1, 10)] + [(10, 10)] * 2
    assert_rows(
        top_losses_df.select("place", "loss", "loss_share_pct"),
        [(*row, 100 * row[1] / 170) for row in ranked_losses],
    )


def test_tied_peers_share_percentile_and_median_rate_is_not_flagged_above_peers(
    silver_with,
):
    rows = [
        ("1", "CA", 10, "A1", 5),
        ("2", "CA", 10, "A1", 7),
        ("3", "CA", 30, "A1", None),
    ]
    rows += [("4", "CA", None, None, 9), (None, None, 50, "B1", 8)]
    standing_df = peers.loan_peer_standing(
        silver_with("id addr_state annual_inc sub_grade int_rate", rows)
    )
    assert_rows(
        standing_df.select(
            "id", "income_percentile", "peer_int_rate", "priced_above_peers"
        ),
        [
            ("1", 2 / 3, 6, False),
            ("2", 2 / 3, 6, True),
            ("3", 1, 6, None),
            ("4", None, None, None),
            (None, None, 8, False),
        ],
    )


def test_tied_incomes_share_decile_of_minimum_rank(silver_with):
    rows = [(10, 1), (10, 0), (20, 0), (30, 1), (40, 0), (None, 1), (5, None)]
    assert_rows(
        factors.income_decile_risk(silver_with("annual_inc is_default", rows)),
        [
            (1, 2, 10, 10, 50, 50),
            (5, 1, 20, 20, 0, 50),
            (7, 1, 30, 30, 100, 100),
            (9, 1, 40, 40, 0, 100),
        ],
    )


def test_auc_counts_ties_as_half_and_requires_both_classes(silver_with):
    rows = [
        (1, 10, 600, 50),
        (1, 20, 650, None),
        (0, 10, 700, None),
        (0, 5, 750, None),
        (None, 30, 500, 10),
    ]
    loans_df = silver_with(
        "dti is_default int_rate fico_mid annual_inc", [(None, *row) for row in rows]
    )
    assert_rows(
        factors.score_ranking_power(loans_df),
        [
            (2015, "int_rate", 2, 2, 0.875, 0.5),
            (2015, "fico_mid", 2, 2, 1, 1),
            (2015, "annual_inc", 1, 0, None, None),
        ],
    )


def test_weight_of_evidence_is_finite_for_single_class_category(silver_with):
    woe_df = factors.attribute_information_value(
        silver_with("grade is_default", [("A", 0), (None, 1), ("C", None)])
    )
    assert_rows(
        woe_df.filter("attribute IN ('grade', 'term_months')"),
        [
            ("grade", "A", 1, 0, log(3), log(3)),
            ("grade", None, 0, 1, -log(3), log(3)),
            ("term_months", "36", 1, 1, 0, 0),
        ],
    )


def test_population_stability_compares_only_consecutive_years(silver_with):
    psi_df = mix.population_stability(
        silver_with("issue_year grade", [(2015, "A"), (2016, None), (2018, "A")])
    )
    expected = [("grade", 2016, 2, log(3)), ("purpose", 2016, 1, 0)]
    assert_rows(psi_df.filter("attribute IN ('grade', 'purpose')"), expected)


def test_correlations_use_mean_ranks_and_are_null_for_constant_factors(silver_with):
    rows = [(1, 4, 0), (2, 3, 0), (2, 2, 1), (1e9, 1, 1), (3, None, 0)]
    correlations_df = factors.risk_factor_correlations(
        silver_with("loan_amnt int_rate is_default", rows)
    )
    assert correlations_df.count() == 36
    assert_rows(
        correlations_df.dropna(),
        [
            ("loan_amnt", "int_rate", 4, -sqrt(0.9)),
            ("loan_amnt", "is_default", 4, sqrt(0.5)),
            ("int_rate", "is_default", 4, -sqrt(0.8)),
        ],
    )


def test_mix_shift_alone_does_not_change_adjusted_default_rate(silver_with):
    rows = (
        [(2015, "A", 36, 0)] * 3
        + [(2015, "B", 36, 1), (2016, "A", 36, 0)]
        + [(2016, "B", 36, 1)] * 3
    )
    rows += [
        (2015, "a", 36, 1),
        (2015, None, 36, 1),
        (2015, "A", 48, 1),
        (2015, "A", 36, None),
    ]
    assert_rows(
        mix.constant_mix_default_rate(
            silver_with("issue_year grade term_months is_default", rows)
        ),
        [(2015, 4, 25, 50, 3), (2016, 4, 75, 50, 3)],
    )


def test_default_forecast_applies_hazard_only_to_surviving_loans(silver_with):
    # Of four settled loans, one defaults and one is repaid at age 1, and the other two default at age 2.
    january = date(2015, 1, 1)
    february = date(2015, 2, 1)
    december = date(2018, 12, 1)
    rows = [
        (1, january, None, 9),
        (0, january, february, 9),
        (1, january, february, 9),
        (1, january, february, 9),
    ]
    rows += [(None, december, None, 100), (None, december, None, None)]
    monthly_forecasts = [(0.5, 25), (1, 50)] + [(0, 0)] * 10
    assert_rows(
        timing.monthly_default_forecast(
            silver_with("is_default issue_d last_pymnt_d funded_amnt", rows)
        ),
        [
            ("B", date(2019, month, 1), *expected)
            for month, expected in enumerate(monthly_forecasts, start=1)
        ],
    )
