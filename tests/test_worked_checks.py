"""Test data quality checks on deliberately invalid synthetic loans and exports against hand-computed results."""

import math
from datetime import date

from pyspark.sql import DataFrame

from loanstrata.plans.cleaning import get_rejected_loans
from loanstrata.plans.marts import MARTS
from loanstrata.quality import (
    bronze_checks,
    export_checks,
    feed_checks,
    gold_checks,
    silver_checks,
)
from loanstrata.sources.tables import create_small_table
from tests.support import (
    assert_rows,
    make_bronze_df,
    make_feed_df,
    make_loan,
    make_message,
    to_sorted_rows,
)


def make_export_lines_df(spark, *files: list[str]) -> DataFrame:
    rows = [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files, 1)
        for line_no, text in enumerate(lines, 1)
    ]
    return create_small_table(
        spark, rows, "file_id bigint, line_no bigint, line_text string"
    )


def make_footer(loan_count: int, total_funded: int) -> list[str]:
    return [
        f"Loans in this export: {loan_count}",
        f"Funded in this export: {total_funded}",
    ]


def test_control_totals_tolerate_difference_below_one_unit(spark):
    header = "id,funded_amnt"
    files = (
        [header, "1,10.5", "2,", "", *make_footer(2, 10)],
        [header, "1,11", *make_footer(1, 10)],
        [header, *["1,5"] * 3],
        [""],
    )
    assert_rows(
        export_checks.control_totals(make_export_lines_df(spark, *files)),
        [
            (1, 2, 10.5, 2, 10, "match"),
            (2, 1, 11, 1, 10, "mismatch"),
            (3, 1, 5, None, None, "no_footer"),
            (4, 0, 0, None, None, "no_footer"),
        ],
    )


def test_malformed_record_check_counts_trailing_empty_field_and_ignores_quoted_comma(
    spark,
):
    lines_df = make_export_lines_df(
        spark,
        ["id,title", '1,"a,\nb"', "2", "2", "", "3,x,", "id,title", *make_footer(5, 0)],
    )
    assert_rows(
        export_checks.damaged_records(lines_df),
        [
            (1, 3, "too_few_fields", 2, 1),
            (1, 4, "too_few_fields", 2, 1),
            (1, 6, "too_many_fields", 2, 3),
            (1, 7, "repeated_header", 2, 2),
        ],
    )


def test_parse_failures_include_blanks_but_not_nulls(spark):
    loans = [make_loan(int_rate=rate) for rate in (" junk ", "junk", " ", None)] + [
        make_loan(issue_d="Jan-15")
    ]
    assert_rows(
        bronze_checks.parse_failures(make_bronze_df(spark, loans)),
        [
            ("int_rate", "junk", 2, 50),
            ("int_rate", "", 1, 25),
            ("issue_d", "Jan-15", 1, 20),
        ],
    )


def test_duplicate_id_check_is_whitespace_sensitive_and_treats_nan_as_null(spark):
    loans = [
        make_loan(id="1", dti=math.nan),
        make_loan(id=" 1 ", dti=None),
        make_loan(id="2", grade="B ", title=None),
    ]
    loans += [
        make_loan(id=loan_id) for loan_id in ("2", "2", "3", " ", " ", None, None)
    ]
    assert_rows(
        bronze_checks.repeated_ids(make_bronze_df(spark, loans)),
        [("1", 2, 1, []), ("2", 3, 2, ["grade", "title"])],
    )


def test_quarantine_reports_first_rejection_reason_and_keeps_duplicates(spark):
    loans = [
        make_loan(id=" 1", loan_amnt=math.nan, loan_status=None),
        make_loan(id="2", loan_status=None, issue_d=None),
    ]
    loans += [
        make_loan(id="3", issue_d=None),
        make_loan(id="4", issue_d=""),
        make_loan(id="4", issue_d=""),
        make_loan(loan_status=""),
    ]
    assert to_sorted_rows(
        get_rejected_loans(make_bronze_df(spark, loans)), "id", "loan_amnt", "reason"
    ) == [
        (" 1", None, "missing_amount"),
        ("2", 10_000, "missing_status"),
        ("3", 10_000, "missing_issue_date"),
        ("4", 10_000, "bad_issue_date"),
        ("4", 10_000, "bad_issue_date"),
    ]


def test_rules_accept_boundary_values_and_skip_nulls(spark, silver_with):
    # Three grade B loans issued in January 2015: one with boundary values, one violating every rule, and one with nulls.
    columns = {
        "funded_amnt": (1, 0, None),
        "loan_amnt": (1, -1, 1),
        "sub_grade": ("B", "", None),
        "fico_range_low": (850, 852, None),
        "fico_range_high": (850, 850, 850),
        "fico_mid": (850, 851, None),
        "dti": (100, -1, None),
        "open_acc": (20, 21, None),
        "total_acc": (20, 20, 20),
        "earliest_cr_line": (date(2015, 1, 1), date(2015, 2, 1), None),
        "last_pymnt_d": (date(2015, 1, 1), date(2014, 12, 1), None),
        "addr_state": ("CA", "ca", None),
    }
    regions_df = create_small_table(
        spark, [("CA", "West")], "addr_state string, region_name string"
    )
    boundary_row, invalid_row, null_row = zip(*columns.values(), strict=True)
    loans_df = silver_with(
        " ".join(columns), [boundary_row, invalid_row, invalid_row, null_row]
    )
    assert (
        to_sorted_rows(
            silver_checks.rule_violations(loans_df, regions_df),
            "rows_checked",
            "violations",
        )
        == [(3, 2)] * 10
    )


def test_imputation_applies_at_five_percent_nulls_and_rounds_half_to_even(silver_with):
    rows = (
        [(5, 36, 1, "")] * 19
        + [(6, 37, 1, "")] * 18
        + [(6, 37, None, None)]
        + [(None, None, None, "")] * 2
    )
    loans_df = silver_with("emp_length_num term_months dti title", rows)
    report_df = silver_checks.imputation_report(loans_df)
    assert report_df.count() == 25
    assert_rows(
        report_df.filter("null_count > 0 OR imputed"),
        [
            ("emp_length_num", 2, True, 6),
            ("term_months", 2, True, 36),
            ("dti", 3, False, None),
        ],
    )
    assert silver_checks.null_profile_after_imputation(loans_df).collect() == [
        ("dti", 3, 7.5),
        ("title", 1, 2.5),
    ]


def test_outcome_imputation_uses_majority_and_resolves_ties_as_paid(silver_with):
    outcomes_by_year = {
        2014: [1] * 10 + [0] * 9 + [None],
        2015: [1, 0] * 9 + [None],
        2016: [1, 0] * 19 + [None] * 2,
        2017: [None],
    }
    loans_df = silver_with(
        "issue_year is_default",
        [(year, flag) for year, flags in outcomes_by_year.items() for flag in flags],
    )
    assert_rows(
        silver_checks.outcome_imputation_impact(loans_df),
        [
            (2014, 20, 1, 1, 1000 / 19, 55),
            (2015, 19, 1, None, 50, 50),
            (2016, 40, 2, 0, 50, 47.5),
            (2017, 1, 1, None, None, None),
        ],
    )


def test_mart_reconciliation_accounts_for_null_keys_and_flags_truncated_mart(
    silver_with,
):
    rows = [
        ("1", 0, 100, "A", "A1", "CA"),
        ("2", 1, 10, None, "A1", "CA"),
        (None, 1, 1, "A", None, None),
    ]
    rows.append(("4", None, 1000, "A", "A1", "CA"))
    loans_df = silver_with("id is_default funded_amnt grade sub_grade addr_state", rows)
    marts = {name: build_mart(loans_df) for name, build_mart in MARTS.items()}
    marts["geo_distribution"] = marts["geo_distribution"].limit(0)
    assert_rows(
        gold_checks.reconcile_marts(loans_df, marts),
        [
            ("credit_summary", 2, 2, 111, 0, 0, 0, True),
            ("vintage_analysis", 1, 1, 101, 1, 1, 10, True),
            ("grade_performance", 1, 0, 100, 1, 2, 11, True),
            ("geo_distribution", 0, 0, 0, 0, 1, 1, False),
        ],
    )


def test_feed_timeliness_rounds_delays_up_to_hours_and_deduplicates_messages(spark):
    on_time_message = make_message(1, "2019-01-01")
    late_message = make_message(2, "2019-01-31T22:59:59", "2019-02-01")
    report_df = feed_checks.feed_timeliness(
        make_feed_df(spark, [on_time_message, on_time_message, late_message])
    )
    assert_rows(report_df, [(date(2019, 1, 1), 2, 1, 1, 1.9, 1.98, 2, 50)])
