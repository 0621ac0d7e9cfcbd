"""Check that approximate queries stay within their error bounds, using exact results from pandas."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from loanstrata.plans import queries as layers
from loanstrata.quality import queries as quality
from loanstrata.risk import queries as risk
from tests.support import (
    get_data_dir,
    to_sorted_rows,
    run_definition_as_pandas,
    run_definition_as_arrow,
)


@pytest.fixture(scope="module", params=["usual", "odd"])
def folder(request, odd_folder) -> str:
    return get_data_dir("sf0.01") if request.param == "usual" else odd_folder


@pytest.fixture(scope="module")
def typed(folder):
    return run_definition_as_pandas(folder, "typed_loans")


def test_approx_median_imputation_is_within_rank_tolerance(spark, folder, typed):
    exact_pdf = run_definition_as_pandas(folder, "imputation_report").query("imputed")
    imputations = layers.approx_median_imputation(spark, folder).collect()
    assert {row.column: row.filled_rows for row in imputations} == dict(
        zip(exact_pdf.column, exact_pdf.null_count, strict=True)
    )
    for column, _, fill_value in imputations:
        values = typed[column].dropna().astype(float)
        assert max((values < fill_value).mean(), (values > fill_value).mean()) <= 0.501


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    bronze_pdf = run_definition_as_pandas(folder, "stored_loans")
    profile = quality.approx_distinct_profile(spark, folder).collect()
    assert {
        row.column: row.non_null_count for row in profile
    } == bronze_pdf.count().to_dict()
    for column, _, estimate in profile:
        assert estimate == pytest.approx(bronze_pdf[column].nunique(), rel=0.05, abs=2)


def test_state_quantiles_are_observed_values_within_rank_tolerance(
    spark, folder, typed
):
    unpivoted_pdf = typed.melt(
        "addr_state", ["annual_inc", "funded_amnt", "revol_bal"]
    ).dropna()
    groups = dict(list(unpivoted_pdf.groupby(["addr_state", "variable"]).value))
    result_rows = quality.approx_state_quantiles(spark, folder).collect()
    assert {(row.addr_state, row.measure): row.value_count for row in result_rows} == {
        k: len(v) for k, v in groups.items()
    }
    for state, measure, _, *estimates in result_rows:
        values = groups[state, measure].astype(float)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert (values == estimate).any()
            assert (values < estimate).mean() <= quantile + 0.002 and (
                values > estimate
            ).mean() <= 1.002 - quantile


def test_frequent_titles_are_included_and_rare_titles_excluded(spark, folder, typed):
    def normalize_title(title: str) -> str:
        return re.sub(r"\s+", " ", title.encode().lower().decode())

    titled_pdf = typed[typed.purpose.notna() & (typed.title.fillna("") != "")]
    purpose_counts = Counter(titled_pdf.purpose)
    title_counts = Counter(
        zip(titled_pdf.purpose, titled_pdf.title.map(normalize_title), strict=True)
    )
    actual = {
        (row.purpose, row.title): row
        for row in quality.approx_frequent_titles(spark, folder).collect()
    }
    assert {
        key
        for key, count in title_counts.items()
        if count >= 0.01 * purpose_counts[key[0]]
    } <= set(actual)
    for key, row in actual.items():
        assert (
            row.purpose_rows == purpose_counts[row.purpose]
            and title_counts[key] >= 0.005 * row.purpose_rows
        )
        assert abs(row.count_estimate - title_counts[key]) <= 0.005 * row.purpose_rows


def test_samples_ten_percent_of_each_stratum_without_replacement(spark, folder):
    sample = layers.stratified_loan_sample(spark, folder).toArrow()
    silver_rows = to_sorted_rows(
        run_definition_as_arrow(folder, "silver_clean"), *sample.column_names[:-1]
    )
    sampled_rows = to_sorted_rows(sample)
    stratum_sizes = Counter(row[:2] for row in silver_rows)
    assert Counter(row[:2] for row in sampled_rows) == {
        stratum: math.ceil(size / 10) for stratum, size in stratum_sizes.items()
    }
    assert Counter(row[:-1] for row in sampled_rows) <= Counter(silver_rows)
    assert sum(row[-1] for row in sampled_rows) == pytest.approx(len(silver_rows))


def test_recovery_confidence_intervals_match_standard_errors(spark, folder):
    defaulted_pdf = run_definition_as_pandas(folder, "settled_loans").query(
        "is_default == 1 and funded_amnt > 0"
    )
    loans_by_grade = dict(
        list(defaulted_pdf.dropna(subset=["grade", "recoveries"]).groupby("grade"))
    )
    result_rows = risk.recovery_rate_interval(spark, folder).collect()
    assert {row.grade: row.row_count for row in result_rows} == {
        grade: len(rows) for grade, rows in loans_by_grade.items()
    }
    for grade, count, rate, low, high in result_rows:
        recovered = 100 * loans_by_grade[grade].recoveries.astype(float)
        funded = loans_by_grade[grade].funded_amnt.astype(float)
        assert rate == pytest.approx(recovered.sum() / funded.sum()) and low <= high
        if count >= 300:
            std_error = np.sqrt(((recovered - rate * funded) ** 2).sum()) / funded.sum()
            assert (low, high) == pytest.approx(
                (rate - 1.96 * std_error, rate + 1.96 * std_error), abs=std_error
            )
