"""Tests for the models, using optimality conditions, brute-force reference implementations and held-out loans."""

import numpy as np
import pandas as pd
import pytest

from loanstrata.models import (
    challenger,
    default_model,
    queries,
    recovery_model,
    segments,
)
from loanstrata.models.features import FEATURES, HELD_OUT_MONTHS
from loanstrata.models.linear import INTERCEPT, LinearModel, fit_logistic
from loanstrata.plans.cleaning import typed_loans
from loanstrata.plans.lake import Lake
from loanstrata.sources.tables import create_small_table
from tests.support import (
    make_bronze_df,
    get_data_dir,
    make_loan,
    to_sorted_rows,
    run_definition_as_pandas,
    store_sql_result,
)


def build_features(silver: pd.DataFrame) -> pd.DataFrame:
    numeric = silver.select_dtypes("number").astype(float)
    return pd.DataFrame(
        {
            "rate": (numeric.int_rate.clip(0, 40) - 13) / 5,
            "debt": (numeric.dti.clip(0, 60) - 18) / 10,
            "score": (numeric.fico_mid.clip(600, 850) - 700) / 40,
            "income": 2 * np.log(numeric.annual_inc.clip(10_000, 500_000) / 65_000),
            "amount": (numeric.loan_amnt.clip(0, 40_000) - 15_000) / 10_000,
            "long_term": (numeric.term_months > 36)
            .astype(float)
            .where(numeric.term_months.notna()),
            INTERCEPT: 1.0,
        }
    )


def fit_gradient_descent(features: pd.DataFrame, labels: pd.Series) -> np.ndarray:
    """Fit an L2-regularised logistic regression by batch gradient descent and return its weights."""
    x = features.to_numpy()
    y = labels.to_numpy(float)
    weights = np.zeros(7)
    learning_rate = 4 / np.linalg.eigvalsh(x.T @ x / len(y)).max()
    for _ in range(50_000):
        gradient = x.T @ (1 / (1 + np.exp(-x @ weights)) - y) / len(
            y
        ) + 0.001 * np.append(weights[:6], 0)
        if np.abs(gradient).max() < 1e-11:
            break
        weights -= learning_rate * gradient
    return weights


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels == 1].mean() - (labels.sum() + 1) / 2) / (
        labels == 0
    ).sum()


@pytest.fixture(scope="module", params=["usual", "odd"])
def folder(request, odd_folder) -> str:
    return get_data_dir("sf0.001") if request.param == "usual" else odd_folder


@pytest.fixture(scope="module")
def silver(folder) -> pd.DataFrame:
    return run_definition_as_pandas(folder, "silver_clean")


@pytest.fixture(scope="module")
def training(silver) -> pd.DataFrame:
    return build_features(silver[silver.is_default.notna()]).dropna()


def test_default_model_matches_regularised_reference_fit(
    spark, folder, silver, training
):
    fitted = (
        queries.default_model_fit(spark, folder)
        .toPandas()
        .set_index("feature")
        .loc[training.columns]
    )
    expected = np.exp(fit_gradient_descent(training, silver.is_default[training.index]))
    assert fitted.odds_ratio.to_numpy() == pytest.approx(expected, rel=1e-7)
    assert set(fitted.training_rows) == {len(training)}


def test_open_loans_are_scored_with_saved_model(spark, folder, silver, training):
    weights = fit_gradient_descent(training, silver.is_default[training.index])
    expected = 1 / (
        1 + np.exp(-build_features(silver[silver.is_default.isna()]) @ weights)
    )
    scores = queries.default_model_scores(spark, folder).toPandas().default_probability
    assert np.sort(scores) == pytest.approx(np.sort(expected), rel=1e-6, nan_ok=True)


def test_backtest_trains_only_on_earlier_years(spark, folder, silver, training):
    year = silver.issue_year[training.index]
    labels = silver.is_default[training.index].astype(float)
    expected = []
    for test_year in sorted(set(year) & set(range(2013, 2019))):
        is_train = year < test_year
        y_true = labels[year == test_year]
        y_prob = 1 / (
            1
            + np.exp(
                -training[year == test_year]
                @ fit_gradient_descent(training[is_train], labels[is_train])
            )
        )
        losses = [
            ((y_prob - y_true) ** 2).mean(),
            -np.log(1 - (y_prob - y_true).abs()).mean(),
        ]
        expected.append(
            pytest.approx(
                (
                    test_year,
                    is_train.sum(),
                    len(y_true),
                    y_true.mean(),
                    y_prob.mean(),
                    *losses,
                )
            )
        )
    assert (
        expected
        and to_sorted_rows(queries.default_model_backtest(spark, folder)) == expected
    )


def test_calibration_bins_held_out_loans_by_predicted_probability(
    spark, folder, silver, training
):
    is_test = silver.issue_month[training.index].isin(HELD_OUT_MONTHS)
    labels = silver.is_default[training.index]
    probabilities = 1 / (
        1
        + np.exp(
            -training[is_test]
            @ fit_gradient_descent(training[~is_test], labels[~is_test])
        )
    )
    expected = []
    for band, y_prob in probabilities.groupby(np.floor(probabilities * 20) / 20):
        y_true = labels[y_prob.index]
        z_score = (y_true - y_prob).sum() / np.sqrt((y_prob * (1 - y_prob)).sum())
        expected.append(
            pytest.approx(
                (band, len(y_true), y_prob.mean(), y_true.mean(), z_score), abs=1e-6
            )
        )
    actual = (
        queries.default_model_calibration(spark, folder).orderBy("band_start").collect()
    )
    assert expected and [tuple(row) for row in actual] == expected


def test_recovery_model_solves_normal_equations(spark, folder, silver):
    loans = silver[
        (silver.is_default == 1) & (silver.funded_amnt > 0) & silver.recoveries.notna()
    ]
    x = build_features(loans).dropna()
    y = (loans.recoveries.astype(float) / loans.funded_amnt).clip(0, 1)[x.index]
    y_pred = x @ np.linalg.solve(
        x.T @ x / len(x) + np.diag([0.001] * 6 + [0]), x.T @ y / len(x)
    )

    actual = queries.recovery_model_fit(spark, folder).collect()
    assert sum(row.row_count for row in actual) == len(x)
    for grade, *metrics in actual:
        in_grade = (loans.grade.isna() if grade is None else loans.grade == grade)[
            x.index
        ]
        rmse = np.sqrt(((y_pred - y)[in_grade] ** 2).mean())
        assert metrics == pytest.approx(
            [in_grade.sum(), y[in_grade].mean(), y_pred[in_grade].mean(), rmse],
            rel=1e-9,
        )


def test_segment_cost_is_close_to_best_kmeans_restart(spark, folder, silver):
    points = build_features(silver)[list(segments.SEGMENT_FEATURES)].dropna().to_numpy()

    def assign_points(centroids: np.ndarray) -> tuple[np.ndarray, float]:
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances.argmin(axis=1), squared_distances.min(axis=1).sum()

    def compute_kmeans_cost(seed: int) -> float:
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 6, replace=False
        )
        for _ in range(100):
            labels, _ = assign_points(centroids)
            centroids = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        return assign_points(centroids)[1]

    actual = queries.borrower_segments(spark, folder).orderBy("segment").toPandas()
    centroids = actual[list(segments.SEGMENT_FEATURES)].to_numpy()
    labels, cost = assign_points(centroids)
    assert (
        actual.segment.tolist() == [1, 2, 3, 4, 5, 6]
        and actual.rate.is_monotonic_increasing
    )
    assert actual.row_count.tolist() == np.bincount(labels).tolist()
    assert (
        np.abs(
            centroids - [points[labels == cluster].mean(axis=0) for cluster in range(6)]
        ).max()
        < 0.1
    )
    assert actual.within_ss.sum() == pytest.approx(cost) and cost <= 1.05 * min(
        map(compute_kmeans_cost, range(10))
    )


def test_single_class_data_fits_scorecard_but_not_default_model(spark, lake):
    silver_df = typed_loans(
        make_bronze_df(
            spark, [make_loan(), make_loan(dti=30.0), make_loan(loan_status="Current")]
        )
    )
    assert (
        default_model.train(silver_df, lake)
        == LinearModel.of(FEATURES, None, 2)
        == default_model.load(spark, lake)
    )
    assert to_sorted_rows(
        default_model.score_open_loans(silver_df, lake), "default_probability"
    ) == [(None,)]
    challenger.train(silver_df, lake)
    explanation = challenger.explain_open_loans(silver_df, lake).first()
    assert (explanation.default_probability, explanation.reason_1) == (
        pytest.approx(1 / 6),
        None,
    )


def test_recovery_model_fits_single_defaulted_loan_exactly(spark, lake):
    silver_df = typed_loans(
        make_bronze_df(spark, [make_loan(loan_status="Default", recoveries=2500.0)])
    )
    assert tuple(recovery_model.train(silver_df, lake).first())[1:] == pytest.approx(
        (1, 0.25, 0.25, 0), abs=1e-9
    )


def test_logistic_fit_converges_on_separable_data(spark):
    x = np.array([-40.0, -1.0, 2.0, 300.0])
    df = create_small_table(
        spark, [(value, int(value > 0)) for value in x], "x double, label int"
    )
    [model] = fit_logistic(df, ["x"], "label", penalty=0.01)
    slope, intercept = model.coefficients.values()
    errors = 1 / (1 + np.exp(-slope * x - intercept)) - (x > 0)
    assert [errors.mean(), (errors * x).mean() + 0.02 * slope] == pytest.approx(
        [0, 0], abs=1e-9
    )


@pytest.fixture(scope="module")
def challenged(spark, tmp_path_factory):
    """Return enough cleaned silver rows to evaluate accuracy, and a lake with the challenger trained on them."""
    root = tmp_path_factory.mktemp("challenger")
    silver_df = store_sql_result(
        spark, get_data_dir("sf0.1"), "silver_clean", root / "silver.parquet"
    )
    challenger.train(silver_df, Lake(str(root)))
    return silver_df, Lake(str(root))


def test_challenger_held_out_auc_beats_interest_rate_baseline(challenged):
    scored = challenger.score_held_out(*challenged).toPandas()
    assert set(pd.to_datetime(scored.issue_d).dt.month) == set(HELD_OUT_MONTHS)
    assert (
        compute_auc(scored.default_probability, scored.is_default)
        > compute_auc(scored.int_rate, scored.is_default) + 0.02
    )
    assert scored.default_probability.mean() == pytest.approx(
        scored.is_default.mean(), abs=0.01
    )


def test_challenger_excludes_post_origination_columns():
    leakage_columns = {
        "id",
        "loan_status",
        "total_pymnt",
        "recoveries",
        "last_pymnt_d",
        "last_credit_pull_d",
    }
    assert not leakage_columns & set(challenger.train.columns)


def test_reason_codes_identify_top_risk_factors(spark, challenged):
    null_features = dict.fromkeys(
        ["int_rate", "dti", "annual_inc", "fico_range_low", "term"]
    )
    loans = [
        make_loan(
            id="pricey",
            loan_status="Current",
            int_rate="29%",
            term="60 months",
            dti=55.0,
        ),
        make_loan(
            id="strange", loan_status="Current", purpose="never seen", **null_features
        ),
    ]
    explanations_df = challenger.explain_open_loans(
        typed_loans(make_bronze_df(spark, loans)), challenged[1]
    )
    high_risk, incomplete = explanations_df.orderBy("id").collect()
    assert {high_risk.reason_1, high_risk.reason_2, high_risk.reason_3} == {
        "int_rate",
        "term_months",
        "dti",
    }
    assert high_risk.effect_1 >= high_risk.effect_2 >= high_risk.effect_3 > 0
    assert 0 < incomplete.default_probability < high_risk.default_probability < 1
