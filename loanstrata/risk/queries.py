"""Entry points that run the risk analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loanstrata.plans.silver import apply_to_silver
from loanstrata.risk import (
    cash_flows,
    concentration,
    factors,
    losses,
    mix,
    peers,
    timing,
)


def vintage_default_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative defaults by issue quarter and loan age."""
    return apply_to_silver(spark, data_dir, timing.vintage_default_curve)


def default_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default-free survival probability by grade and loan age."""
    return apply_to_silver(spark, data_dir, timing.default_survival_curve)


def prepayment_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prepayment rates by term and loan age."""
    return apply_to_silver(spark, data_dir, timing.prepayment_curve)


def monthly_default_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected defaults on active loans for each of the next twelve months."""
    return apply_to_silver(spark, data_dir, timing.monthly_default_forecast)


def active_book_runoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled payments on active loans through maturity."""
    return apply_to_silver(spark, data_dir, cash_flows.active_book_runoff)


def realized_return_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return realised returns, net of default losses, by issue year and grade."""
    return apply_to_silver(spark, data_dir, cash_flows.realized_return_by_grade)


def vintage_internal_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the internal rate of return (IRR) of each settled cohort."""
    return apply_to_silver(spark, data_dir, cash_flows.vintage_internal_return)


def active_book_expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected loss on active loans by state."""
    return apply_to_silver(spark, data_dir, losses.active_book_expected_loss)


def largest_losses_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest default losses in each state, including ties."""
    return apply_to_silver(spark, data_dir, losses.largest_losses_by_state)


def recovery_rate_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recovery rate by grade with a 95% confidence interval."""
    return apply_to_silver(spark, data_dir, losses.recovery_rate_interval)


def zip_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ZIP code concentration metrics by issue year."""
    return apply_to_silver(spark, data_dir, concentration.zip_concentration)


def riskiest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifty loan segments with the highest default rates, subject to a minimum size."""
    return apply_to_silver(spark, data_dir, concentration.riskiest_segments)


def income_decile_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate by income decile."""
    return apply_to_silver(spark, data_dir, factors.income_decile_risk)


def score_ranking_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AUC and KS for interest rate, FICO score, DTI and income as predictors of default."""
    return apply_to_silver(spark, data_dir, factors.score_ranking_power)


def attribute_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights of evidence and information value of each attribute."""
    return apply_to_silver(spark, data_dir, factors.attribute_information_value)


def risk_factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rank correlations among the numeric risk factors and the default flag."""
    return apply_to_silver(spark, data_dir, factors.risk_factor_correlations)


def loan_peer_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peer group benchmarks for each loan's borrower income and interest rate."""
    return apply_to_silver(spark, data_dir, peers.loan_peer_standing)


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year population stability index of each attribute."""
    return apply_to_silver(spark, data_dir, mix.population_stability)


def state_mix_adjusted_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and mix-adjusted expected defaults by state."""
    return apply_to_silver(spark, data_dir, mix.state_mix_adjusted_defaults)


def constant_mix_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly default rates reweighted to the overall portfolio mix."""
    return apply_to_silver(spark, data_dir, mix.constant_mix_default_rate)
