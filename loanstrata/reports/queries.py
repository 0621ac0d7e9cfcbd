"""Entry points that run the dashboard reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loanstrata.plans.silver import apply_to_silver
from loanstrata.reports import distributions, geography, overview, slicers
from loanstrata.sources.tables import read_report_filters, read_state_regions


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portfolio-level KPIs for settled loans."""
    return apply_to_silver(spark, data_dir, overview.portfolio_kpis)


def period_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan volume and default rate by issue month, quarter and year."""
    return apply_to_silver(spark, data_dir, overview.period_trend)


def grade_mix_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portfolio share, default rate and pricing by grade."""
    return apply_to_silver(spark, data_dir, overview.grade_mix_pricing)


def defaulted_loan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of defaulted loans by grade."""
    return apply_to_silver(spark, data_dir, overview.defaulted_loan_profile)


def funded_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of funded amounts by loan outcome."""
    return apply_to_silver(spark, data_dir, distributions.funded_amount_histogram)


def interest_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interest rate quantiles by year and grade."""
    return apply_to_silver(spark, data_dir, distributions.interest_rate_quantiles)


def risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return default rates by sub-grade and credit score band."""
    return apply_to_silver(spark, data_dir, distributions.risk_heatmap)


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rollup of settled loans by state and region, with a grand total."""
    return apply_to_silver(
        spark, data_dir, geography.regional_rollup, read_state_regions(spark, data_dir)
    )


def trailing_year_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date and trailing-year KPIs by state and month."""
    return apply_to_silver(spark, data_dir, geography.trailing_year_kpis)


def sliced_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for every combination of slicer dimensions."""
    return apply_to_silver(spark, data_dir, slicers.sliced_kpis)


def saved_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for each saved filter."""
    return apply_to_silver(
        spark, data_dir, slicers.saved_filter_kpis, read_report_filters(spark, data_dir)
    )
