"""Reports for the overview page: portfolio KPIs, trends and grade mix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanstrata.functions import measures
from loanstrata.functions.loans import is_defaulted, is_settled
from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.numbers import percent
from loanstrata.operators.columns import stack
from loanstrata.plans.cleaning import reads_columns


@reads_columns("id", "is_default", *measures.KPI_AMOUNT_COLUMNS)
def portfolio_kpis(silver: DataFrame) -> DataFrame:
    """Return a single row of KPIs for all settled loans."""
    totals = silver.filter(is_settled()).agg(
        *measures.partial_totals(*measures.KPI_AMOUNT_COLUMNS)
    )
    return totals.agg(*measures.kpi_metrics())


@reads_columns("issue_d", "id", "is_default", "funded_amnt")
def period_trend(
    silver: DataFrame, grains: Sequence[str] = ("month", "quarter", "year")
) -> DataFrame:
    """Compute volume and default rate per issue period, with the change from the previous non-empty period."""
    monthly = (
        silver.filter(is_settled())
        .groupBy("issue_d")
        .agg(*measures.partial_totals("funded_amnt"))
    )
    period_exprs = {
        grain: {"period_start": F.trunc("issue_d", grain)} for grain in grains
    }
    window = Window.partitionBy("grain").orderBy("period_start")
    change_metrics = {
        "funded_change": "total_funded",
        "default_rate_change": "default_rate",
    }
    return (
        stack(monthly, monthly.columns, "grain", period_exprs)
        .groupBy("grain", "period_start")
        .agg(*measures.volume_metrics())
        .withColumns(
            {
                name: F.col(metric) - F.lag(metric).over(window)
                for name, metric in change_metrics.items()
            }
        )
    )


@reads_columns("grade", "id", "is_default", "funded_amnt", "int_rate")
def grade_mix_pricing(silver: DataFrame) -> DataFrame:
    """Compute each grade's share of the settled portfolio, default rate and interest rate range."""
    rate = F.col("int_rate").cast("double")
    loan_count = measures.loan_count()
    funded = measures.total("funded_amnt")
    global_window = Window.partitionBy()
    return (
        silver.filter(all_not_null("is_default", "grade"))
        .groupBy("grade")
        .agg(
            *measures.partial_totals("funded_amnt", "int_rate"),
            F.min(rate).alias("low"),
            F.max(rate).alias("high")
        )
        .groupBy("grade")
        .agg(
            loan_count.alias("total_loans"),
            funded.alias("total_funded"),
            percent(loan_count, F.sum(loan_count).over(global_window)).alias(
                "loan_share_pct"
            ),
            percent(funded, F.sum(funded).over(global_window)).alias(
                "funded_share_pct"
            ),
            measures.default_rate().alias("default_rate"),
            F.min("low").alias("min_int_rate"),
            measures.mean("int_rate"),
            F.max("high").alias("max_int_rate"),
        )
    )


@reads_columns(
    "grade", "id", "is_default", "funded_amnt", "recoveries", "dti", "fico_mid"
)
def defaulted_loan_profile(silver: DataFrame) -> DataFrame:
    """Summarize exposure, recoveries and borrower risk for defaulted loans by grade."""
    return (
        silver.filter(is_defaulted() & all_not_null("grade"))
        .groupBy("grade")
        .agg(
            F.lit(1).alias("is_default"),
            *measures.partial_totals("funded_amnt", "recoveries", "dti", "fico_mid")
        )
        .groupBy("grade")
        .agg(
            measures.loan_count().alias("loan_count"),
            measures.total("funded_amnt").alias("total_exposure"),
            measures.total("recoveries").alias("total_recoveries"),
            measures.recovery_rate().alias("recovery_rate"),
            measures.mean("dti"),
            measures.mean("fico_mid"),
        )
    )
