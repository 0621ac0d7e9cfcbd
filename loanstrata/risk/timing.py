"""Default and prepayment timing: curves by vintage and loan age, and a twelve-month forecast.

A default is dated to the month after the loan's last payment. Loans are pre-aggregated by age, so
window partition sizes are bounded by the number of months rather than the number of loans.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanstrata.functions.dates import month_index, month_start
from loanstrata.functions.loans import (
    is_active,
    is_defaulted,
    is_paid,
    months_paid,
    vintage_quarter,
)
from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.numbers import or_zero, percent, sum_where
from loanstrata.plans.cleaning import reads_columns
from loanstrata.schema import BOOK_MONTH

_LIFE_TABLE_COLUMNS = ("is_default", "issue_d", "last_pymnt_d")


@reads_columns("issue_year", "issue_quarter", *_LIFE_TABLE_COLUMNS, "funded_amnt")
def vintage_default_curve(
    silver: DataFrame, as_of: date = BOOK_MONTH, max_age: int = 60
) -> DataFrame:
    """Compute cumulative defaults for each quarterly vintage, at every age that all its loans have reached."""
    vintage_keys = ["issue_year", "issue_quarter"]
    default_age = F.when(is_defaulted() & (months_paid() < max_age), months_paid() + 1)
    last_issue_month = F.col("issue_year") * 12 + F.col("issue_quarter") * 3 - 1
    max_observed_age = F.least(month_index(as_of) - last_issue_month, F.lit(max_age))
    has_defaulted = F.col("default_age") <= F.col("age_months")
    return (
        silver.groupBy(*vintage_keys, default_age.alias("default_age"))
        .agg(F.count("*").alias("rows"), F.sum("funded_amnt").alias("funded"))
        .filter(max_observed_age >= 1)
        .withColumn("age_months", F.explode(F.sequence(F.lit(1), max_observed_age)))
        .groupBy(vintage_quarter(), "age_months")
        .agg(
            F.sum("rows").alias("cohort_rows"),
            sum_where(has_defaulted, "rows").alias("defaults"),
            sum_where(has_defaulted, "funded").alias("defaulted_funded"),
        )
        .withColumn("default_pct", percent("defaults", "cohort_rows"))
    )


def _build_life_table(
    silver: DataFrame, group_key: str, as_of: date, *extra_aggs: Column
) -> DataFrame:
    """Build a life table of total, defaulted, repaid and `at_risk` loan counts by `group_key` and age."""
    months_on_book = F.greatest(
        month_index(as_of) - month_index(F.col("issue_d")), F.lit(0)
    )
    duration = F.coalesce(months_paid() + F.col("is_default"), months_on_book)
    at_risk_window = Window.partitionBy(group_key).orderBy(F.desc("age_months"))
    return (
        silver.filter(all_not_null(group_key))
        .groupBy(group_key, duration.alias("age_months"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_defaulted()).alias("defaults"),
            F.count_if(is_paid()).alias("repaid"),
            *extra_aggs,
        )
        .withColumn("at_risk", F.sum("rows").over(at_risk_window))
    )


@reads_columns("grade", *_LIFE_TABLE_COLUMNS)
def default_survival_curve(silver: DataFrame, as_of: date = BOOK_MONTH) -> DataFrame:
    """Compute Kaplan-Meier default-free survival by grade and age; repaid and active loans are right-censored."""
    cumulative_window = Window.partitionBy("grade").orderBy("age_months")
    survival = F.product(1 - F.col("defaults") / F.col("at_risk")).over(
        cumulative_window
    )
    default_events_df = _build_life_table(silver, "grade", as_of).filter(
        F.col("defaults") > 0
    )
    return default_events_df.select(
        "grade", "age_months", "at_risk", "defaults", survival.alias("survival")
    )


@reads_columns("term_months", *_LIFE_TABLE_COLUMNS)
def prepayment_curve(silver: DataFrame, as_of: date = BOOK_MONTH) -> DataFrame:
    """Compute monthly and annualised prepayment rates by term and age, as a share of the loans at risk.

    Prepayment reduces a portfolio's interest income below the scheduled amount. There is one row for each age
    before maturity with loans at risk. Settled loans whose last payment date is missing or precedes the
    issue date have an unknown duration and are excluded entirely.
    """
    valid_df = silver.filter(
        is_active() | (F.col("last_pymnt_d") >= F.col("issue_d"))
    ).filter(F.col("term_months") > 0)
    observed_ages = F.sequence(F.lit(0), F.least("duration", F.col("term_months") - 1))
    prepayment_rate = F.col("repaid") / F.col("at_risk")
    return (
        _build_life_table(valid_df, "term_months", as_of)
        .withColumnRenamed("age_months", "duration")
        .withColumn("age_months", F.explode(observed_ages))
        .groupBy("term_months", "age_months")
        .agg(
            F.sum("rows").alias("at_risk"),
            sum_where(F.expr("duration = age_months"), "repaid").alias("repaid"),
        )
        .select(
            "term_months",
            "age_months",
            "at_risk",
            F.col("repaid").alias("prepaid"),
            (100 * prepayment_rate).alias("monthly_pct"),
            (100 * (1 - (1 - prepayment_rate) ** 12)).alias("yearly_pct"),
        )
    )


@reads_columns("grade", *_LIFE_TABLE_COLUMNS, "funded_amnt")
def monthly_default_forecast(
    silver: DataFrame, as_of: date = BOOK_MONTH, months: int = 12
) -> DataFrame:
    """Forecast expected defaults on active loans by grade and month.

    Applies each grade's historical default and repayment hazard rates at each future age. These are
    competing risks: a loan can default only if it has not already defaulted or been repaid.
    """
    life_table_df = _build_life_table(
        silver,
        "grade",
        as_of,
        sum_where(is_active(), "funded_amnt").alias("open_funded"),
    )
    hazard_rates = F.struct(
        (F.col("defaults") / F.col("at_risk")).alias("defaulting"),
        ((F.col("defaults") + F.col("repaid")) / F.col("at_risk")).alias("ending"),
    )
    horizon_window = (
        Window.partitionBy("grade").orderBy("age_months").rangeBetween(1, months)
    )
    rates_by_age = F.map_from_entries(
        F.collect_list(F.struct("age_months", hazard_rates)).over(horizon_window)
    )
    active_count = F.col("rows") - F.col("defaults") - F.col("repaid")

    forecast_rates = F.try_element_at(
        "rates_by_age", F.col("age_months") + F.col("ahead")
    )
    prior_window = (
        Window.partitionBy("grade", "age_months")
        .orderBy("ahead")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    survival = F.coalesce(
        F.product(1 - or_zero(forecast_rates.ending)).over(prior_window), F.lit(1.0)
    )
    return (
        life_table_df.withColumn("rates_by_age", rates_by_age)
        .filter(active_count > 0)
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(months))))
        .withColumn("chance", survival * or_zero(forecast_rates.defaulting))
        .groupBy(
            "grade",
            month_start(month_index(as_of) + F.col("ahead")).alias("month_start"),
        )
        .agg(
            F.sum(F.col("chance") * active_count).alias("expected_defaults"),
            F.sum(F.col("chance") * F.col("open_funded")).alias("expected_funded"),
        )
    )
