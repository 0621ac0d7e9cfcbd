"""Reports for the portfolio and risk pages: distributions of amounts, interest rates and defaults."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanstrata.functions.loans import is_active, is_defaulted, is_paid
from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.numbers import clamp, percent, sum_where
from loanstrata.operators.ordered import quantile, with_running_totals
from loanstrata.plans.cleaning import reads_columns
from loanstrata.schema import RISK_BANDS
from loanstrata.sources.storage import materialize

_RATE_QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


@reads_columns("funded_amnt", "is_default")
def funded_amount_histogram(
    silver: DataFrame, width: int = 2500, bins: int = 17
) -> DataFrame:
    """Count loans per funded amount bin and outcome. The outer bins are open-ended, and empty bins are included."""
    last_start = width * (bins - 1)
    bin_start = (
        F.floor(clamp(F.col("funded_amnt").cast("double"), 0, last_start) / width)
        * width
    ).cast("int")
    bin_counts = (
        silver.filter(all_not_null("funded_amnt"))
        .groupBy(bin_start.alias("bin_start"))
        .agg(
            F.count_if(is_paid()).alias("paid_rows"),
            F.count_if(is_defaulted()).alias("defaulted_rows"),
            F.count_if(is_active()).alias("active_rows"),
            F.sum("funded_amnt").cast("double").alias("funded"),
        )
    )
    all_bins = silver.sparkSession.range(0, last_start + 1, width, 1).select(
        F.col("id").cast("int").alias("bin_start")
    )
    row_count = F.sum(
        F.col("paid_rows") + F.col("defaulted_rows") + F.col("active_rows")
    )
    cumulative_pct = percent(
        row_count.over(Window.orderBy("bin_start")),
        row_count.over(Window.partitionBy()),
    )
    return (
        all_bins.join(bin_counts, "bin_start", "left")
        .fillna(0)
        .withColumn("cumulative_pct", cumulative_pct)
    )


@reads_columns("issue_year", "grade", "int_rate", "funded_amnt")
def interest_rate_quantiles(silver: DataFrame) -> DataFrame:
    """Compute exact interest rate quantiles and the mean rate weighted by funded amount, per year and grade."""
    keys = ["issue_year", "grade"]
    rate_counts = (
        silver.filter(all_not_null("grade", "int_rate"))
        .groupBy(*keys, "int_rate")
        .agg(
            F.count("*").alias("rows"),
            sum_where(F.col("funded_amnt") > 0, "funded_amnt").alias("funded"),
        )
    )
    return (
        with_running_totals(
            materialize(rate_counts, "rate-counts"), keys, F.col("int_rate"), ["rows"]
        )
        .groupBy(keys)
        .agg(
            F.sum("rows").alias("row_count"),
            *[
                quantile("int_rate", fraction).alias(name)
                for name, fraction in _RATE_QUANTILES.items()
            ],
            F.try_divide(
                F.sum(F.col("int_rate") * F.col("funded")), F.sum("funded")
            ).alias("weighted_int_rate"),
        )
    )


@reads_columns("sub_grade", "risk_band", "is_default")
def risk_heatmap(silver: DataFrame) -> DataFrame:
    """Return the settled loan count and default percentage per sub-grade, pivoted by risk band."""
    band_conditions = {
        label.split()[0].lower(): F.col("risk_band") == label for label in RISK_BANDS
    }
    band_conditions["unbanded"] = F.col("risk_band").isNull()
    return (
        silver.filter(all_not_null("is_default", "sub_grade"))
        .groupBy("sub_grade", "risk_band")
        .agg(F.count("*").alias("rows"), F.sum("is_default").alias("defaults"))
        .groupBy("sub_grade")
        .agg(
            *[
                sum_where(in_band, "rows").alias(f"{name}_rows")
                for name, in_band in band_conditions.items()
            ],
            *[
                percent(
                    sum_where(in_band, "defaults"), sum_where(in_band, "rows")
                ).alias(f"{name}_pct")
                for name, in_band in band_conditions.items()
            ],
        )
    )
