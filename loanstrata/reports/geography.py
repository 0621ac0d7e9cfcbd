"""Reports for the geography page: totals and trends by state and sales region."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanstrata.functions import measures
from loanstrata.functions.dates import month_index, month_start
from loanstrata.functions.loans import is_settled
from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.numbers import or_zero, rounded_percent
from loanstrata.functions.text import map_values
from loanstrata.operators.subtotals import aggregate_grouping_sets
from loanstrata.plans.cleaning import reads_columns
from loanstrata.sources.storage import materialize

UNASSIGNED_REGION = "Unassigned"

_ROLLUP_LEVELS = {0b00: "state", 0b01: "region", 0b11: "all"}


def with_region(df: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Add `region_name` by looking up `addr_state`; unmatched or null states get `UNASSIGNED_REGION`."""
    return df.join(state_regions, "addr_state", "left").fillna(
        {"region_name": UNASSIGNED_REGION}
    )


@reads_columns("addr_state", "id", "is_default", "funded_amnt")
def regional_rollup(silver: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Roll up settled loan count, volume and default rate by state, by region and overall."""
    by_state = (
        silver.filter(is_settled())
        .groupBy("addr_state")
        .agg(*measures.partial_totals("funded_amnt"))
    )
    keys = ["region_name", "addr_state"]
    rollup = aggregate_grouping_sets(
        with_region(by_state, state_regions),
        keys,
        [keys, keys[:1], []],
        measures.volume_metrics(),
    )
    return rollup.select(
        map_values("rolled_up", _ROLLUP_LEVELS).alias("level"), "*"
    ).drop("rolled_up")


@reads_columns("addr_state", "issue_d", "id", "is_default", "funded_amnt")
def trailing_year_kpis(silver: DataFrame) -> DataFrame:
    """Compute monthly funding per state, with prior-year, year-to-date and trailing 12-month metrics.

    A date spine gives every state a row for every month in the portfolio's history, so row-based windows
    align with calendar months.
    """
    monthly = (
        silver.filter(all_not_null("is_default", "addr_state"))
        .groupBy("addr_state", month_index(F.col("issue_d")).alias("month"))
        .agg(*measures.partial_totals("funded_amnt"))
    )
    monthly = materialize(monthly, "state-months")
    months = monthly.agg(F.sequence(F.min("month"), F.max("month"))).scalar()
    date_spine = monthly.select("addr_state").distinct().withColumn("months", months)

    state_window = Window.partitionBy("addr_state").orderBy("month")
    ytd_window = Window.partitionBy("addr_state", F.floor(F.col("month") / 12)).orderBy(
        "month"
    )
    trailing_window = state_window.rowsBetween(-11, Window.currentRow)
    funded = F.col("funded_amnt_sum")
    loans_12m = F.sum("loans").over(trailing_window)
    return (
        date_spine.select("addr_state", F.explode("months").alias("month"))
        .join(monthly, ["addr_state", "month"], "left")
        .fillna(0)
        .select(
            "addr_state",
            month_start(F.col("month")).alias("month_start"),
            funded.alias("funded"),
            or_zero(F.lag(funded, 12).over(state_window)).alias("funded_year_before"),
            F.sum(funded).over(ytd_window).alias("funded_ytd"),
            F.sum(funded).over(trailing_window).alias("funded_12m"),
            loans_12m.alias("loans_12m"),
            rounded_percent(F.sum("defaults").over(trailing_window), loans_12m).alias(
                "default_rate_12m"
            ),
        )
    )
