"""Analyses that separate shifts in borrower mix from changes in loan performance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanstrata.functions.loans import is_settled
from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.numbers import percent, sum_where
from loanstrata.operators.columns import unpivot_as
from loanstrata.operators.raking import rake
from loanstrata.plans.cleaning import reads_columns

STABILITY_ATTRIBUTES = (
    "grade",
    "term_months",
    "purpose",
    "home_ownership",
    "application_type",
    "risk_band",
    "addr_state",
)
STANDARD_GRADES = tuple("ABCDEFG")
STANDARD_TERMS = (36, 60)

_MIX_DIMENSIONS = ("grade", "term_months", "risk_band")

# Additive smoothing keeps the ratio finite for values that are absent in one of the two years.
_SMOOTHING = 0.5


@reads_columns("issue_year", *STABILITY_ATTRIBUTES)
def population_stability(silver: DataFrame) -> DataFrame:
    """Compute the year-over-year population stability index (PSI) for each attribute."""
    current_count = F.col("now") + _SMOOTHING
    prior_count = F.col("before") + _SMOOTHING
    # Each year's shares sum to 1, so the totals cancel out of the log term and one aggregation is enough.
    log_ratio = F.log(current_count / prior_count)
    psi = F.sum(current_count * log_ratio) / F.sum(current_count) - F.sum(
        prior_count * log_ratio
    ) / F.sum(prior_count)
    return (
        unpivot_as(silver, ["issue_year"], STABILITY_ATTRIBUTES, "attribute", "string")
        .groupBy("attribute", "issue_year", "value")
        .count()
        .withColumn("lag", F.explode(F.lit([0, 1])))
        .groupBy(
            "attribute",
            (F.col("issue_year") + F.col("lag")).cast("smallint").alias("issue_year"),
            "value",
        )
        .agg(
            sum_where(F.col("lag") == 0, "count").alias("now"),
            sum_where(F.col("lag") == 1, "count").alias("before"),
        )
        .groupBy("attribute", "issue_year")
        .agg(
            F.count("*").alias("value_count"),
            F.greatest(psi, F.lit(0.0)).alias("stability_index"),
            ((F.sum("now") > 0) & (F.sum("before") > 0)).alias("comparable"),
        )
        .filter("comparable")
        .drop("comparable")
    )


@reads_columns("addr_state", "issue_year", "sub_grade", "is_default")
def state_mix_adjusted_defaults(silver: DataFrame) -> DataFrame:
    """Compare each state's actual defaults with those expected from its issue year and sub-grade mix."""
    peer_window = Window.partitionBy("issue_year", "sub_grade")
    row_count = F.col("rows")
    peer_rate = F.col("peer_rate")
    expected_defaults = F.sum(row_count * peer_rate)
    return (
        silver.filter(all_not_null("is_default", "addr_state"))
        .groupBy("addr_state", "issue_year", "sub_grade")
        .agg(F.count("*").alias("rows"), F.sum("is_default").alias("bad"))
        .withColumn(
            "peer_rate",
            F.sum("bad").over(peer_window) / F.sum(row_count).over(peer_window),
        )
        .groupBy("addr_state")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum("bad").alias("defaults"),
            expected_defaults.alias("expected_defaults"),
            F.try_divide(F.sum("bad"), expected_defaults).alias("default_ratio"),
            F.sqrt(F.sum(row_count * peer_rate * (1 - peer_rate))).alias(
                "standard_error"
            ),
        )
    )


@reads_columns("issue_year", "is_default", *_MIX_DIMENSIONS)
def constant_mix_default_rate(silver: DataFrame, sweeps: int = 20) -> DataFrame:
    """Compute yearly default rates, reweighted by raking to the portfolio's grade, term and score band mix.

    Only standard grades and terms are included, so each year has at most 56 strata to weight.
    """
    is_standard = F.col("grade").isin(*STANDARD_GRADES) & F.col("term_months").isin(
        *STANDARD_TERMS
    )
    strata_df = (
        silver.filter(is_settled() & is_standard & all_not_null("risk_band"))
        .groupBy("issue_year", *_MIX_DIMENSIONS)
        .agg(F.count("*").alias("rows"), F.sum("is_default").alias("bad"))
    )
    row_count, weight = F.col("rows"), F.col("weight")
    return (
        rake(strata_df, ["issue_year"], _MIX_DIMENSIONS, sweeps)
        .groupBy("issue_year")
        .agg(
            F.sum(row_count).alias("row_count"),
            percent(F.sum("bad"), F.sum(row_count)).alias("default_pct"),
            percent(F.sum(weight * F.col("bad")), F.sum(weight * row_count)).alias(
                "adjusted_default_pct"
            ),
            (F.sum(weight * row_count) ** 2 / F.sum(weight * weight * row_count)).alias(
                "effective_rows"
            ),
        )
    )
