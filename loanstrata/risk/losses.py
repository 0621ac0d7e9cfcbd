"""Credit losses: largest realised losses, expected losses and recovery rate confidence intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanstrata.functions.loans import is_active, is_defaulted, is_settled, net_loss
from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.numbers import or_zero, percent, sum_where
from loanstrata.operators.bootstrap import ratio_interval
from loanstrata.operators.joins import lookup_join
from loanstrata.plans.cleaning import reads_columns
from loanstrata.sources.storage import materialize


@reads_columns(
    "addr_state",
    "grade",
    "sub_grade",
    "term_months",
    "is_default",
    "funded_amnt",
    "total_pymnt",
)
def active_book_expected_loss(silver: DataFrame, min_history: int = 30) -> DataFrame:
    """Estimate lifetime expected loss on active loans by state, using the loss rates of settled loans.

    Each loan uses the loss rate for its sub-grade and term. If a group has fewer than `min_history`
    settled loans, it falls back to the grade's rate and then to the portfolio-wide rate.
    """
    is_historical = is_settled() & all_not_null("total_pymnt")
    totals_df = (
        silver.filter(F.col("funded_amnt") > 0)
        .groupBy("addr_state", "grade", "sub_grade", "term_months")
        .agg(
            F.count_if(is_active()).alias("open_rows"),
            sum_where(is_active(), "funded_amnt").alias("open_funded"),
            F.count_if(is_historical).alias("past_rows"),
            sum_where(is_historical, "funded_amnt").alias("past_funded"),
            sum_where(is_defaulted() & (net_loss() > 0), net_loss()).alias("past_loss"),
        )
    )
    totals_df = materialize(totals_df, "loss-cells")
    loss_rate = F.try_divide(F.sum("past_loss"), F.sum("past_funded"))

    active_df = totals_df.filter(F.col("open_rows") > 0)
    for rate_col, join_keys in {
        "peer_rate": ["sub_grade", "term_months"],
        "grade_rate": ["grade"],
    }.items():
        rates_df = totals_df.groupBy(join_keys).agg(
            F.when(F.sum("past_rows") >= min_history, loss_rate).alias(rate_col)
        )
        active_df = active_df.join(rates_df, join_keys, "left")
    return (
        active_df.withColumn(
            "rate",
            F.coalesce("peer_rate", "grade_rate", totals_df.agg(loss_rate).scalar()),
        )
        .groupBy("addr_state")
        .agg(
            F.sum("open_rows").alias("active_rows"),
            F.sum("open_funded").alias("funded"),
            F.sum(F.col("open_funded") * F.col("rate")).alias("expected_loss"),
        )
    )


@reads_columns(
    "addr_state",
    "id",
    "issue_d",
    "sub_grade",
    "is_default",
    "funded_amnt",
    "total_pymnt",
)
def largest_losses_by_state(silver: DataFrame, places: int = 10) -> DataFrame:
    """Return the largest default losses in each state. Ties share a rank and are all included.

    Ranks distinct loss amounts rather than individual loans, so ties cannot cause partition skew.
    """
    losses_df = (
        silver.filter(is_defaulted() & all_not_null("addr_state"))
        .withColumn("loss", net_loss())
        .filter(F.col("loss") > 0)
    )
    counts_df = losses_df.groupBy("addr_state", "loss").count()
    state_totals_df = counts_df.groupBy("addr_state").agg(
        F.sum(F.col("loss") * F.col("count")).alias("state_loss")
    )

    rank_window = Window.partitionBy("addr_state").orderBy(F.desc("loss"))
    larger_loss_count = F.sum("count").over(
        rank_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    top_losses_df = (
        counts_df.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= places)
        .select("addr_state", "loss", (or_zero(larger_loss_count) + 1).alias("place"))
        .filter(F.col("place") <= places)
        .join(state_totals_df, "addr_state")
    )
    return lookup_join(
        losses_df, materialize(top_losses_df, "top-losses"), ["addr_state", "loss"]
    ).select(
        "addr_state",
        F.col("place").cast("int"),
        "id",
        "issue_d",
        "sub_grade",
        "loss",
        percent("loss", "state_loss").alias("loss_share_pct"),
    )


@reads_columns("grade", "is_default", "recoveries", "funded_amnt")
def recovery_rate_interval(
    silver: DataFrame, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Compute the recovery rate by grade with a bootstrap confidence interval."""
    defaulted_df = silver.filter(is_defaulted() & (F.col("funded_amnt") > 0)).filter(
        all_not_null("grade", "recoveries")
    )
    ratios_df = ratio_interval(
        defaulted_df, ["grade"], "recoveries", "funded_amnt", confidence, seed=seed
    )
    rate_cols = {"recovery_rate": "ratio", "rate_low": "low", "rate_high": "high"}
    return ratios_df.select(
        "grade",
        "row_count",
        *[(F.col(source) * 100).alias(name) for name, source in rate_cols.items()]
    )
