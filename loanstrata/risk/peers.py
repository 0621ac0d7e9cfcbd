"""Peer group benchmarks for individual loans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstrata.concurrency import run_concurrently
from loanstrata.functions.nulls import all_not_null
from loanstrata.operators.joins import lookup_join
from loanstrata.operators.ordered import quantile, rank_values
from loanstrata.plans.cleaning import reads_columns
from loanstrata.sources.storage import materialize

_PRICE_PEER_KEYS = ["sub_grade", "issue_year", "issue_quarter"]


@reads_columns(
    "id", "issue_d", "addr_state", "annual_inc", "int_rate", *_PRICE_PEER_KEYS
)
def loan_peer_standing(silver: DataFrame) -> DataFrame:
    """Compute each loan's in-state income percentile and compare its rate with its sub-grade's quarterly median.

    Both benchmarks are computed on distinct values and joined back, which avoids sorting loans by state.
    """
    cume_dist = (F.col("rows_before") + F.col("rows")) / F.col("rows_total")
    incomes_df = rank_values(
        silver.filter(all_not_null("addr_state")), ["addr_state"], "annual_inc"
    ).select("addr_state", "annual_inc", cume_dist.alias("income_percentile"))
    rates_df = (
        rank_values(
            silver.filter(all_not_null("sub_grade")), _PRICE_PEER_KEYS, "int_rate"
        )
        .groupBy(_PRICE_PEER_KEYS)
        .agg(quantile("int_rate", 0.5).alias("peer_int_rate"))
    )
    incomes_df, rates_df = run_concurrently(
        silver.sparkSession, lambda df: materialize(df, "peers"), [incomes_df, rates_df]
    )

    enriched_df = lookup_join(silver, incomes_df, ["addr_state", "annual_inc"], "left")
    return lookup_join(enriched_df, rates_df, _PRICE_PEER_KEYS, "left").select(
        "id",
        "issue_d",
        "addr_state",
        "sub_grade",
        "income_percentile",
        "peer_int_rate",
        (F.col("int_rate") > F.col("peer_int_rate")).alias("priced_above_peers"),
    )
