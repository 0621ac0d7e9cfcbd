"""Approximate profiles with a small, bounded error, computed in one scan with fixed-size state per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.text import normalize_title
from loanstrata.operators.columns import stack
from loanstrata.plans.cleaning import reads_columns

_STATE_MEASURES = ("annual_inc", "funded_amnt", "revol_bal")
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# This many counters per possible result keeps the frequent-items sketch's error below a tenth of `min_share`.
_COUNTERS_PER_RESULT = 40


@reads_columns("addr_state", *_STATE_MEASURES)
def state_quantiles(typed: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Estimate the p50, p90 and p99 of income, funded amount and revolving balance per state."""
    fractions = list(_QUANTILES.values())
    accuracy = round(1 / rank_error)
    state_stats = (
        typed.filter(all_not_null("addr_state"))
        .groupBy("addr_state")
        .agg(
            *[F.count(name).alias(f"{name}_count") for name in _STATE_MEASURES],
            *[
                F.percentile_approx(
                    F.col(name).cast("double"), fractions, accuracy
                ).alias(name)
                for name in _STATE_MEASURES
            ],
        )
    )
    measure_exprs = {
        name: {
            "value_count": F.col(f"{name}_count"),
            **{label: F.col(name)[i] for i, label in enumerate(_QUANTILES)},
        }
        for name in _STATE_MEASURES
    }
    return stack(state_stats, ["addr_state"], "measure", measure_exprs).filter(
        F.col("value_count") > 0
    )


@reads_columns("purpose", "title")
def frequent_titles(typed: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Find the free-text titles that account for an estimated `min_share` or more of a purpose's titled loans.

    The default threshold returns every title with a share of at least 1% and none below 0.5%. Rare titles,
    which make up most of the text, are never shuffled.
    """
    max_results = round(1 / min_share) + 1
    num_counters = max_results * _COUNTERS_PER_RESULT
    top_k = F.call_function(
        "approx_top_k",
        normalize_title("title"),
        F.lit(2 * max_results),
        F.lit(num_counters),
    )
    return (
        typed.filter(all_not_null("purpose") & (F.col("title") != ""))
        .groupBy("purpose")
        .agg(F.count("*").alias("purpose_rows"), top_k.alias("top"))
        .select("purpose", "purpose_rows", F.inline("top"))
        .filter(F.col("count") >= F.col("purpose_rows") * min_share)
        .select(
            "purpose",
            F.col("item").alias("title"),
            "purpose_rows",
            F.col("count").alias("count_estimate"),
        )
    )
