"""Measures of how well borrower and loan attributes predict default. All ranks are exact."""

from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanstrata.functions.loans import is_defaulted, is_paid, is_settled
from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.numbers import percent
from loanstrata.operators.columns import stack, unpivot_as
from loanstrata.operators.ordered import with_running_totals, with_centred_ranks
from loanstrata.plans.cleaning import reads_columns
from loanstrata.sources.storage import materialize

# Sign of each numeric indicator: 1 if higher values are riskier, -1 if lower values are.
RISK_DIRECTIONS = {"int_rate": 1, "dti": 1, "fico_mid": -1, "annual_inc": -1}

WOE_ATTRIBUTES = (
    "grade",
    "term_months",
    "purpose",
    "home_ownership",
    "verification_status",
    "emp_length_num",
    "risk_band",
    "addr_state",
)
CORRELATED_FACTORS = (
    "loan_amnt",
    "int_rate",
    "annual_inc",
    "dti",
    "fico_mid",
    "revol_bal",
    "revol_util",
    "credit_history_months",
    "is_default",
)

# Additive smoothing keeps the weight of evidence finite for values seen with only one outcome.
_SMOOTHING = 0.5


@reads_columns("annual_inc", "is_default")
def income_decile_risk(silver: DataFrame) -> DataFrame:
    """Compute the default rate by income decile. Tied incomes share a decile, so decile sizes may differ."""
    income = F.col("annual_inc").cast("double")
    income_counts_df = (
        silver.filter(all_not_null("is_default", "annual_inc"))
        .groupBy("annual_inc")
        .agg(F.count("*").alias("rows"), F.sum("is_default").alias("defaults"))
    )
    decile = F.call_function("div", F.col("rows_before") * 10, F.col("rows_total")) + 1
    defaults = F.sum("defaults")
    capture_rate = percent(
        F.sum(defaults).over(Window.orderBy("decile")),
        F.sum(defaults).over(Window.partitionBy()),
    )
    return (
        with_running_totals(
            materialize(income_counts_df, "income-counts"), [], income, ["rows"]
        )
        .withColumn("decile", decile.cast("int"))
        .groupBy("decile")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min(income).alias("min_income"),
            F.max(income).alias("max_income"),
            percent(defaults, F.sum("rows")).alias("default_pct"),
            capture_rate.alias("captured_pct"),
        )
    )


@reads_columns("issue_year", "is_default", *RISK_DIRECTIONS)
def score_ranking_power(silver: DataFrame) -> DataFrame:
    """Compute ROC AUC and the Kolmogorov-Smirnov (KS) statistic for each risk indicator by issue year."""
    scores = {
        name: {"score": F.col(name).cast("double") * sign}
        for name, sign in RISK_DIRECTIONS.items()
    }
    scored_df = stack(
        silver.filter(is_settled()), ["issue_year", "is_default"], "indicator", scores
    )
    return compute_ranking_metrics(scored_df, ["issue_year", "indicator"], "score")


def compute_ranking_metrics(
    scored_df: DataFrame, group_keys: list[str], score_col: str
) -> DataFrame:
    """Compute exact `auc` and `ks` for a score that increases with risk; null unless both outcomes occur.

    Uses the cumulative count of repaid loans below each distinct score to avoid pairwise comparisons.
    """
    counts_df = (
        scored_df.filter(all_not_null(score_col))
        .groupBy(*group_keys, score_col)
        .agg(
            F.count_if(is_defaulted()).alias("bad"), F.count_if(is_paid()).alias("good")
        )
    )
    bad, good = F.col("bad"), F.col("good")
    good_share_below = F.try_divide(F.col("good_before") + good / 2, "good_total")
    cdf_diff = F.try_divide(F.col("bad_before") + bad, "bad_total") - F.try_divide(
        F.col("good_before") + good, "good_total"
    )
    return (
        with_running_totals(counts_df, group_keys, F.col(score_col), ["bad", "good"])
        .groupBy(*group_keys)
        .agg(
            F.sum(bad).alias("defaulted_rows"),
            F.sum(good).alias("paid_rows"),
            F.try_divide(F.sum(bad * good_share_below), F.sum(bad)).alias("auc"),
            F.max(F.abs(cdf_diff)).alias("ks"),
        )
    )


@reads_columns("is_default", *WOE_ATTRIBUTES)
def attribute_information_value(silver: DataFrame) -> DataFrame:
    """Compute weight of evidence (WoE) per attribute value and information value (IV) per attribute."""
    attribute_window = Window.partitionBy("attribute")
    good, bad = (F.col(name) + _SMOOTHING for name in ("paid_rows", "defaulted_rows"))
    iv_contribution = (F.col("good_share") - F.col("bad_share")) * F.col(
        "weight_of_evidence"
    )
    return (
        unpivot_as(
            silver.filter(is_settled()),
            ["is_default"],
            WOE_ATTRIBUTES,
            "attribute",
            "string",
        )
        .groupBy("attribute", "value")
        .agg(
            F.count_if(is_paid()).alias("paid_rows"),
            F.count_if(is_defaulted()).alias("defaulted_rows"),
        )
        .withColumns(
            {
                "good_share": good / F.sum(good).over(attribute_window),
                "bad_share": bad / F.sum(bad).over(attribute_window),
            }
        )
        .withColumn(
            "weight_of_evidence", F.log(F.col("good_share") / F.col("bad_share"))
        )
        .withColumn("information_value", F.sum(iv_contribution).over(attribute_window))
        .drop("good_share", "bad_share")
    )


@reads_columns(*CORRELATED_FACTORS)
def risk_factor_correlations(silver: DataFrame) -> DataFrame:
    """Compute pairwise Spearman correlations between factors, excluding loans with any factor missing."""
    ranks_df = with_centred_ranks(
        silver.select(*CORRELATED_FACTORS).filter(all_not_null(*CORRELATED_FACTORS))
    )
    sum_exprs = [
        f"sum({a} * {b}) AS {a}_by_{b}"
        for a, b in combinations_with_replacement(CORRELATED_FACTORS, 2)
    ]
    rank_products_df = materialize(
        ranks_df.selectExpr("count(*) AS row_count", *sum_exprs), "rank-products"
    )
    pair_exprs = [
        f"struct('{a}' AS a, '{b}' AS b, {a}_by_{b} AS joint, {a}_by_{a} * {b}_by_{b} AS own)"
        for a, b in combinations(CORRELATED_FACTORS, 2)
    ]
    return rank_products_df.selectExpr(
        "row_count", f"inline(array({', '.join(pair_exprs)}))"
    ).selectExpr(
        "a AS factor_a",
        "b AS factor_b",
        "row_count",
        "try_divide(joint, sqrt(own)) AS rank_correlation",
    )
