"""Reconciliation of the published marts against the silver layer."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstrata.functions.loans import is_settled
from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.numbers import or_zero, sum_where
from loanstrata.plans.cleaning import reads_columns
from loanstrata.plans.gold import combine_marts


def _totals_where(condition: Column) -> Column:
    return F.struct(
        F.count_if(condition & all_not_null("id")).alias("loans"),
        sum_where(condition, "is_default").alias("defaults"),
        sum_where(condition, "funded_amnt").cast("double").alias("funded"),
    )


@reads_columns("id", "is_default", "funded_amnt", "grade", "sub_grade", "addr_state")
def reconcile_marts(silver: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Check that each mart's totals, plus the loans omitted for null keys, match the settled loans in silver."""
    has_null_key = {
        "credit_summary": F.lit(False),
        "vintage_analysis": F.isnull("grade"),
        "grade_performance": F.isnull("grade") | F.isnull("sub_grade"),
        "geo_distribution": F.isnull("addr_state"),
    }
    expected = (
        silver.filter(is_settled())
        .agg(
            _totals_where(F.lit(True)).alias("book"),
            *[_totals_where(has_null_key[name]).alias(name) for name in marts],
        )
        .unpivot("book", None, "mart", "omitted")
    )
    actual = (
        combine_marts(marts)
        .groupBy("mart")
        .agg(
            F.sum("loans").alias("loans"),
            F.sum("total_defaults").alias("defaults"),
            F.sum("funded").alias("funded"),
        )
    )

    def is_balanced(metric: str) -> Column:
        return or_zero(metric) + F.col("omitted")[metric] == F.col("book")[metric]

    metrics = ("loans", "defaults", "funded")
    return expected.join(actual, "mart", "left").select(
        "mart",
        *[or_zero(metric).alias(f"mart_{metric}") for metric in metrics],
        *[F.col("omitted")[metric].alias(f"omitted_{metric}") for metric in metrics],
        (is_balanced("loans") & is_balanced("defaults")).alias("balanced"),
    )
