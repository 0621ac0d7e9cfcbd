"""Shared definitions of the portfolio measures.

Loans are pre-aggregated into `partial_totals`: additive counts and sums. The other functions
aggregate those totals. Subtotals, saved filters and incrementally maintained tables therefore
process only a few rows per group, and a rate is never an average of rates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanstrata.functions.loans import is_defaulted
from loanstrata.functions.numbers import (
    percent,
    rounded_percent,
    sum_or_zero,
    sum_where,
)

KPI_AMOUNT_COLUMNS = ("funded_amnt", "int_rate", "loan_amnt")


def partial_totals(*amount_columns: str) -> list[Column]:
    """Return additive aggregates over silver rows: `loans`, `defaults`, and each amount's `_sum` and `_count`."""
    agg_exprs = ["count(id) AS loans", "sum(is_default) AS defaults"]
    for name in amount_columns:
        agg_exprs += [
            f"sum(double({name})) AS {name}_sum",
            f"count({name}) AS {name}_count",
        ]
    return [F.expr(expr) for expr in agg_exprs]


def partial_totals_from_histogram(*amount_columns: str) -> list[Column]:
    """Derive `partial_totals` and `rows` from the amounts' `tally_sums`, grouped by `has_id` and `is_default`."""

    def conditional_sum_sql(
        value_expr: str, amount: str, condition: str = "true"
    ) -> str:
        return f"sum(if(column = '{amount}' AND {condition}, {value_expr}, 0))"

    # Every loan is counted once per amount column, so any one column gives the loan counts.
    agg_exprs = {
        "rows": conditional_sum_sql("rows", amount_columns[0]),
        "loans": conditional_sum_sql("rows", amount_columns[0], "has_id"),
        "defaults": conditional_sum_sql("rows", amount_columns[0], "is_default = 1"),
        **{
            f"{name}_sum": conditional_sum_sql("value * double(units)", name)
            for name in amount_columns
        },
        **{
            f"{name}_count": conditional_sum_sql("rows", name, "value IS NOT NULL")
            for name in amount_columns
        },
    }
    return [F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]


def loan_count() -> Column:
    """Return the number of rows with a non-null id."""
    return sum_or_zero("loans")


def default_count() -> Column:
    """Return the number of defaulted rows, with or without an id."""
    return sum_or_zero("defaults")


def default_rate() -> Column:
    """Return defaults as a percentage of loans, rounded to two decimals; null if there are no loans."""
    return rounded_percent(default_count(), loan_count())


def total(amount: str) -> Column:
    """Return the sum of an amount; 0 if all values are null."""
    return sum_or_zero(f"{amount}_sum")


def mean(amount: str) -> Column:
    """Return the unweighted mean of an amount, aliased as `avg_<amount>`; null if all values are null."""
    return F.try_divide(F.sum(f"{amount}_sum"), F.sum(f"{amount}_count")).alias(
        f"avg_{amount}"
    )


def recovery_rate() -> Column:
    """Return recoveries as a percentage of the funded amount of defaulted loans.

    The totals must be grouped by `is_default`. The rate is null if there are no defaults, and 0 if
    their total funded amount is not positive.
    """
    recovered = sum_where(is_defaulted(), "recoveries_sum")
    funded = sum_where(is_defaulted(), "funded_amnt_sum")
    return F.when(funded > 0, percent(recovered, funded)).when(default_count() > 0, 0.0)


def volume_metrics() -> list[Column]:
    """Return the loan count, funded volume, default count and default rate."""
    return [
        loan_count().alias("total_loans"),
        total("funded_amnt").alias("total_funded"),
        default_count().alias("total_defaults"),
        default_rate().alias("default_rate"),
    ]


def kpi_metrics() -> list[Column]:
    """Return the six overview page KPIs, computed from totals of `KPI_AMOUNT_COLUMNS`."""
    return [*volume_metrics(), mean("int_rate"), mean("loan_amnt")]


def most_frequent(value: Column, row_count: Column, tie_breaker: Column) -> Column:
    """Return the mode, given one row per value. Skip rows with a null `tie_breaker`; the lowest breaks ties."""
    return F.min_by(
        value, F.when(tie_breaker.isNotNull(), F.struct(-row_count, tie_breaker))
    )
