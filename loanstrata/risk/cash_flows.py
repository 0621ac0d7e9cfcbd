"""Portfolio cash flows: amortisation schedules for active loans and returns on settled loans."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstrata.functions.dates import month_index, month_start
from loanstrata.functions.loans import (
    is_active,
    is_defaulted,
    is_paid,
    months_paid,
    net_loss,
    vintage_quarter,
)
from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.numbers import clamp, percent, sum_where
from loanstrata.plans.cleaning import reads_columns
from loanstrata.schema import BOOK_MONTH

MAX_TERM_MONTHS = 480
MAX_INTEREST_RATE = 100

# Enough iterations for bisection to converge to double precision.
_BISECTION_STEPS = 60


@reads_columns(
    "grade", "is_default", "issue_d", "funded_amnt", "int_rate", "term_months"
)
def active_book_runoff(silver: DataFrame, as_of: date = BOOK_MONTH) -> DataFrame:
    """Project scheduled interest, principal and balance of active loans by grade and month after `as_of`.

    A schedule scales linearly with the funded amount, so loans with the same terms are
    pre-aggregated before being exploded into one row per payment.
    """
    term = F.col("term_months").cast("int")
    payment_number = F.col("payment")
    funded = F.col("funded")
    is_valid = (
        (F.col("int_rate") > 0)
        & (F.col("int_rate") <= MAX_INTEREST_RATE)
        & term.between(1, MAX_TERM_MONTHS)
    )
    pools_df = (
        silver.filter(is_active() & all_not_null("grade") & (F.col("funded_amnt") > 0))
        .groupBy(
            "grade",
            month_index(F.col("issue_d")).alias("issued"),
            "int_rate",
            "term_months",
        )
        .agg(F.count("*").alias("loans"), F.sum("funded_amnt").alias("funded"))
    )
    monthly_rate = F.col("int_rate").cast("double") / 1200
    next_payment = F.greatest(month_index(as_of) + 1 - F.col("issued"), F.lit(1))
    remaining_payments = F.when(
        is_valid & (next_payment <= term), F.sequence(next_payment, term)
    )

    def compute_balance(payments_made: Column) -> Column:
        return funded * (
            1 - F.expm1(payments_made * F.col("log_growth")) / F.col("full_growth")
        )

    return (
        pools_df.withColumns(
            {
                "log_growth": F.log1p(monthly_rate),
                "full_growth": F.expm1(term * F.log1p(monthly_rate)),
            }
        )
        .withColumn("payment", F.explode(remaining_payments))
        .withColumns(
            {
                "opening": compute_balance(payment_number - 1),
                "closing": compute_balance(payment_number),
            }
        )
        .groupBy("grade", (F.col("issued") + payment_number).alias("month_start"))
        .agg(
            F.sum("loans").alias("payments"),
            F.sum(monthly_rate * F.col("opening")).alias("interest"),
            F.sum(F.col("opening") - F.col("closing")).alias("principal"),
            F.sum("closing").alias("closing_balance"),
        )
        .withColumn("month_start", month_start(F.col("month_start")))
    )


@reads_columns("issue_year", "grade", "is_default", "funded_amnt", "total_pymnt")
def realized_return_by_grade(silver: DataFrame) -> DataFrame:
    """Compute the net return on repaid and defaulted loans by issue year and grade (not annualised)."""
    return (
        silver.filter(all_not_null("is_default", "grade", "total_pymnt"))
        .filter(F.col("funded_amnt") > 0)
        .groupBy("issue_year", "grade")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("funded_amnt").cast("double").alias("funded"),
            sum_where(is_paid(), -net_loss()).alias("paid_net"),
            sum_where(is_defaulted(), -net_loss()).alias("defaulted_net"),
        )
        .withColumn(
            "return_pct", percent(F.col("paid_net") + F.col("defaulted_net"), "funded")
        )
    )


@reads_columns(
    "issue_year",
    "issue_quarter",
    "grade",
    "is_default",
    "issue_d",
    "last_pymnt_d",
    "funded_amnt",
    "installment",
    "total_pymnt",
)
def vintage_internal_return(silver: DataFrame) -> DataFrame:
    """Compute each settled cohort's internal rate of return (IRR) as an annual growth factor.

    Each loan is assumed to pay its installment monthly, capped at its average monthly payment, with
    the remainder in the final payment. Cash flows are summed by cohort and loan age.
    """
    cohort_keys = ["vintage_quarter", "grade"]
    last_age = F.col("last_age")
    age = F.col("age")
    received = F.col("total_pymnt").cast("double")
    pools_df = (
        silver.filter(all_not_null("is_default", "grade"))
        .filter(
            (F.col("funded_amnt") > 0) & (F.col("installment") >= 0) & (received >= 0)
        )
        .withColumn("last_age", clamp(months_paid(), 1, MAX_TERM_MONTHS))
        .withColumn(
            "regular", F.least(F.col("installment").cast("double"), received / last_age)
        )
        .groupBy("issue_year", "issue_quarter", "grade", "last_age")
        .agg(
            F.count("*").alias("rows"),
            F.sum("funded_amnt").alias("funded"),
            F.sum("regular").alias("regular"),
            F.sum(received - F.col("regular") * (last_age - 1)).alias("final"),
        )
    )
    cash_flows_df = (
        pools_df.withColumn("age", F.explode(F.sequence(F.lit(1), last_age)))
        .groupBy(vintage_quarter(), "grade", "age")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("funded").alias("funded"),
            F.sum(
                F.when(age < last_age, F.col("regular")).otherwise(F.col("final"))
            ).alias("amount"),
        )
        .groupBy(cohort_keys)
        .agg(
            sum_where(age == 1, "rows").alias("row_count"),
            sum_where(age == 1, "funded").alias("funded"),
            F.sum("amount").alias("received"),
            F.sort_array(
                F.collect_list(F.struct("age", "amount")), asc=False
            ).amount.alias("latest_first"),
        )
    )
    log_growth = _solve_monthly_log_growth(
        F.col("funded"), F.col("received"), F.col("latest_first")
    )
    annual_growth = F.when(F.col("received") > 0, F.exp(12 * log_growth)).otherwise(0.0)
    return cash_flows_df.select(
        *cohort_keys, "row_count", annual_growth.alias("annual_growth")
    )


def _solve_monthly_log_growth(
    funded: Column, received: Column, reversed_cash_flows: Column
) -> Column:
    """Find, by bisection, the monthly log growth factor at which the cash flows' present value equals `funded`.

    Present value decreases as growth increases. The root lies between zero and the log growth
    implied by receiving all cash flows in the first month.
    """

    def compute_present_value(discount: Column) -> Column:
        return F.aggregate(
            reversed_cash_flows,
            F.lit(0.0),
            lambda acc, amount: (acc + amount) * discount,
        )

    def bisect_bracket(bounds: Column, _: Column) -> Column:
        mid = (bounds[0] + bounds[1]) / 2
        # Wrap the discount factor in an array so it is evaluated once rather than per cash flow.
        is_below_root = F.exists(
            F.array(F.exp(-mid)),
            lambda discount: compute_present_value(discount) > funded,
        )
        return F.when(is_below_root, F.array(mid, bounds[1])).otherwise(
            F.array(bounds[0], mid)
        )

    steps = F.sequence(F.lit(1), F.lit(_BISECTION_STEPS))
    initial_bracket = F.sort_array(F.array(F.lit(0.0), F.log(received / funded)))
    return F.aggregate(
        steps,
        initial_bracket,
        bisect_bracket,
        lambda bounds: (bounds[0] + bounds[1]) / 2,
    )
