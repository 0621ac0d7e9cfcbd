"""Data quality checks for cleaned loans before imputation: consistency rules and imputation impact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstrata.functions.loans import is_active, is_defaulted, is_paid
from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.numbers import percent
from loanstrata.operators.columns import select_existing, stack
from loanstrata.operators.imputation import (
    FillPolicy,
    get_fill_values,
    profile_missing_values,
)
from loanstrata.operators.profiling import (
    null_counts,
    null_profile_from_counts,
    build_value_dictionary,
)
from loanstrata.plans.cleaning import reads_columns
from loanstrata.schema import CATEGORY_COLUMNS
from loanstrata.sources.storage import materialize
from loanstrata.sources.tables import create_small_table


def _violation_conditions() -> dict[str, Column]:
    """Return each rule's predicate: true for a violation, and null if one of its columns is null."""
    return {
        "funded_not_positive": F.col("funded_amnt") <= 0,
        "funded_above_amount": F.col("funded_amnt") > F.col("loan_amnt"),
        "grade_mismatch": F.substring("sub_grade", 1, 1) != F.col("grade"),
        "fico_reversed": F.col("fico_range_low") > F.col("fico_range_high"),
        "fico_out_of_range": ~F.col("fico_mid").between(300, 850),
        "dti_out_of_range": ~F.col("dti").between(0, 100),
        "accounts_reversed": F.col("open_acc") > F.col("total_acc"),
        "credit_after_issue": F.col("earliest_cr_line") > F.col("issue_d"),
        "paid_before_issue": F.col("last_pymnt_d") < F.col("issue_d"),
        "unknown_state": F.when(
            all_not_null("addr_state"), F.col("region_name").isNull()
        ),
    }


@reads_columns(
    "loan_amnt",
    "funded_amnt",
    "grade",
    "sub_grade",
    "fico_range_low",
    "fico_range_high",
    "fico_mid",
    "dti",
    "open_acc",
    "total_acc",
    "earliest_cr_line",
    "issue_d",
    "last_pymnt_d",
    "addr_state",
)
def rule_violations(typed: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Count the rows checked and the violations found for each consistency rule."""
    conditions = _violation_conditions()
    counts = (
        typed.join(state_regions, "addr_state", "left")
        .select([condition.alias(rule) for rule, condition in conditions.items()])
        .agg(
            *[
                F.array(F.count(rule), F.count_if(rule)).alias(rule)
                for rule in conditions
            ]
        )
    )
    rule_exprs = {
        rule: {"rows_checked": F.col(rule)[0], "violations": F.col(rule)[1]}
        for rule in conditions
    }
    return stack(counts, [], "rule", rule_exprs)


@reads_columns(optional=CATEGORY_COLUMNS)
def category_dictionary(typed: DataFrame) -> DataFrame:
    """Assign a zero-based code to each value of the categorical columns, in code point order."""
    return build_value_dictionary(select_existing(typed, CATEGORY_COLUMNS))


def null_profile_after_imputation(
    typed: DataFrame, policy: FillPolicy = FillPolicy()
) -> DataFrame:
    """Return silver's null profile after imputation. Imputed columns have no nulls, so no medians are needed."""
    is_imputed = F.col("column").isin(policy.candidates(typed)) & policy.admits(
        F.col("nulls"), F.col("values")
    )
    return null_profile_from_counts(
        materialize(null_counts(typed), "null-counts").filter(~is_imputed)
    )


def imputation_report(typed: DataFrame, policy: FillPolicy = FillPolicy()) -> DataFrame:
    """Report each numeric column's null count, whether it is imputed, and its fill value."""
    missing_stats = profile_missing_values(typed, policy)
    fill_values = get_fill_values(missing_stats, typed.schema)
    rows = [
        (name, stats.nulls, name in fill_values, fill_values.get(name))
        for name, stats in missing_stats.items()
    ]
    return create_small_table(
        typed.sparkSession,
        rows,
        "column string, null_count bigint, imputed boolean, fill_value double",
    )


@reads_columns("issue_year", "is_default")
def outcome_imputation_impact(
    typed: DataFrame, policy: FillPolicy = FillPolicy()
) -> DataFrame:
    """Measure how imputing `is_default` would change the default rate if each issue year were cleaned separately.

    Old vintages have few active loans, so imputation would silently count those as settled.
    """
    active = F.count_if(is_active())
    defaulted = F.count_if(is_defaulted())
    paid = F.count_if(is_paid())
    fill_value = F.when(policy.admits(active, defaulted + paid), defaulted > paid).cast(
        "tinyint"
    )
    baseline_pct = percent(defaulted, defaulted + paid)
    return typed.groupBy("issue_year").agg(
        F.count("*").alias("row_count"),
        active.alias("active_rows"),
        fill_value.alias("filled_with"),
        baseline_pct.alias("default_pct_excluded"),
        F.coalesce(
            percent(defaulted + fill_value * active, F.count("*")), baseline_pct
        ).alias("default_pct_filled"),
    )
