"""The rules that turn bronze rows into silver rows.

Every step is skipped when its input column is absent. A narrow extract therefore gives a narrow
silver table, and a report can have only its own columns cleaned.
"""

import functools
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstrata.functions import dates, loans, nulls, text
from loanstrata.functions.nulls import all_not_null
from loanstrata.operators.columns import nans_to_nulls, select_existing
from loanstrata.operators.imputation import FillPolicy, fill_with_medians
from loanstrata.schema import (
    BRONZE_COLUMNS,
    MANDATORY_COLUMNS,
    MONTH_COLUMNS,
    PERCENTAGE_COLUMNS,
    require_columns,
)


class Derivation(NamedTuple):
    """A silver column computed from other columns of the same row."""

    inputs: tuple[str, ...]
    rule: Callable[..., Column]


PARSERS = {
    **dict.fromkeys(PERCENTAGE_COLUMNS, text.parse_percentage),
    **dict.fromkeys(MONTH_COLUMNS, dates.parse_month_year),
}
_CLEANERS_BY_TYPE = {
    "string": text.strip,
    "float": nulls.nan_to_null,
    "double": nulls.nan_to_null,
}

_FICO_RANGE_COLUMNS = ("fico_range_low", "fico_range_high")

DERIVATIONS = {
    "issue_year": Derivation(("issue_d",), lambda day: F.year(day).cast("smallint")),
    "issue_quarter": Derivation(
        ("issue_d",), lambda day: F.quarter(day).cast("tinyint")
    ),
    "issue_month": Derivation(("issue_d",), lambda day: F.month(day).cast("tinyint")),
    "credit_history_months": Derivation(
        ("earliest_cr_line", "issue_d"), loans.credit_history_months
    ),
    "emp_length_num": Derivation(("emp_length",), loans.employment_years),
    "term_months": Derivation(("term",), text.first_integer),
    "is_default": Derivation(("loan_status",), loans.outcome_flag),
    "fico_mid": Derivation(_FICO_RANGE_COLUMNS, loans.score_midpoint),
    "risk_band": Derivation(
        _FICO_RANGE_COLUMNS,
        lambda low, high: loans.risk_band(loans.score_midpoint(low, high)),
    ),
}
SILVER_COLUMNS = (*BRONZE_COLUMNS, *DERIVATIONS)

# Every usable row has these, so no scan needs to look for gaps in them.
NON_NULL_COLUMNS = ("loan_amnt", "issue_year", "issue_quarter", "issue_month")


def has_amount() -> Column:
    """Whether a bronze row has a loan amount."""
    return all_not_null("loan_amnt") & ~F.isnan("loan_amnt")


def has_status() -> Column:
    """Whether a bronze row has a status. A blank one counts."""
    return all_not_null("loan_status")


def has_issue_date() -> Column:
    """Whether a bronze row has a readable month of issue."""
    return all_not_null("issue_d") & dates.is_month_year("issue_d")


def is_valid_loan() -> Column:
    """Whether a bronze row is kept in silver; never null."""
    return has_amount() & has_status() & has_issue_date()


def get_rejected_loans(bronze: DataFrame) -> DataFrame:
    """The rows that cleaning drops, as they were stored, with the first `reason` that applies."""
    reason = (
        F.when(~has_amount(), "missing_amount")
        .when(~has_status(), "missing_status")
        .when(F.col("issue_d").isNull(), "missing_issue_date")
        .otherwise("bad_issue_date")
    )
    return nans_to_nulls(bronze.filter(~is_valid_loan()).withColumn("reason", reason))


def parse_values(bronze: DataFrame) -> DataFrame:
    """Strip text, and give percentages and months their types. NaN and what cannot be read become null."""
    rules = {
        name: PARSERS.get(name) or _CLEANERS_BY_TYPE.get(kind)
        for name, kind in bronze.dtypes
    }
    return bronze.withColumns(
        {name: rule(name) for name, rule in rules.items() if rule}
    )


def derive_columns(parsed: DataFrame) -> DataFrame:
    """Append each of the `DERIVATIONS` whose inputs are there."""
    present = set(parsed.columns)
    derived = {
        name: rule(*inputs)
        for name, (inputs, rule) in DERIVATIONS.items()
        if present.issuperset(inputs)
    }
    return parsed.withColumns(derived)


def typed_loans(bronze: DataFrame) -> DataFrame:
    """Silver before its gaps are filled. Each row depends on itself alone, so streams can use this."""
    require_columns(bronze, MANDATORY_COLUMNS, "Cleaning")
    return (
        bronze.filter(is_valid_loan()).transform(parse_values).transform(derive_columns)
    )


def required_bronze_columns(silver_columns: Sequence[str]) -> list[str]:
    """The bronze columns needed to produce the given silver columns."""
    derived = [
        DERIVATIONS[name].inputs for name in silver_columns if name in DERIVATIONS
    ]
    needed = set(MANDATORY_COLUMNS).union(silver_columns, *derived)
    return [name for name in BRONZE_COLUMNS if name in needed]


def select_typed_columns(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The given columns of `typed_loans`."""
    return select_existing(
        typed_loans(select_existing(bronze, required_bronze_columns(columns))), columns
    )


def clean_loans(
    bronze: DataFrame,
    columns: Sequence[str] = SILVER_COLUMNS,
    policy: FillPolicy = FillPolicy(),
) -> DataFrame:
    """Finished silver rows. The medians of the chosen columns are measured during this call.

    Nothing is derived again after filling, so a filled `fico_mid` keeps a null `risk_band`.
    `is_default` is filled like any number: if at most 5% of the loans are active, they take the
    majority outcome. Name it in the policy's `leave_unfilled` to keep such loans active.
    """
    return fill_with_medians(
        select_typed_columns(bronze, columns), policy.leaving(*NON_NULL_COLUMNS)
    )


def reads_columns(
    *mandatory: str, optional: Sequence[str] = ()
) -> Callable[[Callable], Callable]:
    """Declare the silver columns that a function reads from its first argument.

    A missing mandatory column then fails by name. The declaration is kept as `function.columns`, so
    that a caller who starts from bronze can clean just those columns.
    """

    def declare(function: Callable) -> Callable:
        @functools.wraps(function)
        def checked(silver: DataFrame, *args, **kwargs):
            require_columns(silver, mandatory, function.__name__)
            return function(silver, *args, **kwargs)

        checked.columns = tuple(dict.fromkeys((*mandatory, *optional)))
        return checked

    return declare
