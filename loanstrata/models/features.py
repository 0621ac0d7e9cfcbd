"""The six features shared by the interpretable models. All are known at loan origination."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.numbers import clamp

# Each feature's silver source column and transform. Fixed bounds clip outliers, and fixed scaling keeps
# coefficients comparable across models.
_FEATURE_SPECS = {
    "rate": ("int_rate", lambda value: (clamp(value, 0, 40) - 13) / 5),
    "debt": ("dti", lambda value: (clamp(value, 0, 60) - 18) / 10),
    "score": ("fico_mid", lambda value: (clamp(value, 600, 850) - 700) / 40),
    "income": (
        "annual_inc",
        lambda value: 2 * F.log(clamp(value, 10_000, 500_000) / 65_000),
    ),
    "amount": ("loan_amnt", lambda value: (clamp(value, 0, 40_000) - 15_000) / 10_000),
    "long_term": ("term_months", lambda value: (value > 36).cast("double")),
}
FEATURES = tuple(_FEATURE_SPECS)

# For out-of-sample evaluation, loans issued in these months are excluded from training.
HELD_OUT_MONTHS = (3, 6, 9, 12)


def is_held_out() -> Column:
    """Return whether a silver loan belongs to the holdout set."""
    return F.col("issue_month").isin(*HELD_OUT_MONTHS)


def get_input_columns(features: Sequence[str]) -> tuple[str, ...]:
    """Return the silver columns that the features are derived from."""
    return tuple(_FEATURE_SPECS[name][0] for name in features)


FEATURE_INPUTS = get_input_columns(FEATURES)


def feature(name: str) -> Column:
    """Return the column expression for a feature; it is null if its silver source column is null."""
    source_column, transform = _FEATURE_SPECS[name]
    return transform(F.col(source_column).cast("double"))


def with_features(silver: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add the feature columns to silver rows."""
    return silver.withColumns({name: feature(name) for name in features})


def with_complete_features(
    silver: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Drop rows with any null feature input, then add the feature columns."""
    return with_features(
        silver.filter(all_not_null(*get_input_columns(features))), features
    )
