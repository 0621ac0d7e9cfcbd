"""Row-level business rules for loans."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanstrata.functions.dates import month_index, quarter_label
from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.text import map_values, strip_to_null
from loanstrata.schema import EMPLOYMENT_YEARS, RISK_BANDS, STATUS_OUTCOMES

_DAYS_PER_HISTORY_MONTH = 30


def loan_key() -> Column:
    """Return the loan join key: the stripped id, or null if the id is null or blank."""
    return strip_to_null("id")


def outcome_flag(status: Column | str) -> Column:
    """Map a stripped status to 1 (defaulted), 0 (repaid) or null (any other status)."""
    return map_values(status, STATUS_OUTCOMES).cast("tinyint")


def is_in_arrears(status: Column) -> Column:
    """Check whether a stripped status indicates a delinquent loan that has not defaulted."""
    return (status == "In Grace Period") | status.startswith("Late")


def employment_years(label: str) -> Column:
    """Map a label like `3 years` to an integer from 0 to 10; null for an unknown label."""
    return map_values(label, EMPLOYMENT_YEARS).cast("tinyint")


def credit_history_months(first_credit: str, issued: str) -> Column:
    """Return the borrower's credit history length at issue, in 30-day months; it may be negative."""
    return F.rint(F.datediff(issued, first_credit) / _DAYS_PER_HISTORY_MONTH).try_cast(
        "smallint"
    )


def score_midpoint(low: str, high: str) -> Column:
    """Return the midpoint of a credit score range."""
    return F.nanvl((F.col(low).cast("double") + F.col(high)) * 0.5, F.lit(None)).cast(
        "float"
    )


def risk_band(score: Column) -> Column:
    """Bucket a credit score into a risk band; upper bounds are inclusive."""
    band = F.when(score <= 0, None)
    for label, upper_bound in RISK_BANDS.items():
        band = band.when(score <= upper_bound, label)
    return band


def risk_band_position(band: Column) -> Column:
    """Map a risk band label to its ordinal, from worst (0) to best; null for an unknown label."""
    return map_values(
        band, {label: position for position, label in enumerate(RISK_BANDS)}
    )


def is_settled() -> Column:
    """Check whether a silver loan is closed, by default or repayment."""
    return all_not_null("is_default")


def is_active() -> Column:
    """Check whether a silver loan is still open."""
    return F.col("is_default").isNull()


def is_defaulted() -> Column:
    """Check whether a silver loan defaulted."""
    return F.col("is_default") == 1


def is_paid() -> Column:
    """Check whether a silver loan was repaid."""
    return F.col("is_default") == 0


def vintage_quarter() -> Column:
    """Return the quarter in which a silver loan was issued, like `2015-Q1`."""
    return quarter_label(F.col("issue_year"), F.col("issue_quarter")).alias(
        "vintage_quarter"
    )


def months_paid() -> Column:
    """Return the calendar months from a silver loan's issue to its last payment; 0 if unknown or negative."""
    return F.greatest(
        month_index(F.col("last_pymnt_d")) - month_index(F.col("issue_d")), F.lit(0)
    )


def net_loss() -> Column:
    """Return a silver loan's funded amount minus total payments received; negative for a gain."""
    return F.col("funded_amnt").cast("double") - F.col("total_pymnt")
