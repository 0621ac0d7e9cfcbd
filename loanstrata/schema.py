"""Loan schemas and the reference values used by the cleaning rules."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

# Columns retained from an export and their data types, in bronze schema order.
BRONZE_TYPES = {
    "id": "string",
    "loan_status": "string",
    "grade": "string",
    "sub_grade": "string",
    "loan_amnt": "float",
    "funded_amnt": "float",
    "funded_amnt_inv": "float",
    "int_rate": "string",
    "installment": "float",
    "total_pymnt": "float",
    "recoveries": "float",
    "annual_inc": "float",
    "emp_length": "string",
    "home_ownership": "string",
    "verification_status": "string",
    "purpose": "string",
    "title": "string",
    "dti": "float",
    "addr_state": "string",
    "zip_code": "string",
    "delinq_2yrs": "float",
    "fico_range_low": "float",
    "fico_range_high": "float",
    "open_acc": "float",
    "pub_rec": "float",
    "revol_bal": "float",
    "revol_util": "string",
    "total_acc": "float",
    "earliest_cr_line": "string",
    "issue_d": "string",
    "last_pymnt_d": "string",
    "last_credit_pull_d": "string",
    "term": "string",
    "application_type": "string",
}
BRONZE_COLUMNS = tuple(BRONZE_TYPES)
BRONZE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in BRONZE_TYPES.items()
)

# A servicing message contains an update ID and two timestamps, followed by the full updated loan record.
FEED_SCHEMA = (
    f"update_id bigint, reported_at timestamp, published_at timestamp, {BRONZE_SCHEMA}"
)

# Default as-of month of the bronze snapshot, which jobs can override. The servicing feed starts after it.
BOOK_MONTH = date(2018, 12, 1)

# A loan missing any of these values cannot be analysed.
MANDATORY_COLUMNS = ("loan_amnt", "loan_status", "issue_d")

# String columns that hold a percentage ("10.5%"), a month ("Jan-2015") or a category.
PERCENTAGE_COLUMNS = ("int_rate", "revol_util")
MONTH_COLUMNS = ("earliest_cr_line", "issue_d", "last_pymnt_d", "last_credit_pull_d")
CATEGORY_COLUMNS = (
    "grade",
    "sub_grade",
    "home_ownership",
    "verification_status",
    "purpose",
    "loan_status",
    "application_type",
)

# Outcome label for each settled status: 1 for defaulted, 0 for repaid. Any other status is active.
STATUS_OUTCOMES = {
    "Charged Off": 1,
    "Default": 1,
    "Does not meet the credit policy. Status:Charged Off": 1,
    "Fully Paid": 0,
    "Does not meet the credit policy. Status:Fully Paid": 0,
}

# Statuses that indicate a first missed payment.
EARLY_WARNING_STATUSES = ("In Grace Period", "Late (16-30 days)")

# Maps employment length labels to whole years.
EMPLOYMENT_YEARS = {
    "< 1 year": 0,
    "1 year": 1,
    "2 years": 2,
    "3 years": 3,
    "4 years": 4,
    "5 years": 5,
    "6 years": 6,
    "7 years": 7,
    "8 years": 8,
    "9 years": 9,
    "10+ years": 10,
}

# Credit score bands from worst to best, with inclusive upper bounds. The first band starts above 0.
RISK_BANDS = {
    "Poor (<630)": 629,
    "Fair (630–689)": 689,
    "Good (690–719)": 719,
    "Excellent (720+)": 850,
}


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing columns that a job requires."""


def require_columns(df: DataFrame, columns: Iterable[str], job_name: str) -> None:
    """Raise `MissingColumnsError` listing any of `columns` that are missing from `df`."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{job_name} needs the missing column(s): {', '.join(missing)}"
        )
