"""Null and NaN handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanstrata.functions.sql import identifier


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this predicate is pushed down to a Parquet scan."""
    return F.expr(" AND ".join(f"{identifier(name)} IS NOT NULL" for name in columns))


def nan_to_null(column: str) -> Column:
    """Replace NaN with null so that it does not propagate through sums."""
    return F.expr(f"nanvl({identifier(column)}, NULL)")
