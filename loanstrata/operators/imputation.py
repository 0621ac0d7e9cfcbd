"""Median imputation for numeric columns with a low null rate."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FloatType, IntegralType, NumericType, StructType

from loanstrata.functions.sql import identifier, literal
from loanstrata.operators import medians
from loanstrata.operators.columns import columns_of_type
from loanstrata.operators.medians import ColumnSummary


@dataclass(frozen=True)
class FillPolicy:
    """Controls which columns are imputed and how accurate their medians must be.

    Attributes:
        max_null_pct: Columns with a higher null percentage are skipped, as imputation would distort them.
        leave_unfilled: Columns excluded from imputation.
        rank_error: Allowed rank error of the median, as a fraction of the rows. Use 0 for exact medians.
    """

    max_null_pct: float = 5
    leave_unfilled: Collection[str] = ()
    rank_error: float = 0

    def admits(
        self, null_count: int | Column, non_null_count: int | Column
    ) -> bool | Column:
        """Return whether a column qualifies for imputation. Counts may be integers or Spark columns."""
        return (null_count > 0) & (
            null_count * 100 <= (null_count + non_null_count) * self.max_null_pct
        )

    def leaving(self, *columns: str) -> "FillPolicy":
        """Return a copy of the policy that also excludes `columns`."""
        return replace(self, leave_unfilled=(*self.leave_unfilled, *columns))

    def candidates(self, df: DataFrame) -> list[str]:
        """Return the numeric columns that are not excluded from imputation."""
        return [
            name
            for name in columns_of_type(df, NumericType)
            if name not in self.leave_unfilled
        ]


def profile_missing_values(
    df: DataFrame, policy: FillPolicy
) -> dict[str, ColumnSummary]:
    """Profile the candidate columns, computing medians only for those that will be imputed."""
    return medians.summarize_columns(
        df, policy.candidates(df), policy.admits, policy.rank_error
    )


def get_fill_values(
    summaries: Mapping[str, ColumnSummary], schema: StructType
) -> dict[str, float]:
    """Return the fill value for each imputed column, rounded to the precision of its data type."""
    return {
        name: _cast_fill_value(stats.median, schema[name].dataType)
        for name, stats in summaries.items()
        if stats.median is not None
    }


def _cast_fill_value(median: float, dtype: DataType) -> float:
    if isinstance(dtype, IntegralType):
        return float(np.rint(median))
    return float(np.float32(median)) if isinstance(dtype, FloatType) else median


def apply_fills(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace nulls with precomputed fill values. This is stateless, so it supports streaming DataFrames."""
    fill_exprs = {
        name: F.expr(
            f"coalesce({identifier(name)}, CAST({literal(fill_values[name])} AS {dtype}))"
        )
        for name, dtype in df.dtypes
        if name in fill_values
    }
    return df.withColumns(fill_exprs)


def fill_with_medians(df: DataFrame, policy: FillPolicy = FillPolicy()) -> DataFrame:
    """Eagerly profile missing values, then impute the columns that qualify under `policy`."""
    return apply_fills(
        df, get_fill_values(profile_missing_values(df, policy), df.schema)
    )
