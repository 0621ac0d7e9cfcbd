"""Global medians for multiple columns, computed in shared scans.

Spark's built-in `median` collects all distinct values of a column in one task. Here, each pass builds
a histogram of bounded size, and the next pass refines the bucket containing the median. The search ends
at a single-value bucket, so low-precision columns need one pass and floats need at most two.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstrata.functions.numbers import round_to_significant_bits
from loanstrata.functions.sql import literals
from loanstrata.functions.text import map_values
from loanstrata.operators.columns import unpivot_numbers
from loanstrata.session import WIDE_ROW_SETTINGS, with_defaults

# Significant bits resolved by each successive pass. A float has 24 and a double has 53.
_HISTOGRAM_BITS_PER_PASS = (12, 24, 36, 48, 53)


@dataclass(frozen=True)
class ColumnSummary:
    """A column's null count, non-null count and, if requested, median."""

    nulls: int
    values: int
    median: float | None


MedianPredicate = Callable[[int, int], bool]
# Returns each `value` of the given columns with its count in `rows`; `slot` is the column's index in the list.
ValueSource = Callable[[Sequence[str]], DataFrame]


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    needs_median: MedianPredicate,
    rank_error: float = 0,
) -> dict[str, ColumnSummary]:
    """Count each column's nulls and compute its median if `needs_median(null_count, non_null_count)` is true.

    The median of an even number of values is the mean of the middle two. A nonzero `rank_error` lets the
    search stop at a bucket containing at most that fraction of the values, which nearly always avoids the
    second scan.
    """

    def get_values(names: Sequence[str]) -> DataFrame:
        return unpivot_numbers(df, [], names).withColumn("rows", F.lit(1))

    return _search_medians(get_values, columns, needs_median, rank_error)


def summarize_value_counts(
    counts_df: DataFrame,
    columns: Sequence[str],
    needs_median: MedianPredicate,
    rank_error: float = 0,
) -> dict[str, ColumnSummary]:
    """Like `summarize_columns`, but for pre-aggregated counts (`rows`) per `column` and `value`."""

    def get_values(names: Sequence[str]) -> DataFrame:
        slot = map_values("column", {name: index for index, name in enumerate(names)})
        return counts_df.filter(F.col("column").isin(*names)).select(
            slot.alias("slot"), "value", "rows"
        )

    return _search_medians(get_values, columns, needs_median, rank_error)


def _search_medians(
    get_values: ValueSource,
    columns: Sequence[str],
    needs_median: MedianPredicate,
    rank_error: float,
) -> dict[str, ColumnSummary]:
    summaries = dict.fromkeys(columns, ColumnSummary(0, 0, None))
    pending_cols, ranges = list(columns), []
    for bits in _HISTOGRAM_BITS_PER_PASS:
        if not pending_cols:
            break
        values_df = get_values(pending_cols)
        unresolved_ranges = {}
        with with_defaults(values_df.sparkSession, WIDE_ROW_SETTINGS):
            median_buckets = _find_median_buckets(
                values_df, _histogram_bucket(bits, ranges)
            ).collect()
        for (
            slot,
            null_count,
            non_null_count,
            num_buckets,
            bucket_rows,
            low,
            high,
        ) in median_buckets:
            if not (non_null_count and needs_median(null_count, non_null_count)):
                summaries[pending_cols[slot]] = ColumnSummary(
                    null_count, non_null_count, None
                )
            elif (
                low == high
                or num_buckets == 2
                or bucket_rows <= rank_error * non_null_count
            ):
                summaries[pending_cols[slot]] = ColumnSummary(
                    null_count, non_null_count, (low + high) / 2
                )
            else:
                unresolved_ranges[pending_cols[slot]] = (low, high)
        pending_cols = list(unresolved_ranges)
        ranges = list(unresolved_ranges.values())
    return summaries


def _histogram_bucket(bits: int, ranges: Sequence[tuple[float, float]]) -> Column:
    """Bucket values at `bits` precision, with underflow and overflow buckets outside the slot's range, if set."""
    value = F.col("value")
    bucket = (
        value
        if bits == _HISTOGRAM_BITS_PER_PASS[-1]
        else round_to_significant_bits(value, bits)
    )
    if not ranges:
        return bucket
    low, high = (
        F.expr(f"array({literals(bounds)})[slot]")
        for bounds in zip(*ranges, strict=True)
    )
    return (
        F.when(value < low, float("-inf"))
        .when(value > high, float("inf"))
        .otherwise(bucket)
    )


def _find_median_buckets(values_df: DataFrame, bucket: Column) -> DataFrame:
    """Return each slot's `nulls` and `present` counts, and `low` and `high` bounds on its middle two values.

    `cells` is the number of buckets containing those values, and `inside` is the row count of those buckets.
    If there are two buckets, the values are the maximum of one and the minimum of the next, so the bounds
    are exact.
    """
    histogram_df = values_df.groupBy("slot", bucket.alias("cell")).agg(
        *map(
            F.expr,
            ["sum(rows) AS rows", "min(value) AS least", "max(value) AS greatest"],
        )
    )
    bounds_sql = "min(greatest) FILTER (WHERE middle), max(least) FILTER (WHERE middle)"
    agg_exprs = [
        "sum(rows - present) AS nulls",
        "sum(present) AS present",
        "count_if(middle) AS cells",
        "sum(rows) FILTER (WHERE middle) AS inside",
        f"least({bounds_sql}) AS low",
        f"greatest({bounds_sql}) AS high",
    ]
    return (
        histogram_df.selectExpr("*", "if(cell IS NULL, 0, rows) AS present")
        .selectExpr(
            "*",
            "sum(present) OVER (PARTITION BY slot ORDER BY cell ROWS UNBOUNDED PRECEDING) AS through",
            "sum(present) OVER (PARTITION BY slot) AS total",
        )
        .selectExpr(
            "*",
            "present > 0 AND 2 * (through - present) <= total AND total <= 2 * through AS middle",
        )
        .groupBy("slot")
        .agg(*map(F.expr, agg_exprs))
    )
