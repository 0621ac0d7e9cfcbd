"""Tallies: incremental sums and value counts that support inserts and retractions without rounding error.

Both are stored as integers, which makes them suitable as aggregation state for rows that get updated.
Each input row has a weight in its `rows` column: 1 for an insert or -1 for a retraction.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstrata.functions.sql import literals
from loanstrata.operators.columns import unpivot_numbers


def tally_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot `columns` into value count entries: `keys`, `column`, `value`, `rows`."""
    unpivoted_df = unpivot_numbers(df, [*keys, "rows"], columns)
    return unpivoted_df.select(
        *keys, F.expr(f"array({literals(columns)})[slot] AS column"), "value", "rows"
    )


def tally_sums(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Encode float columns as `value` times `units`, so exact sums need only a bounded number of merged entries.

    A float has a 24-bit significand, so all floats within a factor of 256 are integer multiples of one power of two,
    which becomes their `value`. Nulls, zeros and infinities are unchanged, with one unit per row.
    """
    unit = F.expr(
        "if(abs(value) IN (0, double('inf')), value, power(2, floor(log2(abs(value)) / 8) * 8 - 24))"
    )
    units = F.nanvl(
        F.coalesce(F.try_divide("value", unit), F.lit(1.0)), F.lit(1.0)
    ).cast("long") * F.col("rows")
    return tally_values(df, keys, columns).withColumns(
        {"value": unit, "units": units.cast("decimal(38, 0)")}
    )


def add_tallies(*tallies: DataFrame) -> DataFrame:
    """Sum matching tally entries, dropping those that net to zero."""
    entries = reduce(DataFrame.unionByName, tallies)
    sum_columns = [name for name in ("rows", "units") if name in entries.columns]
    totals = entries.groupBy(entries.drop(*sum_columns).columns).agg(
        *[F.sum(name).alias(name) for name in sum_columns]
    )
    return totals.filter(" OR ".join(f"{name} != 0" for name in sum_columns))
