"""Single-pass column profiling for any table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.numbers import rounded_percent
from loanstrata.functions.sql import identifier
from loanstrata.operators.columns import nans_to_nulls, unpivot_as
from loanstrata.operators.ordered import index_distinct_values
from loanstrata.sources.tables import create_small_table

_ROWS = "_rows"


def _non_null_count_exprs(table: DataFrame) -> list[Column]:
    return [
        F.count("*").alias(_ROWS),
        *[
            F.expr(f"count({name}) AS {name}")
            for name in map(identifier, table.columns)
        ],
    ]


def null_counts(table: DataFrame) -> DataFrame:
    """Count the `nulls` (including NaNs) and non-null `values` in each `column`."""
    counts_df = (
        nans_to_nulls(table)
        .agg(*_non_null_count_exprs(table))
        .unpivot(_ROWS, None, "column", "values")
    )
    return counts_df.select(
        "column", (F.col(_ROWS) - F.col("values")).alias("nulls"), "values"
    )


def null_profile_from_counts(counts_df: DataFrame) -> DataFrame:
    """Convert `null_counts` output to the `null_profile` format."""
    null_count = F.col("nulls")
    null_pct = rounded_percent(null_count, null_count + F.col("values"))
    profile_df = counts_df.filter(null_count > 0).select(
        "column", null_count.alias("null_count"), null_pct.alias("null_pct")
    )
    return profile_df.orderBy(F.desc("null_pct"), "column")


def null_profile(table: DataFrame) -> DataFrame:
    """Return `null_count` and `null_pct` for each `column` with nulls or NaNs, by descending `null_pct`."""
    return null_profile_from_counts(null_counts(table))


class NullCountObserver:
    """Counts rows and nulls during a write to avoid a second scan."""

    def __init__(self) -> None:
        self._observation = Observation()

    def attach(self, table: DataFrame) -> DataFrame:
        """Return the table with the observation attached. Counts are available once its write completes."""
        return table.observe(self._observation, *_non_null_count_exprs(table))

    @property
    def rows(self) -> int:
        """The number of rows written."""
        return self._observation.get[_ROWS]

    @property
    def nulls(self) -> Mapping[str, int]:
        """The null count of each column that contains nulls, in descending order."""
        counts = self._observation.get
        row_count = counts[_ROWS]
        return {
            name: row_count - counts[name]
            for name in sorted(counts, key=counts.get)
            if counts[name] < row_count
        }


def distinct_profile(table: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Return each column's exact `non_null_count` and a HyperLogLog++ `distinct_estimate`.

    Values are hashed so that columns of all types share one aggregate. The sketch has a fixed size,
    and its estimate is unaffected by row order or duplicates.
    """
    hashes = [
        F.expr(f"nvl2({name}, xxhash64({name}), NULL) AS {name}")
        for name in map(identifier, table.columns)
    ]
    column_names_df = create_small_table(
        table.sparkSession, [[name] for name in table.columns], "column string"
    )
    return (
        nans_to_nulls(table)
        .unpivot([], hashes, "column", "value")
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column")
        .agg(
            F.count("value").alias("non_null_count"),
            F.approx_count_distinct("value", relative_error).alias("distinct_estimate"),
        )
    )


def build_value_dictionary(table: DataFrame) -> DataFrame:
    """Build a dictionary encoding of string columns: a 0-based `code` for each non-null `value`, in sort order."""
    values_df = unpivot_as(table, [], table.columns, "column", "string").filter(
        all_not_null("value")
    )
    return index_distinct_values(values_df, ["column"], "value", "code").withColumn(
        "code", F.col("code").cast("int")
    )
