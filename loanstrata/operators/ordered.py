"""Running totals, ranks and quantiles that avoid processing an entire group in one task.

A standard window sorts each window partition in a single task. These operators split each group into
ordered *buckets*, apply the window within each bucket, and add the totals of the preceding buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.numbers import round_to_significant_bits, or_zero
from loanstrata.operators.columns import unpivot_as
from loanstrata.operators.joins import join_null_safe, lookup_join
from loanstrata.sources.storage import materialize, materialize_partitions

# Keeping 12 of a float's 24 significant bits gives at most 4,097 values per bucket and 2,048 buckets per power of two.
_BUCKET_BITS = 12


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    sum_cols: Sequence[str],
    bucket: Column | None = None,
) -> DataFrame:
    """Add the sum of each of `sum_cols` over the group's preceding rows (`_before`) and all its rows (`_total`).

    `sort_key` must be unique within a group, so aggregate duplicates first; this also reduces a hot value
    to one row. `bucket` must be non-decreasing in `sort_key`. The default works for any numeric sort key.
    """
    bucketed_df = df.withColumn(
        "_cell",
        round_to_significant_bits(sort_key, _BUCKET_BITS) if bucket is None else bucket,
    )
    group_window = Window.partitionBy(*keys)
    preceding_buckets = group_window.orderBy("_cell").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        bucketed_df.groupBy(*keys, "_cell")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            *keys,
            "_cell",
            *[
                or_zero(F.sum(name).over(preceding_buckets)).alias(f"{name}_before")
                for name in sum_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_cols
            ],
        )
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_cell")
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_sums = {
        f"_within_{name}": or_zero(F.sum(name).over(preceding_rows))
        for name in sum_cols
    }
    return (
        join_null_safe(
            bucketed_df.withColumns(partial_sums), offsets_df, [*keys, "_cell"]
        )
        .withColumns(
            {
                f"{name}_before": F.col(f"{name}_before") + F.col(f"_within_{name}")
                for name in sum_cols
            }
        )
        .drop("_cell", *partial_sums)
    )


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and non-null numeric value, with `rows`, `rows_before` and `rows_total`."""
    counts_df = (
        df.filter(all_not_null(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("rows"))
    )
    return with_running_totals(counts_df, keys, F.col(value_col), ["rows"])


def quantile(value_col: str, fraction: float) -> Column:
    """Return an aggregate over `rank_values` output that computes the exact, linearly interpolated quantile."""
    position = (F.col("rows_total") - 1) * fraction

    def get_value_at(index: Column) -> Column:
        contains_index = (F.col("rows_before") <= index) & (
            index < F.col("rows_before") + F.col("rows")
        )
        return F.max(F.when(contains_index, F.col(value_col).cast("double")))

    lower = get_value_at(F.floor(position))
    upper = get_value_at(F.ceil(position))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )


def with_centred_ranks(df: DataFrame) -> DataFrame:
    """Replace each value with its rank minus the mean rank. All columns must be numeric and non-null.

    Ties get their average rank. The distinct values of all columns are ranked in one scan. Each column's
    ranks are materialized separately, so Spark broadcasts the small lookups and shuffles for the rest.
    """
    columns = df.columns
    centred_rank = F.col("rows_before") + (F.col("rows") - F.col("rows_total")) / 2
    ranks_df = rank_values(
        unpivot_as(df, [], columns, "column", "double"), ["column"], "value"
    )
    lookups = materialize_partitions(
        ranks_df.select("column", "value", "rows", centred_rank.alias("rank")),
        "column",
        columns,
    )
    result_df = df.select([F.col(name).cast("double") for name in columns])
    for name, lookup_df in lookups.items():
        joined_df = lookup_join(
            result_df,
            lookup_df.toDF(name, "_rows", "_rank"),
            [name],
            "left",
            counted="_rows",
        )
        result_df = joined_df.withColumn(name, F.col("_rank")).select(columns)
    return result_df


def index_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, index_col: str
) -> DataFrame:
    """Assign a 0-based index to each group's distinct values in sort order. Supports any sortable type.

    Spark's range partitions serve as buckets. Their boundaries are sampled, so the partitioned data is
    materialized before two branches of the plan depend on it.
    """
    partitioned_df = (
        df.select(*keys, value_col).distinct().repartitionByRange(*keys, value_col)
    )
    bucketed_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id()), "distinct-values"
    )
    ranked_df = with_running_totals(
        bucketed_df.withColumn("rows", F.lit(1)),
        keys,
        F.col(value_col),
        ["rows"],
        F.col("_range"),
    )
    return ranked_df.select(*keys, value_col, F.col("rows_before").alias(index_col))
