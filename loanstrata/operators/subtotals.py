"""Subtotals over totals that were already aggregated at the finest grain."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cube_grouping_sets(dimensions: Sequence[str]) -> list[Sequence[str]]:
    """Return the grouping sets of a cube over `dimensions`."""
    return [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]


def aggregate_grouping_sets(
    totals: DataFrame,
    dimensions: Sequence[str],
    grouping_sets: Sequence[Sequence[str]],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Aggregate by each grouping set. `rolled_up` is a bitmask of the omitted dimensions.

    Spark returns no grand total for empty input, so an all-null placeholder row is added to force one.
    `agg_exprs` must therefore ignore nulls.
    """
    placeholder_df = totals.sparkSession.range(1, numPartitions=1).select(
        F.lit(False).alias("_real")
    )
    rolled_up = F.grouping_id().cast("int") if dimensions else F.lit(0)
    return (
        totals.withColumn("_real", F.lit(True))
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupingSets([list(names) for names in grouping_sets], *dimensions)
        .agg(
            rolled_up.alias("rolled_up"), F.bool_or("_real").alias("_real"), *agg_exprs
        )
        .filter(F.col("_real") | (F.col("rolled_up") == 2 ** len(dimensions) - 1))
        .drop("_real")
    )
