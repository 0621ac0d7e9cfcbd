"""Raking weights that match each group's marginal distributions to those of the full table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rake(
    cells_df: DataFrame,
    keys: Sequence[str],
    dimensions: Sequence[str],
    num_iterations: int,
) -> DataFrame:
    """Add each cell's relative per-row `weight` using iterative proportional fitting.

    `cells_df` has one row per group and combination of dimension values, with its count in `rows`. The
    dimensions must have low cardinality: each group's cells are collected into an array so that all
    iterations run in a single expression instead of one job each.
    """

    def build_margin(dimension: str) -> Column:
        """Return the table-wide total for the cell's dimension value and the indices of group cells sharing it."""
        return F.struct(
            F.sum("rows").over(Window.partitionBy(dimension)).alias("target"),
            F.sort_array(
                F.collect_list("place").over(Window.partitionBy(dimension, *keys))
            ).alias("peers"),
        )

    groups_df = (
        cells_df.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*keys).orderBy(*dimensions)) - 1,
        )
        .withColumn("margins", F.array(*map(build_margin, dimensions)))
        .groupBy(*keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", *cells_df.columns, "margins"))
            ).alias("cells")
        )
    )

    def fit_margin(counts: Column, dimension_index: Column) -> Column:
        def scale_count(cell: Column, count: Column) -> Column:
            margin = cell.margins[dimension_index]
            return (
                count
                * margin.target
                / F.aggregate(
                    margin.peers, F.lit(0.0), lambda acc, index: acc + counts[index]
                )
            )

        return F.zip_with("cells", counts, scale_count)

    dimension_indices = F.flatten(
        F.array_repeat(F.lit(list(range(len(dimensions)))), num_iterations)
    )
    fitted_counts = F.aggregate(
        dimension_indices, F.col("cells.rows").cast("array<double>"), fit_margin
    )
    return (
        groups_df.withColumn("mass", fitted_counts)
        .select(F.inline(F.arrays_zip("cells", "mass")))
        .select(
            *[f"cells.{name}" for name in cells_df.columns],
            (F.col("mass") / F.col("cells.rows")).alias("weight"),
        )
    )
