"""KPIs for the dashboard's slicers and saved filters."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstrata.functions import measures
from loanstrata.functions.loans import is_settled
from loanstrata.functions.sql import literal
from loanstrata.operators.columns import nans_to_nulls
from loanstrata.operators.joins import join_null_safe
from loanstrata.operators.subtotals import cube_grouping_sets, aggregate_grouping_sets
from loanstrata.plans.cleaning import reads_columns

DEFAULT_SLICERS = ("issue_year", "grade", "purpose", "term_months")

# Maps each silver column to the saved filter's array column of allowed values.
_FILTER_LIST_COLUMNS = {
    "grade": "grades",
    "addr_state": "states",
    "purpose": "purposes",
}


@reads_columns(
    "id", "is_default", *measures.KPI_AMOUNT_COLUMNS, optional=DEFAULT_SLICERS
)
def sliced_kpis(
    silver: DataFrame,
    dimensions: Sequence[str] = DEFAULT_SLICERS,
    where: Column | str | None = None,
) -> DataFrame:
    """Compute a KPI cube over `dimensions` for the settled loans matching `where`.

    The `rolled_up` bitmask distinguishes subtotals from null values; its highest bit is the first dimension.
    """
    filtered_df = silver if where is None else silver.filter(where)
    totals_df = (
        filtered_df.filter(is_settled())
        .groupBy(*dimensions)
        .agg(*measures.partial_totals(*measures.KPI_AMOUNT_COLUMNS))
    )
    cube_df = aggregate_grouping_sets(
        totals_df, dimensions, cube_grouping_sets(dimensions), measures.kpi_metrics()
    )
    return cube_df.select("rolled_up", *cube_df.drop("rolled_up").columns)


@reads_columns(
    *_FILTER_LIST_COLUMNS, "issue_d", "id", "is_default", *measures.KPI_AMOUNT_COLUMNS
)
def saved_filter_kpis(silver: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute KPIs for the settled loans matching each saved filter, in a single scan of the loans.

    Loans that all filters treat identically are pre-aggregated. To match groups to filters with an
    equi-join, each join key is exploded into its own value and a null wildcard meaning "any".
    """
    filters = nans_to_nulls(filters)
    totals_df = (
        silver.filter(is_settled())
        .groupBy(
            *_FILTER_LIST_COLUMNS, "issue_d", _amount_band(filters).alias("amount_band")
        )
        .agg(
            F.min("loan_amnt").alias("loan_amnt"),
            *measures.partial_totals(*measures.KPI_AMOUNT_COLUMNS),
        )
    )
    wildcard = F.lit(None).cast("string")
    exploded_filters_df = filters
    for key, list_col in _FILTER_LIST_COLUMNS.items():
        totals_df = totals_df.withColumn(
            key, F.explode(F.array_distinct(F.array(key, wildcard)))
        )
        values = F.when(
            F.size(list_col) > 0, F.array_except(list_col, F.array(wildcard))
        ).otherwise(F.array(wildcard))
        exploded_filters_df = exploded_filters_df.withColumn(key, F.explode(values))

    matched_df = join_null_safe(
        totals_df, exploded_filters_df, list(_FILTER_LIST_COLUMNS)
    ).filter(
        _is_within_bounds("issue_d", "issued_from", "issued_to")
        & _is_within_bounds("loan_amnt", "min_amount", "max_amount")
    )
    return (
        matched_df.unionByName(filters.select("filter_id"), allowMissingColumns=True)
        .groupBy("filter_id")
        .agg(*measures.kpi_metrics())
    )


def _is_within_bounds(column: str, lower: str, upper: str) -> Column:
    return (F.isnull(lower) | (F.col(column) >= F.col(lower))) & (
        F.isnull(upper) | (F.col(column) <= F.col(upper))
    )


def _amount_band(filters: DataFrame) -> Column:
    """Build a binary search expression that buckets `loan_amnt` by the filters' amount bounds."""
    bounds = (
        filters.unpivot([], ["min_amount", "max_amount"], "side", "bound")
        .dropna()
        .distinct()
        .collect()
    )
    edges = sorted(
        {
            bound if side == "min_amount" else math.nextafter(bound, math.inf)
            for side, bound in bounds
        }
    )

    def build_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if(double(loan_amnt) < {literal(edges[mid])}, {build_sql(low, mid)}, {build_sql(mid + 1, high)})"

    return F.expr(f"int({build_sql(0, len(edges))})")
