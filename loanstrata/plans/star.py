"""Star schema built from silver: a fact table with one row per silver row, and four dimension tables.

Surrogate keys are hashes of the dimension attributes, so fact rows get their keys without a join and keys
are stable across runs.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstrata.concurrency import run_concurrently
from loanstrata.operators.joins import lookup_join
from loanstrata.plans.cleaning import derive_columns
from loanstrata.plans.lake import Lake
from loanstrata.plans.silver import load_silver
from loanstrata.reports.geography import with_region
from loanstrata.sources import storage

FACTS = "loan_facts"
MEASURES = ("loan_amnt", "funded_amnt", "int_rate", "recoveries", "is_default")
# The silver columns that make up each dimension.
DIMENSIONS = {
    "month": ("issue_d", "issue_year", "issue_quarter"),
    "rating": ("grade", "sub_grade", "risk_band"),
    "place": ("addr_state", "zip_code"),
    "profile": (
        "purpose",
        "home_ownership",
        "verification_status",
        "application_type",
        "term_months",
    ),
}
_SURROGATE_KEY_EXPRS = {
    name: f"xxhash64(to_json(struct({', '.join(columns)}))) AS {name}_key"
    for name, columns in DIMENSIONS.items()
}


def publish_star(
    spark: SparkSession, lake: Lake, state_regions: DataFrame
) -> dict[str, DataFrame]:
    """Rebuild the fact and dimension tables from the stored silver layer, and return the published tables.

    Null is a valid attribute value. The month dimension covers every month from the first to the last, and the
    place dimension includes the region. A surrogate key collision fails the run and leaves the old tables intact.
    """
    silver = load_silver(spark, lake)
    months = silver.agg(
        F.expr("sequence(min(issue_d), max(issue_d), INTERVAL 1 MONTH) AS months")
    )
    dimensions = {
        name: silver.select(*columns).distinct() for name, columns in DIMENSIONS.items()
    }
    dimensions["month"] = derive_columns(
        months.selectExpr("explode(months) AS issue_d")
    ).select(*DIMENSIONS["month"])
    dimensions["place"] = with_region(dimensions["place"], state_regions)
    tables = {
        name: df.selectExpr(_SURROGATE_KEY_EXPRS[name], "*")
        for name, df in dimensions.items()
    }
    tables[FACTS] = silver.selectExpr("id", *_SURROGATE_KEY_EXPRS.values(), *MEASURES)
    paths = {
        name: lake.gold(name if name == FACTS else f"{name}_dimension")
        for name in tables
    }

    with storage.replacing(spark, paths.values()) as staging_paths:

        def write_table(name: str) -> None:
            staged = storage.write_dataset(tables[name], staging_paths[paths[name]])
            if (
                name != FACTS
                and not staged.groupBy(f"{name}_key")
                .count()
                .filter("count > 1")
                .isEmpty()
            ):
                raise ValueError(f"Two rows of the {name} dimension have the same key")

        run_concurrently(spark, write_table, tables)
    return {
        name: storage.read_with_schema_of(table, paths[name])
        for name, table in tables.items()
    }


def join_star(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize the star schema by joining the fact table to its four dimensions."""
    joined = tables[FACTS]
    for name in DIMENSIONS:
        joined = lookup_join(joined, tables[name], [f"{name}_key"]).select(
            *joined.columns, *tables[name].columns[1:]
        )
    return joined
