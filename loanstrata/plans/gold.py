"""The gold job: build the marts from the stored silver layer and publish them."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstrata.concurrency import run_concurrently
from loanstrata.operators.profiling import NullCountObserver
from loanstrata.plans.lake import Lake
from loanstrata.plans.marts import MARTS, shared_totals
from loanstrata.plans.silver import load_silver
from loanstrata.sources import storage

log = logging.getLogger(__name__)

_COMBINED_TYPES = {
    "key_1": "string",
    "key_2": "string",
    "loans": "bigint",
    "total_defaults": "bigint",
    "funded": "double",
    "default_rate": "double",
    "avg_int_rate": "double",
    "avg_loan_amnt": "double",
    "avg_dti": "double",
    "avg_fico_mid": "double",
    "avg_recovery_rate": "double",
    "dominant": "string",
}

# Maps combined schema columns to each mart's column names, where they differ.
_MART_COLUMN_MAPPINGS = {
    "credit_summary": {
        "key_1": "issue_year",
        "key_2": "issue_month",
        "loans": "total_loans",
        "funded": "total_funded",
    },
    "vintage_analysis": {
        "key_1": "vintage_quarter",
        "key_2": "grade",
        "loans": "cohort_size",
        "funded": "total_exposure",
    },
    "grade_performance": {
        "key_1": "grade",
        "key_2": "sub_grade",
        "loans": "loan_count",
        "funded": "total_exposure",
        "dominant": "risk_band_dominant",
    },
    "geo_distribution": {
        "key_1": "addr_state",
        "loans": "loan_count",
        "funded": "total_funded",
        "dominant": "dominant_purpose",
    },
}


def run_gold(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Overwrite every mart from the stored silver layer, and return the stored marts by name.

    The marts share one scan of silver. The old marts stay in place until all the new ones are written.
    """
    silver = load_silver(spark, lake)
    partial_totals = storage.materialize(shared_totals(silver), "mart-totals")
    marts = {name: build(silver, partial_totals) for name, build in MARTS.items()}

    with storage.replacing(spark, map(lake.gold, marts)) as staging_paths:

        def write_mart(name: str) -> None:
            observer = NullCountObserver()
            storage.write_dataset(
                observer.attach(marts[name]), staging_paths[lake.gold(name)]
            )
            log.info(
                "Gold: %s has %d rows; nulls %s", name, observer.rows, observer.nulls
            )

        run_concurrently(spark, write_mart, marts)
    return {
        name: storage.read_with_schema_of(mart, lake.gold(name))
        for name, mart in marts.items()
    }


def load_marts(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Load the most recently published marts, keyed by name."""
    return {
        name: storage.read_dataset(spark, lake.gold(name), f"mart {name}")
        for name in MARTS
    }


def combine_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union all marts into a common schema, with nulls for the metrics that a mart lacks."""

    def align_schema(name: str, mart: DataFrame) -> DataFrame:
        renamed_df = mart.withColumnsRenamed(
            {source: target for target, source in _MART_COLUMN_MAPPINGS[name].items()}
        )
        missing_columns = [
            column for column in _COMBINED_TYPES if column not in renamed_df.columns
        ]
        return renamed_df.withColumns(
            {
                column: F.lit("" if column == "key_2" else None)
                for column in missing_columns
            }
        ).select(
            F.lit(name).alias("mart"),
            *[F.col(column).cast(dtype) for column, dtype in _COMBINED_TYPES.items()],
        )

    return reduce(
        DataFrame.unionByName,
        [align_schema(name, mart) for name, mart in marts.items()],
    )
