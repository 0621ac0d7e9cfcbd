"""The silver job: clean the bronze layer and store the result."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanstrata.concurrency import repartition_small_scan
from loanstrata.functions.loans import outcome_flag
from loanstrata.functions.numbers import sum_or_zero
from loanstrata.functions.text import strip
from loanstrata.operators.imputation import (
    FillPolicy,
    apply_fills,
    get_fill_values,
    profile_missing_values,
)
from loanstrata.operators.profiling import NullCountObserver
from loanstrata.plans import cleaning
from loanstrata.plans.bronze import load_bronze
from loanstrata.plans.lake import Lake
from loanstrata.sources import storage, tables

log = logging.getLogger(__name__)

_FILL_VALUES_SCHEMA = "column string, filled_rows bigint, fill_value double"


@dataclass(frozen=True)
class SilverReport:
    """Output and metrics of a cleaning run.

    Attributes:
        loans: The stored silver rows.
        outcomes: Bronze row counts by outcome, before filtering and imputation.
        fills: The fill value of each imputed column.
        nulls: The remaining null count of each column.
    """

    loans: DataFrame
    rows_in: int
    rows_out: int
    outcomes: Mapping[str, int]
    fills: Mapping[str, float]
    nulls: Mapping[str, int]

    @property
    def rows_dropped(self) -> int:
        return self.rows_in - self.rows_out


def write_fill_values(
    typed: DataFrame, path: str, policy: FillPolicy = FillPolicy()
) -> dict[str, float]:
    """Compute fill values from typed loans and store them so that later rows are imputed consistently."""
    missing_stats = profile_missing_values(
        typed, policy.leaving(*cleaning.NON_NULL_COLUMNS)
    )
    fill_values = get_fill_values(missing_stats, typed.schema)
    rows = [
        (name, missing_stats[name].nulls, value) for name, value in fill_values.items()
    ]
    storage.write_records(
        tables.create_small_table(typed.sparkSession, rows, _FILL_VALUES_SCHEMA), path
    )
    return fill_values


def load_fill_report(spark: SparkSession, lake: Lake) -> DataFrame:
    """Load one row per column imputed by the last cleaning run: `column`, `filled_rows`, `fill_value`."""
    return storage.read_records(spark, lake.fills, _FILL_VALUES_SCHEMA, "fill values")


def load_fill_values(spark: SparkSession, lake: Lake) -> dict[str, float]:
    """Load the stored fill values, keyed by column name."""
    return {
        row.column: row.fill_value for row in load_fill_report(spark, lake).collect()
    }


def write_silver(
    bronze: DataFrame, lake: Lake, policy: FillPolicy = FillPolicy()
) -> SilverReport:
    """Clean bronze rows, and replace silver and its fill values once both are staged.

    Report metrics are collected during the write.
    """
    bronze = repartition_small_scan(bronze)
    outcome = outcome_flag(strip("loan_status"))
    input_obs = Observation()
    output_obs = NullCountObserver()
    observed_bronze = bronze.observe(
        input_obs,
        F.count("*").alias("rows"),
        F.count(outcome).alias("settled"),
        sum_or_zero(outcome).alias("bad"),
    )
    with storage.replacing(
        bronze.sparkSession, [lake.silver, lake.fills]
    ) as staging_paths:
        fill_values = write_fill_values(
            cleaning.typed_loans(bronze), staging_paths[lake.fills], policy
        )
        loans = output_obs.attach(
            apply_fills(cleaning.typed_loans(observed_bronze), fill_values)
        )
        storage.write_dataset(loans, staging_paths[lake.silver])
    silver = storage.read_with_schema_of(loans, lake.silver)

    input_metrics = input_obs.get
    outcomes = {
        "defaulted": input_metrics["bad"],
        "paid": input_metrics["settled"] - input_metrics["bad"],
        "active": input_metrics["rows"] - input_metrics["settled"],
    }
    report = SilverReport(
        silver,
        input_metrics["rows"],
        output_obs.rows,
        outcomes,
        fill_values,
        output_obs.nulls,
    )
    log.info(
        "Silver: %d rows in, %d out, %d dropped",
        report.rows_in,
        report.rows_out,
        report.rows_dropped,
    )
    log.info(
        "Silver: outcomes %s; filled with %s; nulls left %s",
        outcomes,
        fill_values,
        report.nulls,
    )
    return report


def write_quarantine(bronze: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the quarantine with the rows rejected during cleaning, so that they can be repaired."""
    return storage.publish(cleaning.get_rejected_loans(bronze), lake.quarantine)


def run_silver(
    spark: SparkSession, lake: Lake, policy: FillPolicy = FillPolicy()
) -> SilverReport:
    """Rebuild silver using only the stored bronze layer."""
    return write_silver(load_bronze(spark, lake), lake, policy)


def load_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Load the silver layer written by the last completed cleaning run."""
    return storage.read_dataset(spark, lake.silver, "silver layer")


def apply_to_silver(spark: SparkSession, data_dir: str, transform: Callable, *args):
    """Apply a `reads_columns` transform to the loans in `data_dir`, cleaning only the columns it declares."""
    return transform(
        cleaning.clean_loans(tables.read_bronze(spark, data_dir), transform.columns),
        *args
    )


def apply_to_unimputed_silver(
    spark: SparkSession, data_dir: str, transform: Callable, *args
):
    """Like `apply_to_silver`, but without imputing missing values."""
    return transform(
        cleaning.select_typed_columns(
            tables.read_bronze(spark, data_dir), transform.columns
        ),
        *args
    )
