"""Refresh the pipeline from the CSV exports to the published marts, end to end or one layer at a time."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstrata.functions.numbers import sum_or_zero
from loanstrata.operators.imputation import FillPolicy
from loanstrata.plans import lineage
from loanstrata.plans.bronze import BronzeReport, run_bronze, load_bronze
from loanstrata.plans.gold import run_gold, load_marts
from loanstrata.plans.lake import Lake
from loanstrata.plans.marts import MARTS
from loanstrata.plans.silver import SilverReport, run_silver, load_silver
from loanstrata.schema import MANDATORY_COLUMNS, MissingColumnsError
from loanstrata.sources import storage
from loanstrata.sources.tables import create_small_table

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")

# Maps each optional bronze column to the mart and measure that depend on it.
_OPTIONAL_MEASURES = {
    "recoveries": ("credit_summary", "avg_recovery_rate"),
    "purpose": ("geo_distribution", "dominant_purpose"),
    "fico_range_low": ("grade_performance", "risk_band_dominant"),
    "fico_range_high": ("grade_performance", "risk_band_dominant"),
}
_FUNDED_AMOUNT_COLUMNS = ("funded_amnt", "total_funded", "total_exposure")
_DEFAULT_COUNT_COLUMNS = ("is_default", "total_defaults")
_TOTALS_SCHEMA = "dataset string, row_count bigint, funded double, defaults bigint"


@dataclass(frozen=True)
class RefreshReport:
    """Per-layer results of a refresh; None for a layer that was not run."""

    bronze: BronzeReport | None
    silver: SilverReport | None
    marts: dict[str, DataFrame] | None


def refresh(
    spark: SparkSession,
    lake: Lake,
    source: str | None = None,
    layers: Collection[str] = LAYERS,
    sample_size: int | None = None,
    policy: FillPolicy = FillPolicy(),
) -> RefreshReport:
    """Run the selected layers in order, stopping at the first error.

    Each layer reads only the persisted upstream layer and writes only its own datasets, so an interrupted
    refresh can be resumed at any layer and only bronze needs `source`. If bronze has rows but its source
    was missing a mandatory column, an error naming that column is raised before silver is modified.
    """
    if unknown_layers := set(layers) - set(LAYERS):
        raise ValueError(
            f"Unknown layer(s) {sorted(unknown_layers)}; choose from {LAYERS}"
        )
    if "bronze" in layers and source is None:
        raise ValueError("The bronze layer needs a source")
    bronze_report = (
        run_bronze(spark, source, lake, sample_size) if "bronze" in layers else None
    )
    if "silver" in layers:
        _check_source_columns(spark, lake)
    silver_report = run_silver(spark, lake, policy) if "silver" in layers else None
    return RefreshReport(
        bronze_report,
        silver_report,
        run_gold(spark, lake) if "gold" in layers else None,
    )


def unsupported_measures(missing_columns: Collection[str]) -> dict[str, str]:
    """Return the optional measures that depend on a missing bronze column, keyed by mart."""
    return {
        mart: measure
        for column, (mart, measure) in _OPTIONAL_MEASURES.items()
        if column in missing_columns
    }


def _check_source_columns(spark: SparkSession, lake: Lake) -> None:
    """Raise if a non-empty source is missing mandatory columns, and warn about unsupported measures.

    Bronze null-fills columns that are absent from every export, so header changes only show in the lineage.
    """
    if not storage.is_complete(spark, lake.lineage):
        return
    row_count, missing_columns = lineage.load_ingestion_summary(spark, lake)
    if row_count and (
        missing_mandatory := [
            name for name in MANDATORY_COLUMNS if name in missing_columns
        ]
    ):
        raise MissingColumnsError(
            f"The source lacks the mandatory column(s): {', '.join(missing_mandatory)}"
        )
    for mart, measure in unsupported_measures(missing_columns).items():
        log.warning("The source has no input for %s of %s", measure, mart)


def dataset_totals(
    spark: SparkSession, lake: Lake, with_bronze: bool = True
) -> DataFrame:
    """Return the row count, funded amount and default count of each stored dataset, for comparing refreshes.

    Each dataset requires a scan, so exclude bronze when comparing only silver and the marts.
    """
    paths = {"silver": lake.silver, **{name: lake.gold(name) for name in MARTS}}
    datasets = {"bronze": load_bronze(spark, lake)} if with_bronze else {}
    datasets |= {
        name: spark.read.parquet(path)
        for name, path in paths.items()
        if storage.is_complete(spark, path)
    }

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        funded, defaults = (
            next(
                (sum_or_zero(column) for column in candidates if column in df.columns),
                F.lit(None),
            )
            for candidates in (_FUNDED_AMOUNT_COLUMNS, _DEFAULT_COUNT_COLUMNS)
        )
        return df.agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            funded.cast("double").alias("funded"),
            defaults.cast("bigint").alias("defaults"),
        )

    if not datasets:
        return create_small_table(spark, [], _TOTALS_SCHEMA)
    return reduce(
        DataFrame.unionByName,
        [compute_totals(name, df) for name, df in datasets.items()],
    )


def column_inventory(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count non-null values in every stored silver and mart column, to show how complete an extract was."""
    datasets = {"silver": load_silver(spark, lake), **load_marts(spark, lake)}

    def count_non_nulls(name: str, df: DataFrame) -> DataFrame:
        counts = [F.count(column).alias(column) for column in df.columns]
        return (
            df.agg(F.count("*").alias("row_count"), *counts)
            .unpivot("row_count", None, "column", "non_null_count")
            .select(
                F.lit(name).alias("dataset"), "column", "row_count", "non_null_count"
            )
        )

    return reduce(
        DataFrame.unionByName,
        [count_non_nulls(name, df) for name, df in datasets.items()],
    )
