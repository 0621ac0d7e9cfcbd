"""Lineage: JSON records of an ingestion's inputs, at the run level and per export."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstrata.concurrency import run_concurrently
from loanstrata.functions.numbers import sum_or_zero
from loanstrata.plans.lake import Lake
from loanstrata.schema import BRONZE_COLUMNS
from loanstrata.sources import storage
from loanstrata.sources.exports import bronze_column_array

log = logging.getLogger(__name__)

_MAX_LOGGED_RECORDS = 20
_RUN_SCHEMA = (
    "ingested_at timestamp, source_file string, rows bigint, columns array<string>, "
    "sample_size bigint, bronze_parquet string"
)
ENTRY_SCHEMA = f"{_RUN_SCHEMA}, file_name string, missing_columns array<string>, ignored_columns int"


def build_lineage_entries(
    layouts: DataFrame, target_path: str, sample_size: int | None = None
) -> DataFrame:
    """Build lineage entries from `exports.describe_layouts` output for the current ingestion into `target_path`."""
    return layouts.withColumns(
        {
            "ingested_at": F.lit(datetime.now(UTC)),
            "sample_size": F.lit(sample_size).cast("bigint"),
            "bronze_parquet": F.lit(target_path),
        }
    )


def warn_of_missing_columns(entries: DataFrame) -> None:
    """Log one warning for each bronze column that is missing from any export."""
    missing_columns_df = (
        entries.select("file_name", F.explode("missing_columns").alias("column"))
        .groupBy("column")
        .agg(F.count("*"), F.min("file_name"))
    )
    for column, file_count, example_file in sorted(missing_columns_df.collect()):
        log.warning(
            "Column %s is missing from %d export(s), such as %s",
            column,
            file_count,
            example_file,
        )


def warn_of_malformed_records(malformed_df: DataFrame) -> None:
    """Log the file name and line number of the first entries in a stored list of records with malformed quoting."""
    for file_name, line_no in (
        malformed_df.select("file_name", "line_no")
        .orderBy("file_name", "line_no")
        .take(_MAX_LOGGED_RECORDS)
    ):
        log.warning(
            "Broken quoting in %s, line %d; the dataset broken_records lists every such line",
            file_name,
            line_no,
        )


def write_lineage(
    entries: DataFrame, source: str, run_path: str, entries_path: str
) -> None:
    """Overwrite the per-export lineage entries and the run-level summary record."""
    spark = entries.sparkSession
    storage.write_records(entries, entries_path)
    entries = storage.read_records(spark, entries_path, ENTRY_SCHEMA, "lineage record")
    summary = entries.agg(
        F.max("ingested_at").alias("ingested_at"),
        F.lit(source).alias("source_file"),
        sum_or_zero("rows").alias("rows"),
        F.array_intersect(
            bronze_column_array(), F.flatten(F.collect_set("columns"))
        ).alias("columns"),
        F.max("sample_size").alias("sample_size"),
        F.max("bronze_parquet").alias("bronze_parquet"),
    )
    steps = [
        lambda: storage.write_records(summary, run_path),
        lambda: warn_of_missing_columns(entries),
    ]
    run_concurrently(spark, lambda step: step(), steps)


def load_lineage(spark: SparkSession, lake: Lake) -> DataFrame:
    """Load the single-row lineage record of the last ingestion."""
    return storage.read_records(spark, lake.lineage, _RUN_SCHEMA, "lineage record")


def load_ingestion_summary(spark: SparkSession, lake: Lake) -> tuple[int, list[str]]:
    """Return the last ingestion's row count and the bronze columns missing from all of its exports."""
    run = load_lineage(spark, lake).first()
    return run.rows, [name for name in BRONZE_COLUMNS if name not in run["columns"]]


def load_file_lineage(spark: SparkSession, lake: Lake) -> DataFrame:
    """Load each export's row count and columns from the last ingestion, to help detect schema drift."""
    return storage.read_records(
        spark, lake.file_lineage, ENTRY_SCHEMA, "lineage record"
    )
