"""Readers for the input tables. Each is a file or a folder of files at `<data_dir>/<name>.parquet`."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanstrata.schema import FEED_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ingested loans. Any column may be null or dirty, and rows may be duplicated."""
    return spark.read.parquet(table_path(data_dir, "loans_raw"))


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of CSV exports, with one row per record: `file_id`, `line_no`, `line_text`."""
    return spark.read.parquet(table_path(data_dir, "loan_csv_lines"))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the servicing messages received so far."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "loan_updates"))


def read_state_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps states to sales regions: `addr_state`, `region_name`."""
    return spark.read.parquet(table_path(data_dir, "state_regions"))


def read_report_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dashboard's saved slicer settings."""
    return spark.read.parquet(table_path(data_dir, "report_filters"))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few Python rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)
