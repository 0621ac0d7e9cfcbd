"""The bronze job: ingest the raw loan columns from the CSV exports and record their lineage."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstrata.concurrency import run_concurrently
from loanstrata.functions.numbers import sum_or_zero
from loanstrata.operators.columns import (
    nans_to_nulls,
    cast_doubles_to_float,
    select_existing,
)
from loanstrata.operators.profiling import NullCountObserver
from loanstrata.plans import lineage
from loanstrata.plans.lake import Lake
from loanstrata.quality import export_checks
from loanstrata.schema import BRONZE_COLUMNS
from loanstrata.sources import csv_files, exports, storage
from loanstrata.sources.csv_files import CsvScan
from loanstrata.sources.storage import FileEntry
from loanstrata.sources.tables import create_small_table

log = logging.getLogger(__name__)

# Number of records to ingest in a development run.
DEVELOPMENT_SAMPLE_SIZE = 200_000

# Used to size the initial read for a sample. A poor estimate affects run time, not the result.
_ESTIMATED_RECORD_BYTES = 1024

_MALFORMED_RECORDS_SCHEMA = "file_name string, line_no bigint"


@dataclass(frozen=True)
class BronzeReport:
    """The result of an ingestion run.

    Attributes:
        loans: The stored bronze rows.
        nulls: Null counts for the columns that contain nulls.
        numbered: For a sample, the same rows with their `record_no` in file order.
        quoting: For a full ingestion of exports, builds the `export_checks.broken_quoting` report on them.
    """

    loans: DataFrame
    rows: int
    nulls: Mapping[str, int]
    numbered: DataFrame | None = None
    quoting: Callable[[], DataFrame] | None = None


def run_bronze(
    spark: SparkSession, source: str, lake: Lake, sample_size: int | None = None
) -> BronzeReport:
    """Overwrite the bronze layer and its lineage from the exports at `source`.

    `sample_size` limits ingestion to that many records in file order, including summary lines, which
    cleaning drops later. None or 0 ingests every record except each export's last two.
    A line with malformed quoting is kept as one corrupt row and reported by file name and line number.
    """
    if sample_size is not None and sample_size < 0:
        raise ValueError(f"The sample size must not be negative: {sample_size}")
    export_files = csv_files.list_exports(spark, source)
    if not export_files:
        raise storage.MissingDatasetError(f"The CSV source {source} holds no exports")
    if sample_size:
        return _ingest_sample(spark, source, export_files, lake, sample_size)

    scan = csv_files.scan_exports(spark, export_files)
    file_names = csv_files.export_names(spark, export_files)
    file_summaries = exports.summarize_boundary_records(scan.ends)
    records = exports.select_loan_records(scan.records, file_summaries)
    malformed_df = scan.broken.join(file_names, "file_id")
    report = _store(
        exports.parse_loans(records),
        exports.describe_layouts(file_names, file_summaries),
        malformed_df,
        source,
        lake,
    )
    return replace(
        report,
        quoting=partial(export_checks.broken_quoting, records, scan.broken, file_names),
    )


def _scan_first_records(
    spark: SparkSession, export_files: Sequence[FileEntry], sample_size: int
) -> tuple[list[FileEntry], CsvScan, DataFrame]:
    """Scan a growing prefix of the source until it has more than `sample_size` records or is exhausted.

    Return the scanned files, the scan and the per-file summaries. The extra record is needed because
    the last one may be truncated when reading stops mid-file.
    """
    file_offsets = list(accumulate((entry.size for entry in export_files), initial=0))
    byte_limit = sample_size * _ESTIMATED_RECORD_BYTES
    while True:
        scanned_files = [
            entry
            for entry, offset in zip(export_files, file_offsets, strict=False)
            if offset < byte_limit
        ]
        scan = csv_files.scan_exports(
            spark, scanned_files, byte_limit if scanned_files[-1].is_file else None
        )
        file_summaries = exports.summarize_boundary_records(scan.ends)
        if (
            byte_limit > file_offsets[-1]
            or file_summaries.agg(sum_or_zero("records")).first()[0] > sample_size
        ):
            return scanned_files, scan, file_summaries
        byte_limit *= 4


def _ingest_sample(
    spark: SparkSession,
    source: str,
    export_files: Sequence[FileEntry],
    lake: Lake,
    sample_size: int,
) -> BronzeReport:
    scanned_files, scan, file_summaries = _scan_first_records(
        spark, export_files, sample_size
    )
    sample_df = exports.parse_loans(
        exports.take_first_records(scan.records, file_summaries, sample_size),
        "file_id",
        "record_no",
    )
    sample_df = storage.materialize(sample_df, "first-records")
    row_counts = sample_df.groupBy("file_id").agg(F.count("*").alias("rows"))
    file_names = csv_files.export_names(spark, scanned_files)
    layouts = exports.describe_layouts(
        file_names, file_summaries.drop("rows").join(row_counts, "file_id", "left")
    )
    report = _store(
        sample_df.select(*BRONZE_COLUMNS),
        layouts,
        scan.broken.join(file_names, "file_id"),
        source,
        lake,
        sample_size,
    )
    return replace(report, numbered=sample_df.drop("file_id"))


def load_extract(extract: DataFrame, source: str, lake: Lake) -> BronzeReport:
    """Overwrite the bronze layer and its lineage from a DataFrame, such as a Parquet extract at `source`.

    Only the bronze columns are kept, with doubles cast to floats. Missing columns are not added, and
    downstream layers omit anything that depends on them.
    """
    loans = nans_to_nulls(
        cast_doubles_to_float(select_existing(extract, BRONZE_COLUMNS))
    )
    missing_columns = [name for name in BRONZE_COLUMNS if name not in loans.columns]
    ignored_count = len(extract.columns) - len(loans.columns)
    layout = (
        source,
        source.rpartition("/")[2],
        extract.count(),
        loans.columns,
        missing_columns,
        ignored_count,
    )
    layouts = create_small_table(extract.sparkSession, [layout], exports.LAYOUT_SCHEMA)
    return _store(
        loans,
        layouts,
        create_small_table(extract.sparkSession, [], _MALFORMED_RECORDS_SCHEMA),
        source,
        lake,
    )


def _store(
    loans: DataFrame,
    layouts: DataFrame,
    malformed_df: DataFrame,
    source: str,
    lake: Lake,
    sample_size: int | None = None,
) -> BronzeReport:
    """Stage the loans, lineage and malformed records, replacing the previous output only after all writes succeed."""
    spark = loans.sparkSession
    observer = NullCountObserver()
    with storage.replacing(
        spark, [lake.bronze, lake.lineage, lake.file_lineage, lake.broken_records]
    ) as staging_paths:
        entries = lineage.build_lineage_entries(layouts, lake.bronze, sample_size)
        steps = [
            lambda: storage.write_dataset(
                observer.attach(loans), staging_paths[lake.bronze]
            ),
            lambda: lineage.write_lineage(
                entries,
                source,
                staging_paths[lake.lineage],
                staging_paths[lake.file_lineage],
            ),
            lambda: _write_malformed_records(
                malformed_df, staging_paths[lake.broken_records]
            ),
        ]
        run_concurrently(spark, lambda step: step(), steps)
    log.info("Bronze: %d rows from %s; nulls %s", observer.rows, source, observer.nulls)
    return BronzeReport(
        storage.read_with_schema_of(loans, lake.bronze), observer.rows, observer.nulls
    )


def _write_malformed_records(malformed_df: DataFrame, path: str) -> None:
    lineage.warn_of_malformed_records(
        storage.write_dataset(malformed_df.select("file_name", "line_no"), path)
    )


def load_malformed_records(spark: SparkSession, lake: Lake) -> DataFrame:
    """Load the `file_name` and `line_no` of every record with malformed quoting in the last ingestion."""
    return storage.read_dataset(spark, lake.broken_records, "list of broken records")


def load_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    """Load the bronze layer written by the last completed ingestion."""
    return storage.read_dataset(spark, lake.bronze, "bronze layer")
