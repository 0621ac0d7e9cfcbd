"""Incremental, exactly-once ingestion of CSV exports into bronze."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstrata.functions.numbers import or_zero
from loanstrata.plans.lineage import (
    ENTRY_SCHEMA,
    build_lineage_entries,
    warn_of_malformed_records,
    warn_of_missing_columns,
)
from loanstrata.schema import BRONZE_COLUMNS, BRONZE_SCHEMA
from loanstrata.sources import csv_files, exports
from loanstrata.sources.batches import BatchStore
from loanstrata.sources.storage import FileEntry, materialize
from loanstrata.sources.tables import create_small_table

log = logging.getLogger(__name__)


class GrowingBronze:
    """An append-only bronze table loaded from whole export files, with one lineage entry per file.

    Each run commits its rows and lineage entries atomically, so an interrupted run is safe to retry.
    Exports must be moved into the source folder only once fully written, and must not be modified afterwards.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._store = BatchStore(spark, folder)

    def ingest_new(self, source: str) -> int:
        """Ingest the exports at `source` that have no lineage entry yet, and return the number of files ingested."""
        new_exports = self._not_yet_ingested(
            csv_files.list_exports(self._spark, source)
        )
        log.info("Found %d new export(s) at %s", len(new_exports), source)
        if not new_exports:
            return 0
        file_names = csv_files.export_names(self._spark, new_exports)
        scan = csv_files.scan_exports(self._spark, new_exports)
        file_summaries = exports.summarize_boundary_records(scan.ends)
        named_summaries = materialize(
            file_summaries.join(file_names, "file_id"), "named-outline"
        )
        loans = exports.parse_loans(
            exports.select_loan_records(scan.records, named_summaries), "source_file"
        )

        self._store.write("loans", loans.select(*BRONZE_COLUMNS, "source_file"))
        warn_of_malformed_records(
            self._store.write(
                "broken_records",
                scan.broken.join(file_names, "file_id").drop("file_id"),
            )
        )
        lineage_entries = build_lineage_entries(
            exports.describe_layouts(file_names, file_summaries),
            f"{self._store.root}/loans",
        )
        warn_of_missing_columns(self._store.write("lineage", lineage_entries))
        self._store.commit()
        return len(new_exports)

    def _not_yet_ingested(self, files: Sequence[FileEntry]) -> Sequence[FileEntry]:
        if not self._store.committed:
            return files
        new_files = csv_files.export_names(self._spark, files).join(
            self.lineage(), "source_file", "left_anti"
        )
        new_paths = {
            row.source_file for row in new_files.select("source_file").collect()
        }
        return [entry for entry in files if entry.path in new_paths]

    def _ingested(self, name: str, schema: str) -> DataFrame:
        if self._store.committed:
            return self._store.appended(name)
        return create_small_table(self._spark, [], f"{schema}, batch int")

    def loans(self) -> DataFrame:
        """Return the bronze rows, each with its `source_file`."""
        return self._ingested("loans", f"{BRONZE_SCHEMA}, source_file string").drop(
            "batch"
        )

    def lineage(self) -> DataFrame:
        """Return one lineage entry per export. `run_no` numbers the runs that ingested files, starting at 1."""
        return (
            self._ingested("lineage", ENTRY_SCHEMA)
            .withColumn("run_no", F.col("batch") + 1)
            .drop("batch")
        )

    def file_totals(self) -> DataFrame:
        """Return the run number, bronze row count and total funded amount for each ingested export."""
        totals = (
            self.loans()
            .groupBy("source_file")
            .agg(F.count("*").alias("held"), F.sum("funded_amnt").alias("funded"))
        )
        return (
            self.lineage()
            .join(totals, "source_file", "left")
            .select(
                "file_name",
                "run_no",
                or_zero("held").alias("row_count"),
                or_zero("funded").alias("funded"),
            )
        )
