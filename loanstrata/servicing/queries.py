"""Servicing jobs that read their input tables from a data directory and write their state to a new work folder."""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstrata.servicing import restatement, statuses
from loanstrata.servicing.book import LoanBook
from loanstrata.servicing.live_mart import LiveCreditSummary
from loanstrata.sources.batches import BatchStore
from loanstrata.sources.storage import new_work_folder
from loanstrata.sources.tables import read_bronze, read_feed

# The message backlog is merged in six-month batches.
BATCH_CUTOFFS = (datetime(2019, 7, 1, tzinfo=UTC),)


def split_by_publication_time(
    feed: DataFrame, cutoffs: Sequence[datetime] = BATCH_CUTOFFS
) -> list[DataFrame]:
    """Split the feed into batches at the given `published_at` cutoffs."""
    is_before = [
        F.lit(False),
        *[F.col("published_at") < cutoff for cutoff in sorted(cutoffs)],
        F.lit(True),
    ]
    return [
        feed.filter(~before_start & before_end)
        for before_start, before_end in pairwise(is_before)
    ]


def bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the bronze loans batch by batch, and return the resulting book."""
    book = LoanBook(
        read_bronze(spark, data_dir), BatchStore(spark, new_work_folder(spark, "book"))
    )
    for batch in split_by_publication_time(read_feed(spark, data_dir)):
        book.merge(batch)
    return book.read()


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly mart, refresh it after each feed batch, and return the final version."""
    summary = LiveCreditSummary(spark, new_work_folder(spark, "live-mart"))
    summary.open(read_bronze(spark, data_dir))
    for batch in split_by_publication_time(read_feed(spark, data_dir)):
        summary.apply(batch)
    return summary.mart()


def mart_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort metrics that merging the feed would change."""
    return restatement.preview_restatement(
        read_bronze(spark, data_dir), read_feed(spark, data_dir)
    )


def portfolio_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end portfolio totals for the feed's year, both as known at the time and with late-arriving data."""
    return restatement.portfolio_as_known(
        read_bronze(spark, data_dir), read_feed(spark, data_dir)
    )


def loan_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a status history batch by batch, and return the stored validity periods."""
    history = statuses.StatusHistory(spark, new_work_folder(spark, "status-history"))
    for batch in split_by_publication_time(read_feed(spark, data_dir)):
        history.merge(batch)
    return history.read()


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month status transition rates."""
    return statuses.status_roll_rates(read_feed(spark, data_dir))


def eventual_default_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12-month and lifetime probability of default for each loan status."""
    return statuses.eventual_default_by_status(read_feed(spark, data_dir))
