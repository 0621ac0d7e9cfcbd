"""Streaming jobs that keep the live dashboard's metrics up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstrata.functions import measures
from loanstrata.functions.dates import utc_date, week_start
from loanstrata.functions.loans import (
    is_active,
    is_in_arrears,
    is_settled,
    loan_key,
    outcome_flag,
)
from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.numbers import sum_where
from loanstrata.operators.columns import strip_text
from loanstrata.operators.tallies import add_tallies, tally_sums
from loanstrata.plans.cleaning import required_bronze_columns, typed_loans
from loanstrata.reports.geography import with_region
from loanstrata.servicing.book import LoanBook
from loanstrata.streaming.job import BatchStoreJob, deduplicate_stream

_WEEK_REGION_KEYS = ["week_start", "region_name"]


class LiveGradeKpis(BatchStoreJob):
    """Incrementally maintains the loan book's KPIs per grade from the feed, without imputation.

    Each batch subtracts the rows it replaces from the stored aggregates and adds its own, so the full
    loan book is cleaned and aggregated only once.
    """

    def __init__(self, spark: SparkSession, folder: str, bronze: DataFrame) -> None:
        """`bronze` is the stored initial snapshot of the loan book."""
        super().__init__(spark, folder)
        self._columns = required_bronze_columns(
            ["id", "grade", *measures.KPI_AMOUNT_COLUMNS]
        )
        self._book = LoanBook(bronze.select(self._columns), self.store)

    def transform(self, feed: DataFrame) -> DataFrame:
        return feed.select("update_id", "reported_at", *self._columns)

    def write_batch(self, batch_df: DataFrame) -> None:
        aggregates = self.store.total(
            "sums", _tally_by_grade(self._book.stage_changes(batch_df)), add_tallies
        )
        sum_exprs = measures.partial_totals_from_histogram(*measures.KPI_AMOUNT_COLUMNS)
        totals = aggregates.groupBy("grade", "is_default").agg(*sum_exprs)
        settled_totals = {
            name: F.when(is_settled(), F.col(name))
            for name in totals.drop("grade", "rows").columns
        }
        metrics = [
            sum_where(is_active(), "rows").alias("active_rows"),
            *measures.kpi_metrics(),
        ]
        self.store.write(
            "figures", totals.withColumns(settled_totals).groupBy("grade").agg(*metrics)
        )

    def read(self) -> DataFrame:
        return self.store.latest("figures")


def _tally_by_grade(df: DataFrame) -> DataFrame:
    graded_loans = (
        typed_loans(df)
        .filter(all_not_null("grade"))
        .withColumn("has_id", all_not_null("id"))
    )
    return tally_sums(
        graded_loans, ["grade", "is_default", "has_id"], measures.KPI_AMOUNT_COLUMNS
    )


class WeeklyRegionArrears(BatchStoreJob):
    """Counts messages, and loans reported late or defaulted, per UTC week and sales region."""

    def __init__(
        self, spark: SparkSession, folder: str, state_regions: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._state_regions = state_regions

    def transform(self, feed: DataFrame) -> DataFrame:
        """Compute distinct counts by deduplicating on a `token` key, as streams do not support distinct aggregations.

        Each message yields one row keyed by its update ID and, if it reports arrears, another keyed by its loan ID.
        """
        status = F.col("loan_status")
        loan_id = F.col("loan")
        stripped = strip_text(
            feed.select("update_id", "reported_at", "id", "loan_status", "addr_state")
        )
        messages = with_region(stripped, self._state_regions).select(
            week_start(utc_date(F.col("reported_at"))).alias("week_start"),
            "region_name",
            "update_id",
            loan_key().alias("loan"),
            is_in_arrears(status).alias("late"),
            (outcome_flag(status) == 1).alias("defaulted"),
            F.explode(F.lit([True, False])).alias("is_message"),
        )
        is_message = F.col("is_message")
        is_late = F.col("late")
        dedup_key = F.when(is_message, F.col("update_id").cast("string")).when(
            is_late, loan_id
        )
        keyed_messages = messages.withColumn("token", dedup_key).filter(
            all_not_null("token")
        )
        return (
            deduplicate_stream(
                keyed_messages, *_WEEK_REGION_KEYS, "is_message", "token"
            )
            .groupBy(_WEEK_REGION_KEYS)
            .agg(
                F.count_if(is_message).alias("messages"),
                F.count_if(is_message & is_late).alias("late_messages"),
                F.count_if(is_message & F.col("defaulted")).alias("defaulted_messages"),
                F.count_if(~is_message).alias("late_loans"),
            )
        )

    def write_batch(self, batch_df: DataFrame) -> None:
        self.store.upsert("weeks", _WEEK_REGION_KEYS, batch_df)

    def read(self) -> DataFrame:
        return self.store.upserted("weeks", _WEEK_REGION_KEYS)
