"""Streaming jobs that monitor the feed for loan defaults."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstrata.functions.dates import MICROS_PER_DAY
from loanstrata.functions.loans import loan_key, outcome_flag
from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.text import strip
from loanstrata.operators.joins import lookup_join
from loanstrata.schema import EARLY_WARNING_STATUSES
from loanstrata.servicing.book import message_sort_key
from loanstrata.sources import storage
from loanstrata.streaming.job import ParquetAppendJob, BatchStoreJob, deduplicate_stream


def _select_loan_statuses(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the rows that have a loan ID, with the trimmed `id` and `status` and a `defaulted` flag."""
    return (
        df.select(
            *passthrough_columns,
            loan_key().alias("id"),
            strip("loan_status").alias("status"),
        )
        .filter(all_not_null("id"))
        .withColumn("defaulted", outcome_flag("status").eqNullSafe(1))
    )


class DefaultAlerts(BatchStoreJob):
    """Raises one alert for each loan whose first default arrives through the feed.

    The alert references the loan's earliest default message, and is `withdrawn` while its latest message
    is not a default. Late-arriving messages update the alert instead of raising another.
    """

    def __init__(self, spark: SparkSession, folder: str, bronze: DataFrame) -> None:
        """Loans that have a defaulted row in `bronze`, the initial snapshot, never raise an alert."""
        super().__init__(spark, folder)
        self._bronze = bronze

    def transform(self, feed: DataFrame) -> DataFrame:
        return (
            _select_loan_statuses(feed, "reported_at", "update_id")
            .groupBy("id")
            .agg(
                F.min(F.when(F.col("defaulted"), message_sort_key())).alias(
                    "first_default"
                ),
                F.max_by(~F.col("defaulted"), message_sort_key()).alias("withdrawn"),
            )
            .filter(all_not_null("first_default"))
            .select(
                "id",
                "first_default.update_id",
                "first_default.reported_at",
                "withdrawn",
            )
            .withColumnRenamed("reported_at", "defaulted_at")
        )

    def write_batch(self, batch_df: DataFrame) -> None:
        candidates = self.store.write("candidates", batch_df)
        prior_defaults = lookup_join(
            self._earlier_defaults(), candidates.select("id"), ["id"], "left_semi"
        )
        self.store.upsert(
            "alerts", ["id"], candidates.join(prior_defaults, "id", "left_anti")
        )

    def read(self) -> DataFrame:
        return self.store.upserted("alerts", ["id"])

    def _earlier_defaults(self) -> DataFrame:
        """Return the initial snapshot's defaulted loan IDs, stored on first use so later batches avoid a rescan."""
        path = f"{self.folder}/earlier_defaults"
        if not storage.is_complete(self.spark, path):
            return storage.write_dataset(
                _select_loan_statuses(self._bronze)
                .filter("defaulted")
                .select("id")
                .distinct(),
                path,
            )
        return storage.read_dataset(self.spark, path, "list of earlier defaults")


class ArrearsToDefault(ParquetAppendJob):
    """Joins each early warning to the default reports for the same loan that follow within `days`.

    The stream-stream join is salted to handle skew, so even a burst on one loan is spread over `num_salts` tasks.
    The salts form a square grid. Based on its update ID, a warning is replicated across one row and a default across
    one column, so each pair matches exactly once and the copies of a message in the join state are limited to the
    grid width. The number of salts must not change for the lifetime of the job's folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, days: int = 180, num_salts: int = 16
    ) -> None:
        super().__init__(spark, folder)
        self._reach = days * MICROS_PER_DAY
        self._width = math.ceil(math.sqrt(num_salts))

    def transform(self, feed: DataFrame) -> DataFrame:
        messages = _select_loan_statuses(feed, "reported_at", "update_id")
        reported_at = F.col("reported_at")
        hashed_salt = F.pmod(F.hash("update_id"), F.lit(self._width))
        all_salts = F.explode(F.sequence(F.lit(0), F.lit(self._width - 1)))
        warnings = (
            deduplicate_stream(
                messages.filter(F.col("status").isin(*EARLY_WARNING_STATUSES)),
                "update_id",
            )
            .withColumns({"salt_row": hashed_salt, "salt_column": all_salts})
            .select(
                "id",
                "salt_row",
                "salt_column",
                F.col("update_id").alias("warning_id"),
                reported_at.alias("warned_at"),
            )
        )
        defaults = (
            deduplicate_stream(messages.filter("defaulted"), "update_id")
            .withColumns({"salt_row": all_salts, "salt_column": hashed_salt})
            .select(
                "id",
                "salt_row",
                "salt_column",
                F.col("update_id").alias("default_id"),
                reported_at,
            )
        )
        elapsed_micros = F.unix_micros(reported_at) - F.unix_micros("warned_at")
        elapsed_days = F.call_function(
            "div", elapsed_micros, F.lit(MICROS_PER_DAY)
        ).cast("int")
        return (
            warnings.join(defaults, ["id", "salt_row", "salt_column"])
            .filter((elapsed_micros > 0) & (elapsed_micros <= self._reach))
            .select(
                "warning_id", "default_id", "id", elapsed_days.alias("days_between")
            )
        )
