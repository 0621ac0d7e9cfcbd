"""Per-message streaming jobs that land, clean and score each message exactly once.

These jobs keep no streaming state. Processed update IDs are stored and committed together with the
output rows, so duplicates are detected no matter how late they arrive.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstrata.concurrency import run_concurrently
from loanstrata.functions.dates import utc_date
from loanstrata.functions.loans import is_active
from loanstrata.models.default_model import with_default_probability
from loanstrata.models.features import FEATURE_INPUTS
from loanstrata.models.linear import LinearModel
from loanstrata.operators.columns import nans_to_nulls
from loanstrata.operators.imputation import apply_fills
from loanstrata.plans.cleaning import (
    required_bronze_columns,
    typed_loans,
    get_rejected_loans,
)
from loanstrata.schema import BRONZE_COLUMNS
from loanstrata.streaming.job import BatchStoreJob


def clean_messages(messages_df: DataFrame, fills: Mapping[str, float]) -> DataFrame:
    """Clean messages using fixed fill values, so results are independent of micro-batch boundaries.

    `is_default` is never imputed, so a loan reported as active stays active.
    """
    return apply_fills(
        typed_loans(messages_df),
        {name: value for name, value in fills.items() if name != "is_default"},
    )


class _DeduplicatedMessageJob(BatchStoreJob):
    def transform(self, feed: DataFrame) -> DataFrame:
        return feed

    def _append_unseen(
        self, batch_df: DataFrame, outputs: Mapping[str, DataFrame]
    ) -> None:
        """Deduplicate each output by `update_id`, append the new rows and record their IDs as seen.

        Duplicates within the batch are collapsed map-side, before the shuffle. Previously seen IDs
        are read only for the batch's `update_id` range.
        """
        outputs = {
            name: df.dropDuplicates(["update_id"]) for name, df in outputs.items()
        }
        if self.store.committed:
            min_id, max_id = batch_df.agg(
                F.min("update_id"), F.max("update_id")
            ).first()
            seen_ids_df = self._stored("seen").filter(
                F.col("update_id").between(min_id, max_id)
            )
            outputs = {
                name: df.join(seen_ids_df, "update_id", "left_anti")
                for name, df in outputs.items()
            }
        written_dfs = run_concurrently(
            self.spark, lambda output: self.store.write(*output), outputs.items()
        )
        self.store.write(
            "seen",
            reduce(DataFrame.union, [df.select("update_id") for df in written_dfs]),
        )

    def _stored(self, name: str) -> DataFrame:
        return self.store.appended(name).drop("batch")


class LandMessages(_DeduplicatedMessageJob):
    """Writes each raw message exactly once, adding its UTC report date."""

    def write_batch(self, batch_df: DataFrame) -> None:
        landed_df = nans_to_nulls(batch_df).withColumn(
            "report_date", utc_date(F.col("reported_at"))
        )
        self._append_unseen(batch_df, {"messages": landed_df})

    def read(self) -> DataFrame:
        return self._stored("messages")


class CleanMessages(_DeduplicatedMessageJob):
    """Writes each valid message exactly once as a silver row and quarantines invalid messages."""

    def __init__(
        self, spark: SparkSession, work_dir: str, fills: Mapping[str, float]
    ) -> None:
        """`fills` holds the fill values persisted by the last full refresh."""
        super().__init__(spark, work_dir)
        self._fills = fills

    def write_batch(self, batch_df: DataFrame) -> None:
        cleaned_df = clean_messages(
            batch_df.select("update_id", *BRONZE_COLUMNS), self._fills
        )
        self._append_unseen(
            batch_df, {"clean": cleaned_df, "quarantine": get_rejected_loans(batch_df)}
        )

    def read(self) -> DataFrame:
        return self._stored("clean")

    def quarantine(self) -> DataFrame:
        """Return the quarantined messages with their rejection `reason`."""
        return self._stored("quarantine")


class ScoreMessages(_DeduplicatedMessageJob):
    """Writes a probability of default for each message about an active loan."""

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        fills: Mapping[str, float],
        model: LinearModel,
    ) -> None:
        """The fill values and the loan default model are fixed for the lifetime of the stream."""
        super().__init__(spark, work_dir)
        self._fills = fills
        self._model = model

    def transform(self, feed: DataFrame) -> DataFrame:
        return feed.select(
            "update_id", *required_bronze_columns(["id", *FEATURE_INPUTS])
        )

    def write_batch(self, batch_df: DataFrame) -> None:
        scored_df = with_default_probability(
            clean_messages(batch_df, self._fills).filter(is_active()), self._model
        )
        self._append_unseen(
            batch_df,
            {"scores": scored_df.select("update_id", "id", "default_probability")},
        )

    def read(self) -> DataFrame:
        return self._stored("scores")
