"""Loan status history, monthly roll rates and default probabilities derived from the servicing feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanstrata.functions.dates import (
    MICROS_PER_HOUR,
    month_index,
    time_bucket,
    utc_date,
)
from loanstrata.functions.loans import loan_key, outcome_flag
from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.text import strip_to_null
from loanstrata.operators.joins import lookup_join
from loanstrata.operators.markov import hitting_probabilities
from loanstrata.operators.runs import find_runs
from loanstrata.servicing.book import message_sort_key
from loanstrata.sources.batches import BatchStore
from loanstrata.sources.storage import materialize


def _filter_status_messages(feed: DataFrame) -> DataFrame:
    """Return the messages that have both a loan key and a status."""
    status = strip_to_null("loan_status").alias("loan_status")
    return feed.select(
        loan_key().alias("id"), "reported_at", "update_id", status
    ).filter(all_not_null("id", "loan_status"))


class StatusHistory:
    """Loan status history as validity periods (SCD Type 2), stored alongside the source status reports.

    Each batch rebuilds the periods of only the loans it contains, so a late-arriving message or a
    correction splits or merges periods exactly as if it had arrived on time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._store = BatchStore(spark, folder)

    def merge(self, feed: DataFrame) -> None:
        """Merge a batch of messages and commit it."""
        messages = _filter_status_messages(feed)
        if self._store.committed:
            affected_ids = materialize(
                messages.select("id").distinct(), "mentioned-loans"
            )
            existing_reports = lookup_join(
                self._store.upserted("reports", ["id"]),
                affected_ids,
                ["id"],
                "left_semi",
            )
            messages = messages.unionByName(existing_reports)
        deduplicated = messages.groupBy("id", "reported_at").agg(
            F.max("update_id").alias("update_id"),
            F.max_by("loan_status", "update_id").alias("loan_status"),
        )
        reports = self._store.upsert("reports", ["id"], deduplicated)

        minute_bucket = time_bucket(F.col("reported_at"), MICROS_PER_HOUR // 60)
        periods = find_runs(
            reports, "id", "reported_at", "loan_status", minute_bucket
        ).select(
            "id",
            F.col("run_no").cast("int").alias("spell_no"),
            "loan_status",
            F.col("starts").alias("valid_from"),
            F.col("ends").alias("valid_to"),
            F.col("rows").alias("reports"),
        )
        self._store.upsert("periods", ["id"], periods)
        self._store.commit()

    def read(self) -> DataFrame:
        """Return one row per continuous status period. `valid_to` is null for a loan's current status."""
        return self._store.upserted("periods", ["id"])


def status_roll_rates(feed: DataFrame) -> DataFrame:
    """Compute transition counts and rates between consecutive calendar months, using each loan's last status per month."""
    loan_window = Window.partitionBy("id").orderBy("month")
    next_status = F.when(
        F.lead("month").over(loan_window) == F.col("month") + 1,
        F.lead("from_status").over(loan_window),
    )
    return (
        _filter_status_messages(feed)
        .groupBy("id", month_index(utc_date(F.col("reported_at"))).alias("month"))
        .agg(F.max_by("loan_status", message_sort_key()).alias("from_status"))
        .select("from_status", next_status.alias("to_status"))
        .filter(all_not_null("to_status"))
        .groupBy("from_status", "to_status")
        .agg(F.count("*").alias("moves"))
        .withColumn(
            "share",
            F.col("moves") / F.sum("moves").over(Window.partitionBy("from_status")),
        )
    )


def eventual_default_by_status(feed: DataFrame, months: int = 12) -> DataFrame:
    """Compute the probability of default for each status, both within `months` and over the loan's lifetime.

    The roll rates are modeled as a Markov chain in which paid and defaulted statuses are absorbing states.
    """
    transitions = materialize(
        status_roll_rates(feed).toDF("source", "destination", "moves", "share"),
        "roll-rates",
    )
    states = (
        transitions.select(F.explode(F.array("source", "destination")).alias("state"))
        .distinct()
        .withColumn("is_target", outcome_flag("state").eqNullSafe(1))
    )
    probabilities = hitting_probabilities(
        states, transitions.filter(outcome_flag("source").isNull()), months
    )
    return probabilities.toDF("loan_status", f"default_within_{months}", "default_ever")
