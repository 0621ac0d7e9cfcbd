"""Compute how the servicing feed restates previously reported metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanstrata.concurrency import run_concurrently
from loanstrata.functions.dates import month_index, month_start, utc_date
from loanstrata.functions.loans import (
    is_active,
    is_defaulted,
    is_paid,
    loan_key,
    outcome_flag,
)
from loanstrata.functions.nulls import all_not_null, nan_to_null
from loanstrata.functions.numbers import sum_or_zero, sum_where
from loanstrata.functions.text import strip
from loanstrata.operators.columns import select_existing
from loanstrata.plans.cleaning import required_bronze_columns, clean_loans
from loanstrata.plans.marts import vintage_analysis
from loanstrata.schema import BOOK_MONTH
from loanstrata.servicing.book import (
    get_latest_messages,
    message_sort_key,
    upsert_messages,
)
from loanstrata.sources.storage import materialize
from loanstrata.sources.tables import create_small_table

_COHORT_KEYS = ["vintage_quarter", "grade"]
_COMPARED_METRICS = ("cohort_size", "total_defaults", "total_exposure", "default_rate")
_EXPOSURE_TOLERANCE = 1

# The timestamp column that determines when a message becomes visible in each point-in-time view.
_TIME_COLUMN_BY_BASIS = {"known": "published_at", "actual": "reported_at"}
_COUNT_COLUMNS = ("defaulted_rows", "paid_rows", "other_rows")
_METRIC_COLUMNS = (*_COUNT_COLUMNS, "defaulted_funded")


def compare_vintages(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the cohorts that were added, removed or restated between two versions of `vintage_analysis`."""
    old, new = (
        mart.select(*_COHORT_KEYS, F.struct(*_COMPARED_METRICS).alias(side))
        for side, mart in {"old": old, "new": new}.items()
    )
    before, after = F.col("old"), F.col("new")
    is_restated = (
        (before.cohort_size != after.cohort_size)
        | (before.total_defaults != after.total_defaults)
        | (F.abs(before.total_exposure - after.total_exposure) >= _EXPOSURE_TOLERANCE)
    )
    change = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(is_restated, "restated")
    )
    metrics = [
        F.col(side)[name].alias(f"{side}_{name}")
        for name in _COMPARED_METRICS
        for side in ("old", "new")
    ]
    return (
        old.join(new, _COHORT_KEYS, "full")
        .select(*_COHORT_KEYS, change.alias("change"), *metrics)
        .filter(all_not_null("change"))
    )


def preview_restatement(bronze: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare `vintage_analysis` before and after merging the feed. Each side is imputed with its own medians."""
    opening = select_existing(bronze, required_bronze_columns(vintage_analysis.columns))

    def build_mart(with_feed: bool) -> DataFrame:
        book = (
            upsert_messages(
                opening,
                materialize(get_latest_messages(feed, opening.columns), "latest"),
            )
            if with_feed
            else opening
        )
        return vintage_analysis(clean_loans(book, vintage_analysis.columns))

    return compare_vintages(
        *run_concurrently(bronze.sparkSession, build_mart, [False, True])
    )


def portfolio_as_known(
    bronze: DataFrame, feed: DataFrame, as_of: date = BOOK_MONTH, months: int = 12
) -> DataFrame:
    """Return loan outcome totals at the end of each month after `as_of`, on both the `known` and `actual` basis.

    To avoid building a snapshot per cutoff, each row and message is assigned the range of cutoffs for which
    it is valid. Metrics are aggregated per range, and only those totals are exploded across the cutoffs.
    """
    first_cutoff = month_index(as_of) + 2

    def next_cutoff_index(time_column: str) -> Column:
        return F.least(
            F.greatest(
                month_index(utc_date(F.col(time_column))) + 1 - first_cutoff, F.lit(0)
            ),
            F.lit(months),
        )

    state_columns = [
        loan_key().alias("key"),
        outcome_flag(strip("loan_status")).alias("is_default"),
        nan_to_null("funded_amnt").alias("funded"),
    ]
    cutoff_indices = [
        next_cutoff_index(time_column).alias(basis)
        for basis, time_column in _TIME_COLUMN_BY_BASIS.items()
    ]
    messages = feed.select(
        *state_columns, *cutoff_indices, message_sort_key().alias("version")
    ).filter(all_not_null("key"))
    full_ranges = [(basis, 0, months) for basis in _TIME_COLUMN_BY_BASIS]
    cutoff_spine = create_small_table(
        feed.sparkSession, full_ranges, "basis string, since int, until int"
    )
    ranges = (
        _opening_validity_ranges(bronze.select(*state_columns), messages, months)
        .unionByName(_message_validity_ranges(messages, months))
        .unionByName(cutoff_spine, allowMissingColumns=True)
    )
    counts = [sum_or_zero(name) for name in _COUNT_COLUMNS]
    return (
        ranges.filter(F.col("since") < F.col("until"))
        .withColumn("step", F.explode(F.sequence("since", F.col("until") - 1)))
        .groupBy(month_start(first_cutoff + F.col("step")).alias("cutoff"), "basis")
        .agg(
            sum(counts[1:], counts[0]).alias("row_count"),
            *[sum_or_zero(name).alias(name) for name in _METRIC_COLUMNS],
        )
    )


def _outcome_metrics(condition: Column) -> list[Column]:
    return [
        F.count_if(condition & is_defaulted()).alias("defaulted_rows"),
        F.count_if(condition & is_paid()).alias("paid_rows"),
        F.count_if(condition & is_active()).alias("other_rows"),
        sum_where(condition & is_defaulted(), "funded").alias("defaulted_funded"),
    ]


def _opening_validity_ranges(
    opening: DataFrame, messages: DataFrame, months: int
) -> DataFrame:
    """Aggregate opening rows by validity range. A loan's rows are valid until its first message becomes visible."""
    loans = (
        opening.unionByName(
            messages.select("key", *_TIME_COLUMN_BY_BASIS), allowMissingColumns=True
        )
        .groupBy("key")
        .agg(
            *[F.min(basis).alias(basis) for basis in _TIME_COLUMN_BY_BASIS],
            *_outcome_metrics(F.isnull("known")),
        )
    )
    return (
        loans.fillna(months, list(_TIME_COLUMN_BY_BASIS))
        .groupBy(*_TIME_COLUMN_BY_BASIS)
        .agg(*[F.sum(name).alias(name) for name in _METRIC_COLUMNS])
        .unpivot(list(_METRIC_COLUMNS), list(_TIME_COLUMN_BY_BASIS), "basis", "until")
        .withColumn("since", F.lit(0))
    )


def _message_validity_ranges(messages: DataFrame, months: int) -> DataFrame:
    """Aggregate messages by validity range. At each cutoff, a loan's latest visible message applies."""
    loan_window = Window.partitionBy("key", "basis").orderBy("since")
    return (
        messages.select(
            "key",
            *_TIME_COLUMN_BY_BASIS,
            F.struct("version", "is_default", "funded").alias("state"),
        )
        .unpivot(["key", "state"], list(_TIME_COLUMN_BY_BASIS), "basis", "since")
        .groupBy("key", "basis", "since")
        .agg(F.max("state").alias("state"))
        .withColumns(
            {
                "state": F.max("state").over(loan_window),
                "until": F.lead("since", 1, months).over(loan_window),
            }
        )
        .select("basis", "since", "until", "state.*")
        .groupBy("basis", "since", "until")
        .agg(*_outcome_metrics(F.lit(True)))
    )
