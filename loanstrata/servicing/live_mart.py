"""Incrementally maintain silver and the monthly mart from the feed, with the same results as a full rebuild.

Imputation depends on the whole dataset: a batch can shift a median, or push a column across the imputation
threshold, and so affect months outside the batch. Silver is therefore stored with its nulls intact,
alongside the current fill values. The mart is derived from sums and null counts per month and outcome. Each
median is derived from a histogram of value ranges, plus exact value counts for only the range containing
the median. As a result, a batch cleans and aggregates only the rows it changes.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstrata.concurrency import run_concurrently, repartition_small_scan
from loanstrata.functions.measures import partial_totals_from_histogram
from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.numbers import round_to_significant_bits
from loanstrata.functions.sql import literal
from loanstrata.functions.text import map_values
from loanstrata.operators.imputation import FillPolicy, apply_fills, get_fill_values
from loanstrata.operators.medians import summarize_value_counts
from loanstrata.operators.tallies import add_tallies, tally_values, tally_sums
from loanstrata.plans import cleaning
from loanstrata.plans.marts import (
    MONTH_KEYS,
    SUMMARY_AMOUNTS,
    credit_summary_from_totals,
)
from loanstrata.schema import FEED_SCHEMA, MANDATORY_COLUMNS
from loanstrata.servicing.book import LoanBook, write_bucketed_by_key
from loanstrata.session import with_defaults
from loanstrata.sources import storage
from loanstrata.sources.batches import BatchStore
from loanstrata.sources.tables import create_small_table

_MART_KEYS = (*MONTH_KEYS, "is_default", "has_id")
# Number of significant bits used to bin values into histogram ranges.
_RANGE_BITS = 5


class LiveCreditSummary:
    """Incrementally maintained silver and `credit_summary` tables, with their state stored in one folder."""

    def __init__(
        self, spark: SparkSession, folder: str, policy: FillPolicy = FillPolicy()
    ) -> None:
        self._spark = spark
        self._opening_path = f"{folder}/opening"
        self._store = BatchStore(spark, folder)
        self._policy = policy.leaving(*cleaning.NON_NULL_COLUMNS)

    def open(self, bronze: DataFrame) -> None:
        """Clean the opening book and publish the initial mart. Does nothing if already initialized."""
        if not self._store.committed:
            write_bucketed_by_key(
                cleaning.typed_loans(repartition_small_scan(bronze)), self._opening_path
            )
            self.apply(create_small_table(self._spark, [], FEED_SCHEMA))

    def apply(self, messages: DataFrame) -> None:
        """Merge a batch of messages, and commit the updated silver and mart atomically."""
        opening = self._opening()
        fillable_columns = [
            name
            for name in self._policy.candidates(opening)
            if name in cleaning.SILVER_COLUMNS
        ]
        amount_columns = [name for name in SUMMARY_AMOUNTS if name in opening.columns]
        changes = LoanBook(opening, self._store, _to_typed_messages).stage_changes(
            messages
        )
        changes = changes.filter(all_not_null(*MANDATORY_COLUMNS)).withColumn(
            "has_id", all_not_null("id")
        )
        if self._store.committed:
            # Materialize so all aggregations share one join with the book. The first batch's changes
            # are the stored book itself, so it skips this step.
            required_columns = dict.fromkeys(
                [*_MART_KEYS, *amount_columns, *fillable_columns, "rows"]
            )
            changes = storage.materialize(
                changes.select(*required_columns), "book-changes"
            )
        steps = [
            lambda: self._store.total(
                "sums", tally_sums(changes, _MART_KEYS, amount_columns), add_tallies
            ),
            lambda: self._count_values(changes, fillable_columns),
        ]
        with with_defaults(self._spark, storage.SMALL_PAGE_OPTIONS):
            tallies, (range_counts, value_counts) = run_concurrently(
                self._spark, lambda step: step(), steps
            )

        has_median = _is_median_range(range_counts, self._policy)
        counts = (
            range_counts.filter(~has_median)
            .withColumn("value", F.col("range"))
            .unionByName(value_counts.filter(has_median))
        )
        column_stats = summarize_value_counts(
            add_tallies(counts),
            fillable_columns,
            self._policy.admits,
            self._policy.rank_error,
        )
        fill_values = get_fill_values(column_stats, opening.schema)
        results = {
            "fills": create_small_table(
                self._spark, fill_values.items(), "column string, fill_value double"
            ),
            "credit_summary": _build_mart(tallies, amount_columns, fill_values),
        }
        run_concurrently(
            self._spark, lambda result: self._store.write(*result), results.items()
        )
        self._store.commit()

    def mart(self) -> DataFrame:
        """Return the mart as of the last committed batch."""
        return self._store.latest("credit_summary").orderBy(*MONTH_KEYS)

    def silver(self) -> DataFrame:
        """Return the imputed silver table as of the last committed batch."""
        typed_loans = (
            LoanBook(self._opening(), self._store)
            .read()
            .filter(all_not_null(*MANDATORY_COLUMNS))
        )
        return apply_fills(typed_loans, dict(self._store.latest("fills").collect()))

    def _count_values(
        self, changes: DataFrame, columns: list[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Add the changes to the stored counts per range and per value, and return both."""
        entries = tally_values(changes, [], columns).withColumn(
            "range", round_to_significant_bits(F.col("value"), _RANGE_BITS)
        )
        value_counts = self._store.accumulate(
            "values", entries, _merge_and_sort_tallies
        )
        # The first batch's value counts already cover the whole book, so reuse them to avoid a second scan.
        deltas = entries if self._store.committed else value_counts
        return (
            self._store.total("ranges", deltas.drop("value"), add_tallies),
            value_counts,
        )

    def _opening(self) -> DataFrame:
        return storage.read_dataset(self._spark, self._opening_path, "opening book")


def _to_typed_messages(messages: DataFrame) -> DataFrame:
    """Parse message values and add derived columns.

    Invalid messages are kept as tombstones: they delete their loan and prevent older messages from restoring it.
    """
    return cleaning.derive_columns(cleaning.parse_values(messages))


def _merge_and_sort_tallies(*entries: DataFrame) -> DataFrame:
    return add_tallies(*entries).sortWithinPartitions("column", "range")


def _is_median_range(range_counts: DataFrame, policy: FillPolicy) -> Column:
    """Build a predicate for the ranges that contain the middle value(s) of each imputed column.

    The number of ranges is bounded for floats, so the counts are safe to collect to the driver.
    """
    histograms: defaultdict[str, dict[float | None, int]] = defaultdict(dict)
    for row in range_counts.collect():
        histograms[row.column][row.range] = row.rows
    predicates = ["false"]
    for column, histogram in histograms.items():
        null_count = histogram.pop(None, 0)
        non_null_count = sum(histogram.values())
        cumulative_count = 0
        for edge in (
            sorted(histogram) if policy.admits(null_count, non_null_count) else []
        ):
            if (
                2 * cumulative_count
                <= non_null_count
                <= 2 * (cumulative_count + histogram[edge])
            ):
                predicates.append(
                    f"column = {literal(column)} AND range <=> {literal(edge)}"
                )
            cumulative_count += histogram[edge]
    return F.expr(" OR ".join(predicates))


def _build_mart(
    tallies: DataFrame, amount_columns: list[str], fill_values: dict[str, float]
) -> DataFrame:
    """Build the mart from the tallies, imputing both their `is_default` key and their values as in silver."""
    imputed = apply_fills(
        tallies.filter(F.col("column").isin(amount_columns)), fill_values
    )
    if fill_values:
        imputed = imputed.withColumn(
            "value", F.coalesce("value", map_values("column", fill_values))
        )
    return credit_summary_from_totals(
        imputed.groupBy(*MONTH_KEYS, "is_default").agg(
            *partial_totals_from_histogram(*amount_columns)
        )
    )
