"""Upsert servicing feed messages into the loan book.

Each message contains a loan's full updated row. The latest message, ordered by `reported_at` and then
`update_id`, replaces every row with that loan key. Publication time is ignored, so merges are
idempotent and batches may arrive out of order.

Stored rows are sorted by *bucket*, a hash of the loan key. Each batch filters on the buckets it affects,
and Parquet's page index lets the scan skip the rest.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstrata.functions.loans import loan_key
from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.sql import literals
from loanstrata.operators.columns import nans_to_nulls
from loanstrata.operators.joins import lookup_join
from loanstrata.session import with_defaults
from loanstrata.sources import storage
from loanstrata.sources.batches import BatchStore

_KEY, _CELL = "loan_key", "key_cell"
_VERSION_COLUMNS = ("reported_at", "update_id")
_NUM_BUCKETS = 2048


def message_sort_key() -> Column:
    """Return the sort key that orders a loan's messages from oldest to latest."""
    return F.struct(*_VERSION_COLUMNS)


def get_latest_messages(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `loan_key`, version and given columns of each loan's latest message. Null keys are dropped."""
    available_columns = [name for name in columns if name in messages.columns]
    return (
        messages.withColumn(_KEY, loan_key())
        .filter(all_not_null(_KEY))
        .groupBy(_KEY)
        .agg(
            F.max_by(
                F.struct(*_VERSION_COLUMNS, *available_columns), message_sort_key()
            ).alias("latest")
        )
        .select(_KEY, "latest.*")
    )


def upsert_messages(opening: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert the output of `get_latest_messages` into the opening book, keeping the rows of all other loans."""
    return nans_to_nulls(
        _filter_opening_rows(opening, latest, "left_anti").unionByName(
            latest.select(opening.columns)
        )
    )


def write_bucketed_by_key(opening: DataFrame, path: str) -> DataFrame:
    """Write an opening book sorted by bucket for key lookups, so `LoanBook` does not need to write its own copy."""
    with with_defaults(opening.sparkSession, storage.SMALL_PAGE_OPTIONS):
        return storage.write_dataset(_sort_by_bucket(opening, loan_key()), path)


def _hash_bucket(key: Column) -> Column:
    return F.pmod(F.hash(key), F.lit(_NUM_BUCKETS))


def _sort_by_bucket(df: DataFrame, key: Column) -> DataFrame:
    return df.withColumn(_CELL, _hash_bucket(key)).sortWithinPartitions(_CELL)


def _bucket_pruning_filter(messages: DataFrame) -> Column:
    """Build a predicate for the affected buckets. If most are affected, pruning has no benefit, so match all rows."""
    buckets = messages.agg(F.collect_set(_hash_bucket(loan_key()))).first()[0]
    return (
        F.lit(True)
        if 2 * len(buckets) > _NUM_BUCKETS
        else F.expr(f"{_CELL} IN ({literals(buckets or [-1])})")
    )


def _filter_opening_rows(
    opening: DataFrame, messages: DataFrame, how: str
) -> DataFrame:
    keyed = opening.withColumn(_KEY, loan_key())
    return lookup_join(keyed, messages.select(_KEY), [_KEY], how).select(
        opening.columns
    )


class LoanBook:
    """A merge-on-read loan book: a stored opening table plus a batch store of the latest message per loan.

    The opening table is never rewritten, so a merge writes only the batch's changes. The opening table
    must not be modified for the lifetime of the store.
    """

    def __init__(
        self,
        opening: DataFrame,
        store: BatchStore,
        transform: Callable[[DataFrame], DataFrame] = nans_to_nulls,
    ) -> None:
        """`transform` converts accepted messages to the format of the opening rows."""
        self._opening = opening.drop(_CELL)
        self._by_key = opening if _CELL in opening.columns else None
        self._store = store
        self._prepare = transform

    def read(self) -> DataFrame:
        """Return the book as of the last committed merge."""
        return (
            upsert_messages(self._opening, self._messages())
            if self._store.committed
            else nans_to_nulls(self._opening)
        )

    def merge(self, messages: DataFrame) -> None:
        """Merge a batch of messages and commit it."""
        self._stage(
            messages,
            (
                self._messages(_bucket_pruning_filter(messages))
                if self._store.committed
                else None
            ),
        )
        self._store.commit()

    def stage_changes(self, messages: DataFrame) -> DataFrame:
        """Stage a batch for the caller to commit, and return the rows added to and removed from the book.

        The `rows` column is 1 for added rows and -1 for removed rows. The first batch also adds the entire opening book.
        """
        columns = self._opening.columns
        if self._store.committed:
            bucket_filter = _bucket_pruning_filter(messages)
            existing = self._messages(bucket_filter)
            accepted = self._stage(messages, existing)
            opening = self._opening_by_key().filter(bucket_filter).select(columns)
            other_changes = existing.join(
                accepted.select(_KEY), _KEY, "left_semi"
            ).select(*columns, F.lit(-1).alias("rows"))
        else:
            accepted = self._stage(messages, None)
            opening = self._opening
            other_changes = opening.withColumn("rows", F.lit(1))
        replaced = _filter_opening_rows(
            opening, accepted.filter("is_first"), "left_semi"
        ).withColumn("rows", F.lit(-1))
        return (
            accepted.select(*columns, F.lit(1).alias("rows"))
            .unionByName(replaced)
            .unionByName(other_changes)
        )

    def _stage(self, messages: DataFrame, existing: DataFrame | None) -> DataFrame:
        """Write and return each loan's latest message, unless `existing` has the same or a newer version."""
        incoming = get_latest_messages(messages, self._opening.columns).withColumn(
            "is_first", F.lit(True)
        )
        if existing is not None:
            incoming = (
                incoming.join(
                    existing.select(_KEY, message_sort_key().alias("held")),
                    _KEY,
                    "left",
                )
                .withColumn("is_first", F.isnull("held"))
                .filter(F.col("is_first") | (message_sort_key() > F.col("held")))
                .drop("held")
            )
        with with_defaults(self._store.spark, storage.SMALL_PAGE_OPTIONS):
            return self._store.upsert(
                "messages",
                [_KEY],
                _sort_by_bucket(self._prepare(incoming), F.col(_KEY)),
            )

    def _messages(self, predicate: Column | None = None) -> DataFrame:
        return self._store.upserted("messages", [_KEY], predicate)

    def _opening_by_key(self) -> DataFrame:
        if self._by_key is None:
            spark = self._store.spark
            path = f"{self._store.root}/opening_by_key"
            is_stored = storage.is_complete(spark, path)
            self._by_key = (
                spark.read.parquet(path)
                if is_stored
                else write_bucketed_by_key(self._opening, path)
            )
        return self._by_key
