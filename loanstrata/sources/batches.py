"""Incrementally maintained Parquet datasets with atomic batch commits.

Batch `n` writes to `<root>/<dataset>/batch=n` and then commits by creating the marker `<root>/commits/n`.
Readers see only committed batches, so an interrupted batch has no visible effect, and a retry
overwrites its partial output. A store supports only one writer at a time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstrata.operators.joins import lookup_join
from loanstrata.sources import storage


class BatchStore:
    """Batch-versioned storage for one job's datasets. Every batch must write every dataset, even if empty."""

    def __init__(self, spark: SparkSession, root: str, rewrite_every: int = 16) -> None:
        """`rewrite_every` is the compaction interval, which limits how many batches an upserted dataset merges on read.

        It must not change for the lifetime of the store.
        """
        self.spark = spark
        self.root = root
        self._rewrite_every = rewrite_every
        self._known_commits = 0

    @property
    def committed(self) -> int:
        """The number of committed batches, which is also the ID of the pending batch."""
        count = self._known_commits or storage.count_entries(
            self.spark, f"{self.root}/commits"
        )
        while storage.exists(self.spark, f"{self.root}/commits/{count}"):
            count += 1
        self._known_commits = count
        return count

    def commit(self) -> None:
        """Atomically make all of the pending batch's writes visible to readers."""
        storage.create_file(self.spark, f"{self.root}/commits/{self.committed}")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` to the dataset's pending batch, and return a DataFrame backed by the written files."""
        path = f"{self.root}/{name}/batch={self.committed}"
        storage.write_dataset(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def upsert(self, name: str, keys: Sequence[str], changes: DataFrame) -> DataFrame:
        """Upsert `changes`, replacing all rows with the same non-null keys, and return the written changes.

        Most batches write only their changes; periodically, one compacts the dataset by rewriting it in full.
        """
        batch_id = self.committed
        if batch_id == 0 or batch_id % self._rewrite_every:
            return self.write(name, changes)
        changes = self.write(f"{name}_changes", changes)
        unchanged = lookup_join(
            self.upserted(name, keys),
            changes.select(*keys).distinct(),
            keys,
            "left_anti",
        )
        self.write(name, changes.unionByName(unchanged))
        return changes

    def accumulate(
        self, name: str, deltas: DataFrame, combine: Callable[..., DataFrame]
    ) -> DataFrame:
        """Add `deltas` to a dataset of additive aggregates, and return partial aggregates that sum to the new total.

        `combine` sums one or more DataFrames of partial aggregates. Most batches write only their deltas;
        periodically, one compacts the dataset by writing the total.
        """
        existing = (
            [self._since(name, self._last_rewrite()).drop("batch")]
            if self.committed
            else []
        )
        if self.committed % self._rewrite_every:
            return self.write(name, combine(deltas)).unionByName(*existing)
        return self.write(name, combine(*existing, deltas))

    def total(
        self, name: str, deltas: DataFrame, combine: Callable[..., DataFrame]
    ) -> DataFrame:
        """Like `accumulate`, but write the full total in every batch. Intended for small datasets."""
        return self.write(
            name,
            combine(self.latest(name), deltas) if self.committed else combine(deltas),
        )

    def latest(self, name: str) -> DataFrame:
        """Read the latest committed version of a dataset that each batch fully replaces."""
        return self._since(name, self.committed - 1).drop("batch")

    def appended(self, name: str) -> DataFrame:
        """Read all committed batches of an append-only dataset, including the `batch` column."""
        return self._since(name, 0)

    def upserted(
        self, name: str, keys: Sequence[str], predicate: Column | None = None
    ) -> DataFrame:
        """Read a dataset maintained by `upsert`, returning each key's rows from the latest batch that contains it.

        `predicate` filters the scan, and must match either all or none of the rows for a given key.
        """
        base_batch_id = self._last_rewrite()
        df = self._since(name, base_batch_id).filter(
            F.lit(True) if predicate is None else predicate
        )
        if base_batch_id == self.committed - 1:
            return df.drop("batch")
        latest_batches = (
            df.filter(F.col("batch") > base_batch_id)
            .groupBy(*keys)
            .agg(F.max("batch").alias("_newest"))
        )
        current = lookup_join(df, latest_batches, keys, "left").filter(
            F.col("batch") == F.coalesce("_newest", "batch")
        )
        return current.select(df.drop("batch").columns)

    def _last_rewrite(self) -> int:
        return (self.committed - 1) // self._rewrite_every * self._rewrite_every

    def _since(self, name: str, start_batch_id: int) -> DataFrame:
        num_committed = self.committed
        folder = f"{self.root}/{name}"
        if not num_committed:
            raise storage.MissingDatasetError(
                f"No batch has been committed at {self.root}"
            )
        paths = [
            f"{folder}/batch={batch_id}"
            for batch_id in range(start_batch_id, num_committed)
        ]
        return self.spark.read.option("basePath", folder).parquet(*paths)
