"""Shared infrastructure for streaming jobs: the source, checkpointing and exactly-once output."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanstrata.schema import FEED_SCHEMA
from loanstrata.session import is_local, with_defaults
from loanstrata.sources.batches import BatchStore
from loanstrata.sources.storage import escape_glob

_STATE_STORE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that keep state on disk. State partitions are never coalesced, so local mode uses one per core."""
    settings = {
        _STATE_STORE_PROVIDER_SETTING: _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Otherwise each state store preallocates megabytes of disk, however little data it holds.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
        # Tracking the state row count for progress reports costs a lookup before every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if (
        spark.conf.get(_STATE_STORE_PROVIDER_SETTING, _ROCKSDB_PROVIDER)
        == _ROCKSDB_PROVIDER
    ):
        # With this format, a stream-stream join needs one state store per partition instead of four.
        settings["spark.sql.streaming.join.stateFormatVersion"] = "3"
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


def read_feed_stream(
    spark: SparkSession, path: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Stream messages from a single Parquet file or a folder of incoming Parquet files."""
    parent, slash, name = escape_glob(path.rstrip("/")).rpartition("/")
    # The file source accepts a single file only as a glob pattern, hence the braces.
    pattern = f"{parent}{slash}{{{name}}}"
    # By default, Spark ignores files that are more than a week older than the newest one.
    reader = spark.readStream.schema(FEED_SCHEMA).options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(pattern)


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each key.

    Streaming `dropDuplicates` shuffles all duplicates of a key to one task. A first pass salted with the
    input partition ID leaves at most one row per key and partition, however often a message was sent.
    """
    salted = stream.withColumn("_salt", F.spark_partition_id())
    return (
        salted.dropDuplicates([*keys, "_salt"]).drop("_salt").dropDuplicates(list(keys))
    )


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and output in one folder, and resumes from there on restart."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, feed: DataFrame) -> DataFrame:
        """Build the streaming plan from the feed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last committed batch."""

    @abstractmethod
    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        """Configure the sink for the transformed stream."""

    def start(
        self, feed: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a `trigger_interval` such as "1 minute", or else process the available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self._sink(self.transform(feed)).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        # A streaming query copies the session settings at startup, so they can be restored afterwards.
        with with_defaults(feed.sparkSession, _stream_settings(feed.sparkSession)):
            return writer.trigger(**trigger).start()

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available data and return the stored result."""
        self.start(feed).awaitTermination()
        return self.read()


class ParquetAppendJob(StreamJob):
    """Appends rows to a Parquet table. The sink's metadata log hides files from uncommitted batches."""

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/table")


class BatchStoreJob(StreamJob):
    """Applies each micro-batch's new or changed rows to the datasets of a `BatchStore`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.store = BatchStore(spark, f"{folder}/tables")

    @abstractmethod
    def write_batch(self, batch_df: DataFrame) -> None:
        """Write the pending batch's datasets."""

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.outputMode("update").foreachBatch(self._on_batch)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        committed_count = self.store.committed
        if batch_id == committed_count:
            self.write_batch(batch_df)
            self.store.commit()
        elif batch_id == committed_count - 1:
            # The job stopped between the store's commit and Spark's, so replay the batch only to update Spark's state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            raise RuntimeError(
                f"The checkpoint in {self.folder} is at batch {batch_id}, but its tables at {committed_count}"
            )
