"""Folder and dataset I/O for any Hadoop-compatible file system."""

import functools
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanstrata.session import (
    SKEW_JOIN_SETTINGS,
    SHUFFLE_CLEANUP_SETTINGS,
    WIDE_ROW_SETTINGS,
    is_local,
    with_defaults,
)

# A Parquet page is the smallest unit that a filtered scan can read from a sorted dataset.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SUCCESS_MARKER = "_SUCCESS"
_DRAFT_SUFFIX = ".draft"
_OUTGOING_SUFFIX = ".outgoing"


class MissingDatasetError(FileNotFoundError):
    """Raised when a source or stored layer is missing, or its last write did not complete."""


@dataclass(frozen=True)
class FileEntry:
    """The full path, base name and size in bytes of a file or folder."""

    path: str
    name: str
    size: int
    is_file: bool


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List the non-hidden files and folders directly under `path`, or `path` itself if it is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = []
    for status in fs.listStatus(hadoop_path):
        entry_path = status.getPath()
        name = entry_path.getName()
        if not name.startswith(("_", ".")):
            is_file = status.isFile()
            size = (
                status.getLen()
                if is_file
                else fs.getContentSummary(entry_path).getLength()
            )
            entries.append(FileEntry(entry_path.toString(), name, size, is_file))
    return entries


def count_entries(spark: SparkSession, path: str) -> int:
    """The number of files and folders directly under `path`; 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(content)


def write_dataset(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Snappy-compressed Parquet dataset and return a DataFrame that reads from it."""
    with with_defaults(df.sparkSession, WIDE_ROW_SETTINGS | SKEW_JOIN_SETTINGS):
        df.write.parquet(path, mode="overwrite", compression="snappy")
    return read_with_schema_of(df, path)


def read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read the Parquet dataset at `path`, which must have the same schema as `df`."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def replacing(spark: SparkSession, paths: Iterable[str]) -> Iterator[dict[str, str]]:
    """Yield a staging path for each dataset, and swap the staged and current versions if the block succeeds.

    An interrupted or failed write therefore leaves every dataset unchanged. After the swap, the previous version
    stays at the staging path until the next run overwrites it.
    """
    staging_paths = {path: path + _DRAFT_SUFFIX for path in paths}
    for path, staging_path in staging_paths.items():
        _move_if_present(
            spark,
            path + _OUTGOING_SUFFIX,
            staging_path if exists(spark, path) else path,
        )
    yield staging_paths
    for path, staging_path in staging_paths.items():
        _require_complete(spark, staging_path, "draft")
        _move_if_present(spark, path, path + _OUTGOING_SUFFIX)
        _move_if_present(spark, staging_path, path)
        _move_if_present(spark, path + _OUTGOING_SUFFIX, staging_path)


def _move_if_present(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if fs.exists(hadoop_path) and not fs.rename(
        hadoop_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"Could not move {source} to {target}")


def publish(df: DataFrame, path: str) -> DataFrame:
    """Like `write_dataset`, but the old dataset stays in place until the new one is complete."""
    with replacing(df.sparkSession, [path]) as staging_paths:
        write_dataset(df, staging_paths[path])
    return read_with_schema_of(df, path)


def write_records(df: DataFrame, path: str) -> None:
    """Overwrite a JSON Lines dataset. Intended for small records that should be human-readable."""
    df.write.options(ignoreNullFields=False, timeZone="UTC").json(
        path, mode="overwrite"
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has the `_SUCCESS` marker of a completed write."""
    return exists(spark, f"{path}/{_SUCCESS_MARKER}")


def _require_complete(spark: SparkSession, path: str, description: str) -> None:
    if not is_complete(spark, path):
        raise MissingDatasetError(
            f"No complete {description} at {path}; run the job that writes it first"
        )


def read_dataset(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read the output of `write_dataset`, raising `MissingDatasetError` if it is missing or incomplete."""
    _require_complete(spark, path, description)
    return spark.read.parquet(path)


def read_records(
    spark: SparkSession, path: str, schema: str, description: str
) -> DataFrame:
    """Read the output of `write_records`, raising `MissingDatasetError` if it is missing or incomplete."""
    _require_complete(spark, path, description)
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A path that no run has used, in the shared folder that `spark.checkpoint.dir` names.

    Only a local session may leave that setting out, because only there every task sees the same
    temporary folder.
    """
    shared_dir = (
        spark.conf.get(_CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {_CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = _create_local_temp_folder()
    return f"{shared_dir.rstrip('/')}/loanstrata/{label}-{uuid.uuid4().hex}"


@functools.cache
def _create_local_temp_folder() -> str:
    return "file:" + tempfile.mkdtemp(prefix="loanstrata-")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a `new_work_folder` for intermediate results. It is deleted when the application exits."""
    path = new_work_folder(spark, label)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to shared storage and read it back, so it is computed only once.

    The copy survives executor loss. Spark also knows its actual size, and so broadcasts it in a join
    only if it is below `spark.sql.autoBroadcastJoinThreshold`.
    """
    with with_defaults(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return write_dataset(df, create_scratch_folder(df.sparkSession, label))


def materialize_partitions(
    df: DataFrame, partition_key: str, values: Sequence[str]
) -> dict[str, DataFrame]:
    """Like `materialize`, but return one DataFrame, with its own size statistics, per partition value.

    The `values` must not need escaping in a partition path.
    """
    spark = df.sparkSession
    schema = df.drop(partition_key).schema
    folder = create_scratch_folder(spark, partition_key)
    df.write.parquet(folder, mode="overwrite", partitionBy=partition_key)
    paths = {value: f"{folder}/{partition_key}={value}" for value in values}
    return {
        value: (
            spark.read.schema(schema).parquet(path)
            if exists(spark, path)
            else df.drop(partition_key).limit(0)
        )
        for value, path in paths.items()
    }
