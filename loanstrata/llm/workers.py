"""Utilities for running Python on executors over Arrow data in bounded-size chunks."""

import gc
import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from loanstrata.sources import storage

# Chunks of this many bytes keep intermediate arrays small and mostly within the CPU cache.
_CHUNK_SIZE = 1 << 18
# Much longer than the gap between consecutive tasks of a stage.
_IDLE_SECONDS = 1.5

_shipped: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    if spark.sparkContext in _shipped:
        return
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.write(module, module.relative_to(package_dir.parent))
    scratch_dir = storage.create_scratch_folder(spark, package_dir.name)
    path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
    storage.create_file(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(storage.qualify_path(spark, path))
    _shipped.add(spark.sparkContext)


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list in the underlying buffer, followed by the final end offset."""
    checks = (
        pa.types.is_large_string,
        pa.types.is_large_binary,
        pa.types.is_large_list,
    )
    dtype = np.int64 if any(check(values.type) for check in checks) else np.int32
    return np.frombuffer(values.buffers()[1], dtype, values.offset + len(values) + 1)[
        values.offset :
    ].astype(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and their offsets into it."""
    offsets = get_offsets(texts)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pieces(values: pa.Array) -> Iterator[slice]:
    """Yield slices that split a string or list array into chunks of about `_CHUNK_SIZE` bytes or elements.

    A value larger than that gets its own chunk.
    """
    offsets, start = get_offsets(values), 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + _CHUNK_SIZE, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def release_free_memory() -> None:
    """Release unused memory held by the Arrow memory pools.

    Python workers outlive their tasks, and their memory counts against the executor's limit.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class IdleCleanup:
    """Context manager that wraps each use of a worker's cache and clears the cache after an idle timeout."""

    def __init__(
        self, clear_cache: Callable[[], None], seconds: float = _IDLE_SECONDS
    ) -> None:
        self._empty, self._seconds = clear_cache, seconds
        self._timer: threading.Timer | None = None

    def __enter__(self) -> None:
        if self._timer:
            self._timer.cancel()
            self._timer.join()

    def __exit__(self, *exc_info) -> None:
        self._timer = threading.Timer(self._seconds, self._clean)
        self._timer.daemon = True
        self._timer.start()

    def _clean(self) -> None:
        self._empty()
        # A full collection also clears Python's free lists, whose scattered entries keep whole arenas allocated.
        gc.collect()
        release_free_memory()


def chunked_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to bounded-size chunks of a string or list column."""
    ship_library(spark)

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in pieces(batch):
                yield func(batch[chunk])
        release_free_memory()

    return F.arrow_udf(apply_in_chunks, return_type)
