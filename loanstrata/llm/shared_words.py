"""Find word spans that a text shares with another text, regardless of their length in bytes.

Word windows are grouped into segments in the same way as byte windows (see `segments`), so equal windows share a key.
Keys found in only one text are pruned, and a segment found in two texts is shared in full. Individual windows are
compared only for keys with several distinct segments, using at most two texts per segment. Word sequences are
compared by their 64-bit digests.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstrata.concurrency import repartition_small_scan
from loanstrata.llm.words import Words
from loanstrata.llm.workers import get_offsets, pieces, release_free_memory
from loanstrata.operators.joins import lookup_join
from loanstrata.sources.storage import materialize

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64((1 << 32) - 1)


def find_shared_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return the word spans covered by windows of `width` words that also occur in another row.

    `texts` has the columns `doc` and `content`; rows with the same `doc` must have the same content.
    The result has `doc`, `start` and an exclusive `end`. Spans may overlap or be duplicated.
    """
    texts = texts.filter(F.length("content") >= width).select(
        "doc", F.col("content").cast("string")
    )
    indexed_texts = repartition_small_scan(texts).withColumn(
        "owner", F.monotonically_increasing_id()
    )
    segments = materialize(_locate_segments(indexed_texts, width), "word-segments")

    owner_aggs = (
        F.min("owner").alias("first"),
        F.max("owner").alias("last"),
        F.count("*").alias("rows"),
    )
    keys = segments.groupBy("key").agg(
        *owner_aggs, (F.min("digest") < F.max("digest")).alias("varies")
    )
    keys = materialize(
        keys.filter("first < last").select("key", "varies", "rows"), "shared-word-keys"
    )
    segments = materialize(
        lookup_join(segments, keys, ["key"], counted="rows").drop("rows"),
        "shared-word-segments",
    )

    distinct_segments = materialize(
        segments.groupBy("key", "digest").agg(*owner_aggs), "different-word-segments"
    )
    segments = materialize(
        lookup_join(segments, distinct_segments, ["key", "digest"], counted="rows"),
        "judged-word-segments",
    )
    segment_spans = segments.filter("first < last").select("doc", "start", "end")

    candidate_segments = segments.filter("varies AND owner IN (first, last)")
    windows = materialize(
        _locate_windows(candidate_segments, texts, width), "word-windows"
    )
    shared_digests = (
        windows.groupBy("key", "digest").agg(*owner_aggs).filter("first < last")
    )
    shared_digests = materialize(
        shared_digests.select("key", "digest", "rows"), "shared-word-windows"
    )
    shared_windows = lookup_join(
        windows, shared_digests, ["key", "digest"], "left_semi", counted="rows"
    )
    return segment_spans.unionByName(
        shared_windows.select("doc", "start", (F.col("start") + width).alias("end"))
    )


def _locate_segments(texts: DataFrame, width: int) -> DataFrame:
    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in pieces(batch["content"])
        ):
            rows, starts, keys, digests, boundaries = _hash_windows(
                chunk["content"], width
            )
            first, last = boundaries[:-1], boundaries[1:] - 1
            # A segment's first and last windows overlap, so together they cover all its words.
            digest = _combine_hashes(
                _combine_hashes(digests[first], np.diff(boundaries).astype(np.uint64)),
                digests[last],
            )
            columns = {
                "start": starts[first],
                "end": starts[last] + width,
                "key": keys[first],
                "digest": digest,
            }
            yield _build_position_batch(chunk, rows[first], columns)
        release_free_memory()

    return texts.mapInArrow(
        extract_segments,
        "doc binary, owner long, start int, end int, key long, digest long",
    )


def _locate_windows(segments: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Return one row per window in the given segments."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in pieces(batch["content"])
        ):
            rows, starts, keys, digests, boundaries = _hash_windows(
                chunk["content"], width
            )
            start_lists = chunk["wanted"]
            requested = (
                np.repeat(
                    np.arange(len(start_lists)) << 32, np.diff(get_offsets(start_lists))
                )
                + start_lists.flatten().to_numpy()
            )
            mask = np.repeat(
                np.isin(
                    (rows[boundaries[:-1]] << 32) + starts[boundaries[:-1]], requested
                ),
                np.diff(boundaries),
            )
            columns = {
                "start": starts[mask],
                "key": keys[mask],
                "digest": digests[mask],
            }
            yield _build_position_batch(chunk, rows[mask], columns)
        release_free_memory()

    segment_starts = segments.groupBy("doc", "owner").agg(
        F.collect_list("start").alias("wanted")
    )
    matched_texts = texts.join(
        materialize(segment_starts, "wanted-word-segments"), "doc"
    )
    return matched_texts.mapInArrow(
        extract_windows, "doc binary, owner long, start int, key long, digest long"
    )


def _build_position_batch(
    texts: pa.RecordBatch, rows: np.ndarray, columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    signed_hashes = {name: columns[name].view(np.int64) for name in ("key", "digest")}
    return pa.record_batch(
        {name: texts[name].take(rows) for name in ("doc", "owner")}
        | columns
        | signed_hashes
    )


def _hash_windows(texts: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """Return each window's text index, start position, key and digest, followed by the segment boundaries.

    Segment `i` consists of the windows `boundaries[i]:boundaries[i + 1]`.
    """
    words = Words.of(texts)
    anchor_width = max(1, width // 3)
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    keys = _extend_windows(
        np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[words.ids],
        1,
        anchor_width,
    )
    digests = _extend_windows(keys, anchor_width, width)
    # Pack the position into the low bits so the minimum carries its own index and ties resolve to the leftmost.
    ranks = (keys & ~_POSITION_MASK) | np.arange(len(keys), dtype=np.uint64)
    minima = _extend_windows(ranks, 1, width - anchor_width + 1, np.minimum)

    valid_starts = np.flatnonzero(words.remaining >= width)
    rows = words.owners[valid_starts]
    anchors = (minima[valid_starts] & _POSITION_MASK).view(np.int64)
    boundaries = np.append(
        np.flatnonzero(np.diff(anchors, prepend=-1) != 0), len(valid_starts)
    )
    return (
        rows,
        (valid_starts - words.offsets[rows]).astype(np.int32),
        keys[anchors],
        digests[valid_starts],
        boundaries,
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    mixed *= _HASH_MULTIPLIER
    return mixed


def _extend_windows(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable = _combine_hashes,
) -> np.ndarray:
    """Combine values for sliding windows of `width` items into values for windows of `target_width` items."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
