"""Exact substring deduplication: remove every passage that repeats in a corpus, using sharded suffix arrays.

1. Split texts into segments such that identical windows share a key (`segments`). Keys that occur once cannot have
   duplicates. Only one copy of each distinct segment is fetched from the texts, along with its occurrence count.
2. Partition segments by key into shards of bounded size. Each shard is indexed column by column
   (`collection_bwt`), and its common prefixes identify the duplicate windows.
3. Split skewed keys, which have too many distinct segments (e.g. at the boundary of a very common passage). Their
   segments become subsegments with fewer windows, which share more bytes and so get more selective keys.
4. Map each segment's duplicate spans to all of its occurrences and remove them from the texts.

Every window is evaluated against the original input. Identical segments are matched by 128-bit digest.
"""

import io
import math
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstrata.concurrency import repartition_small_scan
from loanstrata.llm import collection_bwt
from loanstrata.llm.rows import pack_row, row_key, unpack_row
from loanstrata.llm.segments import (
    SEGMENT_SCHEMA,
    count_anchor_positions,
    split_segments,
)
from loanstrata.llm.shared_words import find_shared_spans
from loanstrata.llm.workers import get_offsets, pieces, ship_library
from loanstrata.operators.joins import lookup_join
from loanstrata.sources import storage
from loanstrata.sources.storage import materialize

_SPLIT_WAYS = 6


@dataclass(frozen=True)
class RepeatSettings:
    """`min_bytes` is the minimum passage length to remove; `report_words`, if set, is the minimum length to report.

    The other settings limit per-task memory and never affect the result.
    """

    min_bytes: int = 400
    shard_bytes: int = 1 << 19
    key_segments: int = 4096
    report_words: int | None = None

    def __post_init__(self) -> None:
        if self.min_bytes < collection_bwt.SYMBOL_BYTES:
            raise ValueError(
                f"min_bytes must be at least {collection_bwt.SYMBOL_BYTES}"
            )
        if self.report_words is not None and self.report_words < 1:
            raise ValueError("report_words must be at least 1")


def remove_repeats(
    docs: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `removed_spans` and `kept_bytes` to every row.

    A UTF-8 byte is removed if it falls in a window of `min_bytes` that also occurs at another position, in the
    same text or another. All occurrences are removed, so duplicate rows lose their text in every copy. Spans are
    the maximal removed ranges, as `start` and exclusive `end`. `kept_bytes` is binary because a span can end
    mid-character. Null texts and texts shorter than a window have nothing removed. Ids may be null or duplicated.

    A passage of many short words can be shorter than `min_bytes`. Setting `report_words` also adds `shared_spans`:
    the maximal zero-based word ranges covered by windows of that many words that also occur in another row. Words
    are split on any ASCII whitespace. These spans are also computed on the original input, and are only reported.
    """
    ship_library(docs.sparkSession)
    content = F.coalesce(F.col("row")[text_column].cast("binary"), F.lit(b""))
    rows = pack_row(docs, doc=row_key(id_column, text_column))
    texts = rows.select("doc", content.alias("content"))

    locations = materialize(
        _locate_segments(repartition_small_scan(texts), settings.min_bytes), "segments"
    )
    key_counts = locations.groupBy("key").agg(
        F.sum("repeats").alias("copies"), F.count("*").alias("rows")
    )
    shared_keys = materialize(
        key_counts.filter("copies > 1").drop("copies"), "shared-keys"
    )
    locations = materialize(
        lookup_join(locations, shared_keys, ["key"], "left_semi", counted="rows"),
        "shared-segments",
    )

    segments = materialize(_fetch_distinct_segments(locations, texts), "segment-bytes")
    runs = materialize(
        _find_repeated_spans(
            segments, count_anchor_positions(settings.min_bytes), settings
        ),
        "runs",
    )
    stride = F.col("length") - settings.min_bytes + 1
    start = F.col("start") + F.col("run_start")
    end = F.col("start") + F.col("run_end") + (F.col("repeats") - 1) * stride
    doc_runs = (
        lookup_join(locations, runs, ["digest"])
        .groupBy("doc")
        .agg(F.collect_list(F.array(start, end)).alias("runs"))
    )
    spans = materialize(
        doc_runs.select("doc", _merge_spans(F.flatten("runs")).alias("edges")), "spans"
    )

    empty_bounds = F.array().cast("array<int>")
    annotated = rows.join(spans, "doc", "left").withColumn(
        "edges", F.coalesce("edges", empty_bounds)
    )
    new_columns = {
        "removed_spans": _bounds_to_spans(F.col("edges")),
        "kept_bytes": _remove_spans(content, F.col("edges")),
    }
    if settings.report_words:
        shared_bounds = _find_shared_span_bounds(texts, settings.report_words)
        annotated = annotated.join(shared_bounds, "doc", "left").withColumn(
            "shared", F.coalesce("shared", empty_bounds)
        )
        new_columns["shared_spans"] = _bounds_to_spans(F.col("shared"))
    return unpack_row(annotated, new_columns)


def _find_shared_span_bounds(texts: DataFrame, width: int) -> DataFrame:
    doc_runs = (
        find_shared_spans(texts, width)
        .groupBy("doc")
        .agg(F.collect_set(F.array("start", "end")).alias("runs"))
    )
    return materialize(
        doc_runs.select("doc", _merge_spans(F.flatten("runs")).alias("shared")),
        "shared-spans",
    )


def _locate_segments(texts: DataFrame, width: int) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(batch["content"]):
                text_indices, columns = split_segments(batch["content"][chunk], width)
                yield pa.record_batch(
                    {"doc": batch["doc"][chunk].take(text_indices), **columns}
                )

    return texts.filter(F.length("content") >= width).mapInArrow(
        segment_batches, f"doc binary, {SEGMENT_SCHEMA}"
    )


def _fetch_distinct_segments(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with its `bytes` and occurrence count (`copies`)."""
    distinct_segments = locations.groupBy("digest", "key", "anchor", "length").agg(
        F.sum("repeats").alias("copies"), F.min(F.struct("doc", "start")).alias("first")
    )
    request = F.struct("first.start", "length", "digest", "key", "anchor", "copies")
    doc_requests = distinct_segments.groupBy("first.doc").agg(
        F.sort_array(F.collect_list(request)).alias("wanted")
    )

    def extract_segments(content: Column) -> Column:
        return F.transform(
            "wanted",
            lambda x: x.withField("bytes", content.substr(x.start + 1, x.length)),
        )

    fetched = texts.join(doc_requests, "doc").select(
        F.inline(F.transform(F.array("content"), extract_segments)[0])
    )
    return fetched.drop("start", "length")


def _find_repeated_spans(
    segments: DataFrame, max_windows: int, settings: RepeatSettings
) -> DataFrame:
    """Find duplicate spans (`digest`, `run_start`, `run_end`) in distinct segments of up to `max_windows` windows."""
    skewed_keys = (
        segments.groupBy("key").count().filter(F.col("count") > settings.key_segments)
    )
    if (
        max_windows == 1
        or (skewed_keys := materialize(skewed_keys, "crowded-keys")).isEmpty()
    ):
        return _find_spans_by_shard(segments, settings)

    max_windows = math.ceil(max_windows / _SPLIT_WAYS)
    unskewed, skewed = (
        lookup_join(segments, skewed_keys, ["key"], how, "count")
        for how in ("left_anti", "left_semi")
    )
    subsegments = materialize(
        _split(skewed, max_windows, settings.min_bytes), "segment-pieces"
    )
    deduped = subsegments.groupBy("digest", "key", "anchor", "bytes").agg(
        F.sum("copies").alias("copies")
    )
    runs = materialize(
        _find_repeated_spans(
            materialize(deduped, "piece-bytes"), max_windows, settings
        ),
        "piece-runs",
    )
    parent_runs = lookup_join(
        subsegments.select("parent", "start", "digest"), runs, ["digest"]
    ).selectExpr(
        "parent AS digest",
        "start + run_start AS run_start",
        "start + run_end AS run_end",
    )
    return _find_spans_by_shard(unskewed, settings).unionByName(parent_runs)


def _split(segments: DataFrame, stride: int, width: int) -> DataFrame:
    """Split segments every `stride` windows from the anchor, keying each subsegment on the bytes those windows share."""
    anchor = F.col("anchor")
    last_window = F.length("bytes") - width
    steps = F.sequence(
        F.floor((anchor - last_window) / stride).cast("int"),
        F.floor(anchor / stride).cast("int"),
    )
    key_start = anchor - F.col("step") * stride
    start = F.greatest(key_start - stride + 1, F.lit(0))
    subsegment = F.substring(
        "bytes", start + 1, F.least(key_start, last_window) - start + width
    )
    return segments.withColumn("step", F.explode(steps)).select(
        F.col("digest").alias("parent"),
        start.alias("start"),
        F.unhex(F.md5(subsegment)).alias("digest"),
        F.xxhash64(
            "step", F.substring("bytes", key_start + 1, F.lit(width - stride + 1))
        ).alias("key"),
        (anchor - start).alias("anchor"),
        subsegment.alias("bytes"),
        "copies",
    )


def _find_spans_by_shard(segments: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Find duplicate spans by indexing each shard of segments independently.

    Indexing passes spill to anonymous temp files in the shared scratch folder, which are deleted when the task ends.
    If that folder is not on a mounted file system, in-memory buffers are used to avoid a network request per pass.
    """
    spark = segments.sparkSession
    width = settings.min_bytes
    scheme, _, scratch_dir = storage.qualify_path(
        spark, storage.create_scratch_folder(spark, "passes")
    ).partition(":")

    def open_spill_file() -> BinaryIO:
        return (
            tempfile.TemporaryFile(dir=scratch_dir)
            if scheme == "file"
            else io.BytesIO()
        )

    def index_shard(shard: pa.Table) -> pa.Table:
        strings = shard["bytes"].to_numpy()
        anchors = shard["anchor"].to_numpy()
        copies = shard["copies"].to_numpy()
        with open_spill_file() as even_file, open_spill_file() as odd_file:
            indices, starts, ends = collection_bwt.find_repeated_spans(
                strings, anchors, copies, width, (even_file, odd_file)
            )
        digests = shard["digest"].take(indices)
        return pa.table(
            {
                "digest": digests,
                "run_start": starts.astype(np.int32),
                "run_end": ends.astype(np.int32),
            }
        )

    avg_segment_bytes = width + count_anchor_positions(width) // 2
    shard_id = F.pmod(
        "key", F.lit(1 + segments.count() * avg_segment_bytes // settings.shard_bytes)
    )
    shards = segments.withColumn("shard", shard_id).drop("key").groupBy("shard")
    return shards.applyInArrow(index_shard, "digest binary, run_start int, run_end int")


def _merge_spans(runs: Column) -> Column:
    """Merge overlapping or adjacent spans. Input and output are flat arrays: [start, end, start, end, ...]."""

    def merge_batch(span_lists: pa.Array) -> pa.Array:
        # Put the row index in the upper bits so that spans from different rows never merge.
        row_prefixes = np.repeat(
            np.arange(len(span_lists)) << 32, np.diff(get_offsets(span_lists))
        )
        starts, ends = np.sort(
            (row_prefixes + span_lists.flatten().to_numpy()).reshape(-1, 2), axis=0
        ).T
        gaps = np.flatnonzero(starts[1:] > ends[:-1])
        bounds = np.sort(
            np.concatenate([starts[:1], ends[gaps], starts[gaps + 1], ends[-1:]])
        )
        offsets = np.searchsorted(bounds, np.arange(len(span_lists) + 1) << 32)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), bounds.astype(np.int32)
        )

    return F.arrow_udf(merge_batch, "array<int>")(runs)


def _bounds_to_spans(bounds: Column) -> Column:
    starts = F.filter(bounds, lambda _, i: i % 2 == 0)
    return F.transform(
        starts,
        lambda start, i: F.struct(start.alias("start"), bounds[2 * i + 1].alias("end")),
    )


def _remove_spans(content: Column, bounds: Column) -> Column:
    """Return the bytes outside the spans. Casts between binary and string are lossless, even for invalid UTF-8."""

    def concat_gaps(data: Column) -> Column:
        def extract_gap(index: Column) -> Column:
            start = F.coalesce(F.get(bounds, index - 1), F.lit(0))
            return data.substr(
                start + 1, F.coalesce(F.get(bounds, index), F.length(data)) - start
            ).cast("string")

        return F.array_join(
            F.transform(F.sequence(F.lit(0), F.size(bounds), F.lit(2)), extract_gap), ""
        ).cast("binary")

    return F.transform(F.array(content), concat_gaps)[0]
