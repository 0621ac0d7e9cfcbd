"""Split texts into overlapping segments so that identical windows always get the same key.

A window's *anchor* is the substring, a third of the window long, whose first eight bytes have the smallest hash
(winnowing; Schleimer, Wilkerson and Aiken, 2003). It depends only on the window's bytes. A *segment* is a run of
consecutive windows with the same anchor. Every window belongs to exactly one segment, keyed by the anchor's hash.
"""

import numpy as np
import pyarrow as pa
import xxhash

from loanstrata.llm.workers import flatten_bytes

SEGMENT_SCHEMA = (
    "start int, length int, anchor int, repeats int, key long, digest binary"
)

_GRAM_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64((1 << 24) - 1)
_CHUNK_SIZE = 1 << 15


def count_anchor_positions(width: int) -> int:
    """Return the number of positions in a window where its anchor can start."""
    return width - max(_GRAM_BYTES, width // 3) + 1


def split_segments(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Split texts into segments, returning each segment's source text index and the `SEGMENT_SCHEMA` columns.

    `anchor` is an offset from the segment's start, and `digest` is a hash of its bytes. Periodic text yields
    consecutive identical segments; these are run-length encoded as one row, with the count in `repeats`.
    """
    data, offsets = flatten_bytes(texts)
    changes, anchors = _find_anchor_changes(data, width)
    starts = np.union1d(changes, offsets[offsets < len(data)])
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)) + width - 1, offsets[text_indices + 1]
    )
    starts, ends, text_indices = (
        values[ends - starts >= width] for values in (starts, ends, text_indices)
    )
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]

    content = data.tobytes()
    anchor_bytes = width + 1 - count_anchor_positions(width)
    digests = [
        xxhash.xxh3_128_digest(content[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    digest_array = np.array(digests, "S16")
    is_repeat = (digest_array[1:] == digest_array[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    run_starts = np.flatnonzero(np.concatenate([[True], ~is_repeat])[: len(starts)])
    keys = [
        xxhash.xxh3_64_intdigest(content[anchor : anchor + anchor_bytes])
        for anchor in anchors[run_starts].tolist()
    ]
    return text_indices[run_starts], {
        "start": pa.array((starts - offsets[text_indices])[run_starts], pa.int32()),
        "length": pa.array((ends - starts)[run_starts], pa.int32()),
        "anchor": pa.array((anchors - starts)[run_starts], pa.int32()),
        "repeats": pa.array(np.diff(run_starts, append=len(starts)), pa.int32()),
        "key": pa.array(np.array(keys, np.uint64).view(np.int64)),
        "digest": pa.array(digests, pa.binary()).take(run_starts),
    }


def _find_anchor_changes(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of windows whose anchor differs from the previous window's, and those anchors' offsets."""
    num_positions = count_anchor_positions(width)
    num_windows = len(data) - width + 1
    results = [np.zeros((2, 0), np.int64)]
    prev_anchor = -1
    for chunk_start in range(0, num_windows, _CHUNK_SIZE):
        num_grams = min(_CHUNK_SIZE, num_windows - chunk_start) + num_positions - 1
        grams = np.ndarray(num_grams, "<u8", data, chunk_start, (1,))
        # Pack the position into the low bits so the minimum also gives the argmin, with ties going to the leftmost.
        minima = (grams * _HASH_MULTIPLIER & ~_POSITION_MASK) | np.arange(
            num_grams, dtype=np.uint64
        )
        covered = 1
        while covered < num_positions:
            step = min(covered, num_positions - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        anchors = (minima & _POSITION_MASK).view(np.int64) + chunk_start
        changes = np.flatnonzero(np.diff(anchors, prepend=prev_anchor) != 0)
        results.append(np.stack([changes + chunk_start, anchors[changes]]))
        prev_anchor = anchors[-1]
    return tuple(np.concatenate(results, axis=1))
