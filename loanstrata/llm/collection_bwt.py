"""Column-wise suffix array construction for a collection of short strings.

Implements Bauer, Cox and Rosone (2013), with the longest common prefix (LCP) array of Cox, Garofalo, Rosone and
Sciortino (2016). Each pass inserts one more symbol of every string, right to left, into the collection's
Burrows-Wheeler transform (BWT). It reads the previous pass's arrays sequentially from one file and writes the
extended arrays to another.

The cost is quadratic in the string length in symbols, so each symbol packs eight bytes. The strings must therefore
be aligned: duplicate windows are found when they are at the same offset from their strings' anchors.
"""

from collections.abc import Sequence
from typing import BinaryIO, NamedTuple

import numpy as np

SYMBOL_BYTES = 8


class SuffixIndex(NamedTuple):
    """For each suffix in sorted order: its preceding symbol, its LCP with the previous suffix, and its start offset."""

    bwt: np.ndarray
    lcp: np.ndarray
    starts: np.ndarray

    def write(self, file: BinaryIO) -> None:
        file.seek(0)
        for array in self:
            file.write(array.data)

    @classmethod
    def read(
        cls, file: BinaryIO, num_rows: int, dtypes: Sequence[np.dtype]
    ) -> "SuffixIndex":
        file.seek(0)
        return cls(
            *(
                np.frombuffer(file.read(num_rows * dtype.itemsize), dtype)
                for dtype in dtypes
            )
        )


def build_index(text: np.ndarray, files: tuple[BinaryIO, BinaryIO]) -> SuffixIndex:
    """Build the suffix index of `text`, which has a 0 before and after each string. Empty suffixes sort first."""
    separators = np.flatnonzero(text == 0)
    ends = separators[1:].astype(np.int32)
    max_length = int(np.diff(separators).max()) - 1
    index = SuffixIndex(
        text[ends - 1], np.zeros(len(ends), np.min_scalar_type(max_length)), ends
    )
    dtypes = [array.dtype for array in index]
    is_latest = np.ones(len(ends), bool)
    index.write(files[0])
    for column in range(max_length):
        index = SuffixIndex.read(files[column % 2], len(is_latest), dtypes)
        index, is_latest = _insert_column(index, is_latest, text, len(ends))
        index.write(files[1 - column % 2])
    return SuffixIndex.read(files[max_length % 2], len(is_latest), dtypes)


def _insert_column(
    index: SuffixIndex, is_latest: np.ndarray, text: np.ndarray, num_strings: int
) -> tuple[SuffixIndex, np.ndarray]:
    """Extend each string's latest suffix by one symbol. Return the new index and a mask of the inserted rows."""
    bwt, lcp, starts = index
    # LF mapping: row `sources[i]`, extended by its BWT symbol, becomes row `num_strings + i` of the new index.
    sources = np.argsort(bwt, kind="stable")[len(bwt) - np.count_nonzero(bwt) :]
    is_inserted = is_latest[sources]
    new_starts = starts[sources[is_inserted]] - 1
    is_new = np.concatenate([np.zeros(num_strings, bool), is_inserted])
    is_old = ~is_new

    def merge(old: np.ndarray, new: np.ndarray | int) -> np.ndarray:
        merged = np.empty(len(is_new), old.dtype)
        merged[is_old], merged[is_new] = old, new
        return merged

    # Only an inserted row and the row after it get a new predecessor. If a row and its predecessor start with the
    # same symbol, their LCP is 1 plus the LCP of their source rows, which is the range minimum between those rows.
    changed_rows = np.flatnonzero(is_inserted[1:] | is_inserted[:-1]) + 1
    prev_src = sources[changed_rows - 1]
    curr_src = sources[changed_rows]
    pair_lcp = (bwt[prev_src] == bwt[curr_src]).astype(lcp.dtype)
    to_extend = np.flatnonzero(
        (pair_lcp > 0)
        & (text[starts[prev_src]] == text[starts[curr_src]])
        & (prev_src >= num_strings)
    )
    to_extend = to_extend[np.argsort(-prev_src[to_extend])]
    ranges = np.column_stack([prev_src[to_extend] + 1, curr_src[to_extend] + 1]).ravel()
    pair_lcp[to_extend] += np.minimum.reduceat(np.append(lcp, lcp[:1]), ranges)[::2]
    new_lcp = merge(lcp, 0)
    new_lcp[num_strings + changed_rows] = pair_lcp
    return (
        SuffixIndex(
            merge(bwt, text[new_starts - 1]), new_lcp, merge(starts, new_starts)
        ),
        is_new,
    )


def find_repeated_spans(
    strings: Sequence[bytes],
    anchors: np.ndarray,
    counts: np.ndarray,
    width: int,
    files: tuple[BinaryIO, BinaryIO],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the spans covered by `width`-byte windows that occur at least twice, as (string index, start, end).

    String `i` counts as `counts[i]` occurrences. It is padded so that byte `anchors[i]` is on a symbol boundary.
    """
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    padding = -anchors % SYMBOL_BYTES
    separators = np.concatenate(
        [[0], np.cumsum(1 - (padding + lengths) // -SYMBOL_BYTES)]
    )
    offsets = (separators[:-1] + 1) * SYMBOL_BYTES + padding
    buffer = bytearray((separators[-1] + 1) * SYMBOL_BYTES)
    weights = np.zeros(len(buffer), np.uint8)
    for string, offset, count in zip(
        strings, offsets.tolist(), counts.tolist(), strict=True
    ):
        buffer[offset : offset + len(string)] = string
        weights[offset : offset + len(string) - width + 1] = min(count, 2)

    symbols = np.frombuffer(buffer, ">u8").astype(np.uint64)
    alphabet, ranks = np.unique(symbols, return_inverse=True)
    text = (ranks + 1).astype(np.min_scalar_type(len(alphabet)))
    text[separators] = 0
    is_repeated = _mark_repeated_windows(
        build_index(text, files), symbols, weights, width
    )

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    string_ids = np.searchsorted(offsets, run_starts, "right") - 1
    return (
        string_ids,
        run_starts - offsets[string_ids],
        run_ends - 1 + width - offsets[string_ids],
    )


def _mark_repeated_windows(
    index: SuffixIndex, symbols: np.ndarray, weights: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the bytes where a repeated window starts. `weights` counts the windows starting at each byte.

    Two windows that each start `shift` bytes before a suffix are equal if and only if both suffixes are in the same
    run of rows sharing the remaining bytes, and their preceding symbols end in the same `shift` bytes.
    """
    starts = index.starts.astype(np.int64)
    lcp = index.lcp.astype(np.int64)
    mismatch_bits = symbols[starts + lcp] ^ symbols[np.roll(starts, 1) + lcp]
    byte_limits = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    lcp_bytes = SYMBOL_BYTES * (lcp + 1) - np.searchsorted(
        byte_limits, mismatch_bits, "right"
    )
    is_repeated = np.zeros(len(weights), bool)
    for shift, limit in enumerate(byte_limits):
        rows = np.flatnonzero(weights[starts * SYMBOL_BYTES - shift])
        run_ids = np.cumsum(lcp_bytes < width - shift)[rows]
        prefixes = symbols[starts[rows] - 1] % limit
        order = np.lexsort((prefixes, run_ids))
        run_ids = run_ids[order]
        prefixes = prefixes[order]
        window_starts = starts[rows[order]] * SYMBOL_BYTES - shift
        group_ids = np.cumsum(
            (run_ids != np.roll(run_ids, 1)) | (prefixes != np.roll(prefixes, 1))
        )
        is_repeated[window_starts] = (
            np.bincount(group_ids, weights[window_starts])[group_ids] > 1
        )
    return is_repeated
