"""A cache of token ids for recently seen words, backed by fixed-size arrays.

A dictionary of Python objects takes about 200 bytes per word and fragments the heap, so its memory is never returned
to the executor. This cache takes 48 bytes per word and vectorizes lookups across a batch.
"""

import itertools
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from loanstrata.llm.workers import flatten_bytes

_KEY_BYTES, _SLOT_IDS = 24, 12
# One odd multiplier for every eight bytes of a key.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


class WordCache:
    """A direct-mapped cache in front of `encode_word`, whose token ids must be less than `vocab_size`.

    Each slot stores the word itself, so hash collisions cannot cause false hits. Words with too many bytes or token
    ids for a slot are encoded on every lookup. The number of slots affects performance only, never results.
    """

    def __init__(
        self,
        encode_word: Callable[[str], Sequence[int]],
        vocab_size: int,
        slot_bits: int = 19,
    ) -> None:
        self._encode_word = encode_word
        self._id_type = np.min_scalar_type(vocab_size)
        self._slot_bits = slot_bits
        self.clear()

    def clear(self) -> None:
        """Evict all entries. Empty slots use no memory until they are written to."""
        self._keys = np.zeros((1 << self._slot_bits, len(_HASH_MULTIPLIERS)), np.uint64)
        self._ids = np.zeros((1 << self._slot_bits, _SLOT_IDS), self._id_type)

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must not be null or empty."""
        keys, key_fits = _pad_sequences(*flatten_bytes(words), _KEY_BYTES)
        keys = keys.view(np.uint64)
        slots = (
            (keys ^ (keys >> np.uint64(29))) @ _HASH_MULTIPLIERS
            >> np.uint64(64 - self._slot_bits)
        ).astype(np.intp)
        is_hit = (self._keys[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        cached = self._ids[slots[hits]]

        encoded = list(map(self._encode_word, words.take(misses).to_pylist()))
        miss_offsets = np.cumsum([0, *map(len, encoded)])
        miss_ids = np.fromiter(
            itertools.chain.from_iterable(encoded), self._id_type, miss_offsets[-1]
        )
        entries, ids_fit = _pad_sequences(miss_ids, miss_offsets, _SLOT_IDS)
        cacheable = np.flatnonzero(ids_fit & key_fits[misses])
        # When words collide on a slot, insert only one so that the key and token ids stay consistent.
        write_slots, first = np.unique(slots[misses[cacheable]], return_index=True)
        self._keys[write_slots], self._ids[write_slots] = (
            keys[misses[cacheable[first]]],
            entries[cacheable[first]],
        )

        ids = np.concatenate(
            [cached[np.arange(_SLOT_IDS) < cached[:, -1:]], miss_ids], dtype=np.int32
        )
        offsets = np.cumsum(
            np.concatenate([[0], cached[:, -1], np.diff(miss_offsets)]), dtype=np.int32
        )
        result_indices = (
            np.where(is_hit, np.cumsum(is_hit), len(hits) + np.cumsum(~is_hit)) - 1
        )
        return pa.ListArray.from_arrays(offsets, ids).take(result_indices)


def _pad_sequences(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequences as zero-padded rows of `width`, and a mask of the sequences that fit.

    The last element of a row stores the sequence length. Oversized sequences store `width` instead, so their rows
    never equal the row of a sequence that fits.
    """
    lengths = np.diff(offsets)
    rows = sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]]
    rows *= np.arange(width) < lengths[:, None]
    rows[:, -1] = np.minimum(lengths, width)
    return rows, lengths < width
