"""Word shingling for batches of texts: hashing, circulant MinHash and exact Jaccard similarity.

A text's shingles are its windows of `width` words, after ASCII lowercasing. A shorter text has a single shingle,
and a text without words has none.
"""

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from loanstrata.llm.words import Words

_UNIVERSE_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Process shingles in chunks to bound the matrix size for very long texts.
_CHUNK_SIZE = 2048


def _update_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    mixed = (state ^ values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def _split(words: Words, word_values: np.ndarray, width: int) -> list[np.ndarray]:
    """Return the distinct values at each text's shingle start positions."""
    ends = words.offsets[:-1] + np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_values = (
        np.sort(word_values[start:end])
        for start, end in zip(words.offsets[:-1], ends, strict=True)
    )
    return [
        np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
        for values in sorted_values
    ]


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles."""
    words = Words.of(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.ids]
    hashes = np.zeros_like(word_hashes)
    remaining = words.remaining
    for step in range(width):
        hashes = _update_hash(hashes, np.roll(word_hashes, -step) * (remaining > step))
    return _split(words, hashes, width)


@functools.lru_cache(maxsize=2)
def _permutations(seed: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view whose row `i` maps `i` under each circular shift of the second."""
    rng = np.random.default_rng(seed)
    first, second = (
        rng.permutation(1 << _UNIVERSE_BITS).astype(np.uint32) for _ in range(2)
    )
    return first, sliding_window_view(
        np.concatenate([second, second[: length - 1]]), length
    )


def minhash_signatures(
    hash_sets: list[np.ndarray], length: int, seed: int
) -> np.ndarray:
    """Compute a circulant MinHash signature (Li and Li, 2022) of `length` coordinates for each set of hashes.

    An initial permutation randomizes the set. Coordinate `k` is its minimum under a second permutation, shifted
    circularly by `k`, so all coordinates of an element can be fetched in one contiguous read.
    """
    initial_permutation, shifts = _permutations(seed, length)
    signatures = np.full((len(hash_sets), length), 1 << _UNIVERSE_BITS, np.uint32)
    for signature, hashes in zip(signatures, hash_sets, strict=True):
        indices = initial_permutation[hashes >> np.uint64(64 - _UNIVERSE_BITS)]
        for start in range(0, len(indices), _CHUNK_SIZE):
            np.minimum(
                signature,
                shifts[indices[start : start + _CHUNK_SIZE]].min(axis=0),
                out=signature,
            )
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per band of each signature. Equal coordinates in different bands give different keys."""
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * _HASH_MULTIPLIER
    for coordinates in np.split(
        signatures.astype(np.uint64), signatures.shape[1] // num_bands, axis=1
    ):
        keys = _update_hash(keys, coordinates)
    return keys.view(np.int64)


def group_by_similarity(texts: pa.Array, width: int, threshold_pct: int) -> np.ndarray:
    """Label each text with the lowest text index in its connected component.

    Two texts are linked if their Jaccard similarity is at least `threshold_pct` percent, computed on the shingles
    themselves rather than their hashes. Texts with too few shared shingles are pruned, and intersection sizes for
    the rest come from products of their incidence matrix.
    """
    words = Words.of(pc.ascii_lower(texts))
    shingle_sets = _split(words, words.window_codes(width), width)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    text_ids = np.repeat(np.arange(len(shingle_sets)), sizes)
    is_shared = np.bincount(shingles)[shingles] > 1
    is_candidate = (
        100 * np.bincount(text_ids[is_shared], minlength=len(shingle_sets))
        >= threshold_pct * sizes
    ) & (sizes > 0)
    labels = np.arange(len(shingle_sets))
    candidates = np.flatnonzero(is_candidate)
    if len(candidates) > 1:
        mask = is_shared & is_candidate[text_ids]
        overlaps = _intersection_sizes(
            np.searchsorted(candidates, text_ids[mask]), shingles[mask], len(candidates)
        )
        adjacency = (100 + threshold_pct) * overlaps >= threshold_pct * (
            sizes[candidates, None] + sizes[candidates]
        )
        labels[candidates] = candidates[_label_components(adjacency)]
    return labels


def _intersection_sizes(
    rows: np.ndarray, shingles: np.ndarray, num_texts: int
) -> np.ndarray:
    columns = (np.cumsum(np.bincount(shingles) > 0) - 1)[shingles]
    chunk_ids = columns // _CHUNK_SIZE
    overlaps = np.zeros((num_texts, num_texts), np.int64)
    for entries in np.split(
        np.argsort(chunk_ids, kind="stable"), np.cumsum(np.bincount(chunk_ids))[:-1]
    ):
        incidence = np.zeros((num_texts, _CHUNK_SIZE), np.float32)
        incidence[rows[entries], columns[entries] % _CHUNK_SIZE] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
