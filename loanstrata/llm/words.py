"""Array-based representation of the words in a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as dense integer codes starting at 0."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text `i` consists of the vocabulary entries `ids[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. Texts must not be null."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(pa.array(is_word)).dictionary_encode()
        offsets = np.concatenate([[0], np.cumsum(is_word)])[
            token_lists.offsets.to_numpy()
        ]
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.ids))

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(
            np.concatenate([[0], np.cumsum(word_values, dtype=np.int64)])[self.offsets]
        )

    def window_codes(self, width: int, per_text: bool = False) -> np.ndarray:
        """Return a dense code for the window of `width` words starting at each word.

        Codes are equal if and only if the windows are. Windows are truncated at the end of their text.
        With `per_text`, windows from different texts always get different codes.
        """
        base = len(self.vocabulary) + 1
        remaining = self.remaining
        codes, upper_bound = (
            (self.owners, len(self.counts))
            if per_text
            else (np.zeros_like(self.ids), 1)
        )
        for step in range(width):
            if upper_bound * base >= 2**63:
                codes, upper_bound = factorize(codes), len(codes)
            codes = codes * base + np.where(
                remaining > step, np.roll(self.ids, -step) + 1, 0
            )
            upper_bound *= base
        return factorize(codes)

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of the words covered by a window of `width` words that repeats within the same text."""
        codes = self.window_codes(width, per_text=True)
        is_repeat_start = np.bincount(codes)[codes] > 1
        is_covered = is_repeat_start.copy()
        for step in range(1, width):
            is_covered[step:] |= is_repeat_start[:-step]
        return is_covered
