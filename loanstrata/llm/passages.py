"""Split texts into passages and extract language-independent features from each passage."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanstrata.llm.words import Words, factorize
from loanstrata.llm.workers import flatten_bytes

# Character classes whose frequencies are used as features. All other bytes fall into one extra class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",",
    "!?",
    ":;",
    "'\"",
)
_CHAR_CLASSES += ("()[]{}", "|", "#*$%&", "<>=+^~`\\", "-_/", "@")
_BYTE_TO_CHAR_CLASS = np.full(256, len(_CHAR_CLASSES))
for _kind, _characters in enumerate(_CHAR_CLASSES):
    _BYTE_TO_CHAR_CLASS[list(_characters.encode())] = _kind

_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_MAX_WORD_LENGTH = 12

NUM_FEATURES = _NUM_CHAR_CLASSES + _MAX_WORD_LENGTH + 4


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of `NUM_FEATURES` values per passage, and the number of passages in each text.

    Each text is split evenly into passages of at most `passage_words` words; a text without words yields one empty
    passage. The features are the character class and word length distributions; the fractions of distinct words,
    consecutive duplicate words and words in a trigram repeated within the text; and the passage length.
    """
    words = Words.of(texts)
    passage_counts = np.maximum(1, -(words.counts // -passage_words))
    text_ids = words.owners
    local_ids = (
        (np.arange(len(text_ids)) - words.offsets[text_ids])
        * passage_counts[text_ids]
        // words.counts[text_ids]
    )
    passage_ids = (np.cumsum(passage_counts) - passage_counts)[text_ids] + local_ids
    n_passages = int(passage_counts.sum())
    sizes = np.bincount(passage_ids, minlength=n_passages)

    def sqrt_normalize(counts: np.ndarray) -> np.ndarray:
        return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(passage_ids[mask], minlength=n_passages) / np.maximum(
            1, sizes
        )

    char_counts = np.zeros((n_passages, _NUM_CHAR_CLASSES))
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    char_counts[sizes > 0] = np.add.reduceat(
        _character_counts(words.vocabulary).take(words.ids, axis=0), starts
    )
    length_bins = (
        np.minimum(pc.utf8_length(words.vocabulary).to_numpy(), _MAX_WORD_LENGTH)[
            words.ids
        ]
        - 1
    )
    # The running maximum of the dense codes increases by one at each word's first occurrence in its passage.
    running_max = np.maximum.accumulate(
        factorize(passage_ids * len(words.vocabulary) + words.ids)
    )
    features = [
        sqrt_normalize(char_counts),
        sqrt_normalize(
            _crosstab(passage_ids, n_passages, length_bins, _MAX_WORD_LENGTH)
        ),
        word_fraction(np.diff(running_max, prepend=-1) > 0),
        word_fraction(
            (np.diff(words.ids, prepend=-1) == 0)
            & (np.diff(passage_ids, prepend=-1) == 0)
        ),
        word_fraction(words.in_repeated_window(3)),
        np.log1p(sizes) / np.log1p(passage_words),
    ]
    return np.column_stack(features).astype(np.float32), passage_counts


def _character_counts(vocabulary: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(vocabulary)
    word_ids = np.repeat(np.arange(len(vocabulary)), np.diff(offsets))
    return _crosstab(
        word_ids, len(vocabulary), _BYTE_TO_CHAR_CLASS[data], _NUM_CHAR_CLASSES
    )


def _crosstab(
    rows: np.ndarray, n_rows: int, columns: np.ndarray, n_columns: int
) -> np.ndarray:
    return np.bincount(
        rows * n_columns + columns, minlength=n_rows * n_columns
    ).reshape(n_rows, n_columns)
