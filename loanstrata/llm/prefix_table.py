"""BPE encoding by dynamic programming, using a table of each prefix's last token.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*: encoding their
concatenation yields the same two tokens (Berglund and van der Merwe, 2023). Each prefix therefore has a unique last
token: the only one ending there that is compatible with the last token of the preceding prefix. An Aho-Corasick
automaton lists the tokens ending at each position, and the ids are recovered by backtracking through the table.
"""

import functools
import itertools
import math
import sys
from collections.abc import Callable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa

from loanstrata.llm.piece_model import SPACE_MARK, PieceModel, PieceType
from loanstrata.llm.word_cache import WordCache
from loanstrata.llm.workers import get_offsets

_PAIR_CACHE_SIZE = 1_000_000


class PrefixTableEncoder:
    """BPE encoder with bounded word and token-pair caches that are reused across texts."""

    def __init__(self, model: PieceModel) -> None:
        self._ids = model.ids_of(PieceType.NORMAL)
        self._scores = {
            piece: model.scores[token_id] for piece, token_id in self._ids.items()
        }
        self._byte_ids = model.byte_ids()
        self._prefix = " " if model.dummy_prefix else ""
        self._history = _BoundedCache(self._merge_history, 2 * len(self._ids))
        self._ids_backwards = _BoundedCache(self._reversed_ids, 2 * len(self._ids))
        self._words = WordCache(self._encode_word, len(model.pieces))
        self._pairs_tested = 0
        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            compatibility_cache = _BoundedCache(
                functools.partial(self._test_pair, piece), len(self._ids)
            )
            self._automaton.add_word(
                piece, (piece, len(piece) - 1, compatibility_cache)
            )
        self._automaton.make_automaton()

        bigrams = {
            pair for piece in self._ids for pair in itertools.pairwise(map(ord, piece))
        }
        bigrams = np.array(list(bigrams), np.int64).reshape(-1, 2)
        alphabet = np.unique(bigrams)
        self._letter = np.zeros(sys.maxunicode + 1, np.int32)
        self._letter[alphabet] = np.arange(1, len(alphabet) + 1)
        self._never_joined = np.ones((len(alphabet) + 1, len(alphabet) + 1), bool)
        self._never_joined[tuple(self._letter[bigrams].T)] = False
        self._letter[ord(" ")] = self._letter[ord(SPACE_MARK)]

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text. Out-of-vocabulary characters fall back to byte tokens.

        No token can span a character bigram that appears in no piece. Texts are split into *words* at all such
        boundaries, and each distinct word is encoded once.
        """
        prefixed = [text and self._prefix + text for text in texts]
        joined = "".join(prefixed)
        text_offsets = np.cumsum([0, *map(len, prefixed)])
        char_ids = self._letter.take(np.frombuffer(joined.encode("utf-32-le"), "<u4"))
        is_boundary = np.ones(len(char_ids) + 1, bool)
        is_boundary[1:-1] = self._never_joined.take(
            char_ids[:-1] * len(self._never_joined) + char_ids[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _split_at_offsets(joined, word_offsets).dictionary_encode()

        ids = self._words.ids_of(words.dictionary).take(words.indices)
        token_offsets = get_offsets(ids)[np.searchsorted(word_offsets, text_offsets)]
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids.values)

    def forget(self) -> None:
        """Clear all caches to free memory. This does not affect encoding results."""
        for cache in (self._words, self._history, self._ids_backwards):
            cache.clear()
        self._forget_pairs()

    def _forget_pairs(self) -> None:
        for _, _, compatibility_cache in self._automaton.values():
            compatibility_cache.clear()

    def _encode_word(self, raw_word: str) -> list[int]:
        word = raw_word.replace(" ", SPACE_MARK)
        # `last_tokens[i]` is the last token of the first `i` characters. It defaults to the character itself.
        last_tokens, resolved_end = ["", *word], -1
        for end, (token, lookback, compatibility_cache) in self._automaton.iter(word):
            if end != resolved_end and compatibility_cache[last_tokens[end - lookback]]:
                last_tokens[end + 1], resolved_end = token, end

        reversed_ids, end = [], len(word)
        while end:
            token = last_tokens[end]
            reversed_ids += self._ids_backwards[token]
            end -= len(token)
        return reversed_ids[::-1]

    def _reversed_ids(self, token: str) -> list[int]:
        return (
            [self._ids[token]]
            if token in self._ids
            else [self._byte_ids[value] for value in token.encode()[::-1]]
        )

    def _merge_history(self, token: str) -> tuple[tuple[str, str, float], ...]:
        """Return (first symbol, last symbol, next merge score) for each step of merging a token's characters.

        The result is empty for a piece that BPE merges cannot produce.
        """
        symbols, states = list(token), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in itertools.pairwise(symbols)
            ]
            best_score = max(scores)
            if best_score == -math.inf:
                return ()
            states.append((symbols[0], symbols[-1], best_score))
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return (*states, (token, token, -math.inf))

    def _test_pair(self, right: str, left: str) -> bool:
        self._pairs_tested += 1
        if self._pairs_tested % _PAIR_CACHE_SIZE == 0:
            self._forget_pairs()
        return self._are_compatible(left, right)

    def _are_compatible(self, left: str, right: str) -> bool:
        """Replay both merge histories and check that no merge across the token boundary takes priority.

        Ties go to the leftmost merge. An empty `left` denotes the start of the text.
        """
        right_states = self._history[right]
        if not left or not right_states:
            return bool(right_states)
        left_states = self._history[left]
        left_step = 0
        right_step = 0
        while True:
            _, left_symbol, left_score = left_states[left_step]
            right_symbol, _, right_score = right_states[right_step]
            boundary_score = self._scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_step += 1
            elif left_score > -math.inf:
                left_step += 1
            else:
                return True


def _split_at_offsets(text: str, offsets: np.ndarray) -> pa.Array:
    """Return the substrings between consecutive `offsets`, which are measured in characters."""
    content = text.encode()
    character_starts = np.flatnonzero(
        np.frombuffer(content + b" ", np.uint8) & 0xC0 != 0x80
    )
    buffers = [None, pa.py_buffer(character_starts[offsets]), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


class _BoundedCache(dict):
    """Cache of function results that is cleared when full. Cache hits avoid Python call overhead."""

    __slots__ = ("_function", "_capacity")

    def __init__(self, function: Callable, capacity: int) -> None:
        self._function = function
        self._capacity = capacity

    def __missing__(self, key: str):
        result = self._function(key)
        if len(self) >= self._capacity:
            self.clear()
        self[key] = result
        return result
