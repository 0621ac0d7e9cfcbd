import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loanstrata.llm.word_cache import WordCache

# Words that differ only in trailing null bytes, or only in bytes beyond a cache slot's capacity.
SIMILAR_WORDS = [
    "a",
    "a\0",
    "a\0\0",
    "\0",
    "é" * 11 + "a",
    "é" * 11 + "ab",
    "é" * 11 + "ac",
    "b" * 11,
    "b" * 12,
]
WORDS = st.sampled_from(SIMILAR_WORDS) | st.text(min_size=1, max_size=30)


def code_points(word: str) -> list[int]:
    return list(map(ord, word))


def ids_of(cache: WordCache, words: list[str]) -> list[list[int]]:
    return cache.ids_of(pa.array(words, pa.string())).to_pylist()


@settings(deadline=None, max_examples=200)
@given(st.integers(1, 6), st.lists(st.lists(WORDS, max_size=12), max_size=4))
def test_returns_correct_ids_on_slot_collision(slot_bits, batches):
    cache = WordCache(code_points, 0x110000, slot_bits)
    for words in batches * 2:
        assert ids_of(cache, words) == list(map(code_points, words))


def test_reencodes_word_only_if_too_long_or_cache_cleared():
    encode_calls = []

    def encode_word(word: str) -> list[int]:
        encode_calls.append(word)
        return code_points(word)

    cache = WordCache(encode_word, 256)
    long_word = "x" * 300
    for _ in range(2):
        ids_of(cache, ["short", long_word])
    cache.clear()
    ids_of(cache, ["short"])
    assert encode_calls == ["short", long_word, long_word, "short"]
