"""Test that the word cache avoids recomputation without changing results."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from signalbox.llm.word_cache import VALUE_DTYPE, WordCache


def code_points(word):
    return [ord(char) for char in word if char != " "]


def look_up(cache, words):
    buffers = cache.look_up(pa.array(words, pa.string())).to_pylist()
    return [np.frombuffer(buffer, VALUE_DTYPE).tolist() for buffer in buffers]


def test_full_cache_retains_earliest_entries_and_returns_correct_values():
    cache_misses = []

    def compute_length(word):
        cache_misses.append(word)
        return [len(word)]

    cache = WordCache(compute_length, capacity=5)
    long_word = "z" * 99
    for word in [
        "a",
        "bb",
        "a",
        "ccc",
        "dddd",
        "e",
        "bb",
        "dddd",
        long_word,
        long_word,
    ]:
        assert look_up(cache, [word]) == [[len(word)]]
    assert cache_misses == ["a", "bb", "ccc", "dddd", "e", "dddd", long_word, long_word]


def test_handles_hash_collisions():
    words = ["a", "a\0", "a\0\0", *(f"same start {n} same ending" for n in range(10))]
    cache = WordCache(code_points, capacity=100)
    for batch in (words, words[::-1], words[::2]):
        assert look_up(cache, batch) == list(map(code_points, batch))


@settings(max_examples=300, deadline=None, database=None)
@given(
    capacity=st.integers(1, 30),
    columns=st.lists(
        st.lists(st.text("a \0漢", min_size=1, max_size=30), max_size=12), max_size=20
    ),
)
def test_results_are_exact_at_any_capacity(capacity, columns):
    cache = WordCache(code_points, capacity)
    for words in [*columns, *columns]:
        assert look_up(cache, words) == list(map(code_points, words))
