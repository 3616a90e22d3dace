"""Tests for WordCache, using a stub encoder that returns a word's bytes as its token IDs."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablepulse.llm.word_memory import WordCache

# Words that differ only in padding, or only at or beyond the cache key's length limit.
NEAR_IDENTICAL_WORDS = [
    "a\0",
    "a ",
    *(char * n for char in "a\0é" for n in (0, 1, 11, 12, 23, 24, 25)),
]


class RecordingByteEncoder:
    def __init__(self):
        self.asked = []

    def __call__(self, words):
        self.asked += words.to_pylist()
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )


def assert_encodes_to_bytes(cache, words):
    token_ids = cache.encode(pa.array(words, pa.string())).to_pylist()
    assert token_ids == [list(word.encode()) for word in words]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.text(max_size=9) | st.sampled_from(NEAR_IDENTICAL_WORDS))),
    st.integers(1, 64),
    st.integers(1, 400),
)
def test_returns_correct_ids_under_collisions_and_overflow(batches, max_words, max_ids):
    cache = WordCache(RecordingByteEncoder(), max_words, max_ids)
    for words in batches * 2:
        assert_encodes_to_bytes(cache, words)


def test_calls_encoder_only_for_cache_misses_and_long_words():
    cache = WordCache(encoder := RecordingByteEncoder())
    assert_encodes_to_bytes(cache, ["one", "x" * 23, "x" * 24])
    assert_encodes_to_bytes(cache, ["x" * 24, "two", "x" * 23, "one"])
    assert encoder.asked == ["one", "x" * 23, "x" * 24, "x" * 24, "two"]


@pytest.mark.parametrize("limit", [{"max_words": 2}, {"max_ids": 10}])
def test_cache_resets_when_full(limit):
    cache = WordCache(encoder := RecordingByteEncoder(), **limit)
    for word in ["first", "words", "first", "other", "first", "first"]:
        assert_encodes_to_bytes(cache, [word])
    assert encoder.asked == ["first", "words", "other", "first"]
