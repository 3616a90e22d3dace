"""A fixed-size cache that maps words to token ids, with batched lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablepulse.llm.batches import to_numpy
from tablepulse.llm.pieces import offsets, concat_ranges, to_lists

Encoder = Callable[[pa.Array], pa.ListArray]

# Odd multipliers that hash the three 64-bit parts of a key across the slots.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_KEY_BYTES = _HASH_MULTIPLIERS.nbytes


class WordCache:
    """A cache that memoizes ``encode`` per word, encoding only the cache misses.

    Uses a hash table with linear probing and a load factor of at most 0.5, so lookup cost does not
    grow with the number of words seen. Words are compared in full, and those of 24 bytes or more
    are never cached. The cache is cleared when ``max_words`` or ``max_ids`` would be exceeded.
    """

    def __init__(
        self, encode: Encoder, max_words: int = 2**21, max_ids: int = 10 * 2**20
    ) -> None:
        self._encode, self._max_words = encode, max_words
        self._slot_bits = (2 * max_words - 1).bit_length()
        # Entries start at 1, as 0 marks a free slot. _bounds holds each entry's end offset in _ids.
        self._slots = np.zeros(2**self._slot_bits, np.int32)
        self._count = 0
        self._keys = np.zeros((max_words + 1, len(_HASH_MULTIPLIERS)), np.uint64)
        self._bounds = np.zeros(max_words + 1, np.int32)
        self._ids = np.empty(max_ids, np.int32)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        keys = _keys(words)
        slots = self._slots_of(keys)
        entries = self._slots[slots]
        is_hit = entries != 0
        starts = self._bounds[entries[is_hit] - 1]
        counts = self._bounds[entries[is_hit]] - starts
        cached_ids = to_lists(self._ids[concat_ranges(starts, counts)], counts)
        new_ids = self._encode(words.filter(~is_hit))
        should_cache = ~is_hit & (keys[:, -1] != 0)
        self._store(
            keys[should_cache],
            slots[should_cache],
            new_ids.filter(should_cache[~is_hit]),
        )
        indices = (
            np.where(is_hit, is_hit.cumsum(), len(cached_ids) + (~is_hit).cumsum()) - 1
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the first free slot in its probe sequence if it is absent."""
        slots = (keys @ _HASH_MULTIPLIERS >> (64 - self._slot_bits)).astype(np.intp)
        pending = np.arange(len(keys))
        while len(pending):
            entries = self._slots[slots[pending]]
            mismatches = self._keys.take(entries, axis=0) != keys.take(pending, axis=0)
            pending = pending[(entries != 0) & mismatches.any(axis=1)]
            slots[pending] = (slots[pending] + 1) % len(self._slots)
        return slots

    def _store(
        self, keys: np.ndarray, slots: np.ndarray, token_ids: pa.ListArray
    ) -> None:
        bounds = self._bounds[self._count] + offsets(
            to_numpy(token_ids.value_lengths())
        )
        if self._count + len(keys) > self._max_words or bounds[-1] > len(self._ids):
            self._slots[:], self._count = 0, 0
            return
        entries = self._count + 1 + np.arange(len(keys))
        self._ids[bounds[0] : bounds[-1]] = to_numpy(token_ids.flatten())
        self._keys[entries], self._bounds[entries] = keys, bounds[1:]
        # If new words collide on a slot, only one gets it; the rest are retried on their next miss.
        self._slots[slots] = entries
        self._count += len(keys)


def _keys(words: pa.Array) -> np.ndarray:
    """Pack each word into a zero-padded key ending in its length; all zero if empty or too long."""
    short_words = pc.if_else(pc.less(pc.binary_length(words), _KEY_BYTES), words, "")
    padded = pc.ascii_rpad(short_words, _KEY_BYTES, "\0").buffers()[2]
    keys = (
        np.frombuffer(padded, np.uint8, len(words) * _KEY_BYTES)
        .reshape(-1, _KEY_BYTES)
        .copy()
    )
    keys[:, -1] = to_numpy(pc.binary_length(short_words))
    return keys.view(np.uint64)
