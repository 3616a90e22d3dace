"""Dictionary encoding for batches of split texts, so each distinct piece is processed once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablepulse.llm.batches import to_numpy


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded pieces, such as words, of a batch of texts.

    Attributes:
        distinct: Dictionary of unique pieces.
        index: Index into ``distinct`` for every occurrence, in text order.
        bounds: Offsets into ``index``; text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``.
    """

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> Pieces:
        """Dictionary-encode one list of strings per text, dropping empty strings."""
        values = lists.flatten()
        is_nonempty = to_numpy(pc.binary_length(values)) > 0
        encoded = values.filter(is_nonempty).dictionary_encode()
        bounds = offsets(is_nonempty)[offsets(to_numpy(lists.value_lengths()))]
        return cls(encoded.dictionary, to_numpy(encoded.indices), bounds)

    @classmethod
    def words(cls, texts: pa.Array) -> Pieces:
        """Split texts into words on ASCII whitespace."""
        return cls.of(pc.ascii_split_whitespace(texts))

    def expand(self, lists: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct piece, concatenate the lists of each text's pieces."""
        occurrences = lists.take(self.index)
        return pa.ListArray.from_arrays(
            occurrences.offsets.take(self.bounds), occurrences.values
        )


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)
