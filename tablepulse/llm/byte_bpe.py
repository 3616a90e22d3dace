"""Byte-level BPE tokenizer that loads a token rank file and vectorizes merges with NumPy."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from tablepulse.llm.batches import to_numpy, with_arrow_columns
from tablepulse.llm.documents import text_or_empty
from tablepulse.llm.pieces import Pieces, offsets, to_lists
from tablepulse.llm.word_memory import WordCache

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel used both as matrix padding and as the rank of a pair that cannot be merged.
_NO_TOKEN = np.iinfo(np.int32).max
_LONG_ROW_THRESHOLD = 512
_STRING_LIST_TYPE = pa.list_(pa.string())
# In UTF-8, every whitespace character starts with one of these bytes.
_WHITE_SPACE_STARTS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def encode(docs: DataFrame, codec: ByteBpe, text_column: str = "text") -> DataFrame:
    """Tokenize each text into an ``ids`` column. Null or empty text produces an empty array.

    Rows are encoded independently, so duplicates are preserved and there is no shuffle. Texts and
    their pre-tokenized pieces have no length limit.
    """
    return with_arrow_columns(
        docs,
        lambda texts: [codec.encode(texts)],
        "ids array<int>",
        text_or_empty(text_column),
    )


def decode(df: DataFrame, codec: ByteBpe, ids_column: str = "ids") -> DataFrame:
    """Decode each row's token ids into a binary ``decoded`` column.

    Null arrays and null ids decode to empty bytes, and out-of-vocabulary ids raise an error. The
    output is binary because a token sequence may end in the middle of a multi-byte character.
    """
    ids = coalesce(col(ids_column).cast("array<int>"), array())
    return with_arrow_columns(
        df, lambda id_lists: [codec.decode(id_lists)], "decoded binary", ids
    )


class ByteBpe:
    """Byte-level BPE codec in which each token's id is also its merge rank."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._pairs = _PairTable(ranks)
        self._pattern = regex.compile(pattern)

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def __eq__(self, other: object) -> bool:
        if not isinstance(other, ByteBpe):
            return NotImplemented
        return (
            self._pattern.pattern == other._pattern.pattern
            and self._tokens == other._tokens
        )

    def __hash__(self) -> int:
        return hash((self._pattern.pattern, len(self._tokens)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. The default pattern uses a per-process word cache."""
        if self._pattern.pattern != SPLIT_PATTERN:
            return self.split_and_merge(texts)
        words = _split_on_spaces(texts)
        return words.expand(_get_word_cache(self).encode(words.distinct))

    def split_and_merge(self, texts: pa.Array) -> pa.ListArray:
        """Like :meth:`encode`, but uncached. Pieces already in the vocabulary skip merging."""
        pieces = Pieces.of(
            pa.array(
                list(map(self._pattern.findall, to_numpy(texts))), _STRING_LIST_TYPE
            )
        )
        unique_pieces = pieces.distinct.cast(pa.binary())
        vocab_ids = to_numpy(
            pc.index_in(unique_pieces, self._tokens).fill_null(_NO_TOKEN)
        )
        indices = [np.flatnonzero(vocab_ids != _NO_TOKEN)]
        ids = [_strip_padding(vocab_ids[vocab_ids != _NO_TOKEN, None])]
        for piece_indices, matrix in self._buckets(
            unique_pieces, vocab_ids == _NO_TOKEN
        ):
            merge_fn = (
                self._merge
                if matrix.shape[1] <= _LONG_ROW_THRESHOLD
                else self._merge_long
            )
            for rows, merged in merge_fn(matrix):
                indices.append(piece_indices[rows])
                ids.append(_strip_padding(merged))
        return pieces.expand(
            pa.concat_arrays(ids).take(np.argsort(np.concatenate(indices)))
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self._tokens.take(id_lists.flatten()).fill_null(b"")
        return pc.binary_join(to_lists(tokens, to_numpy(id_lists.value_lengths())), b"")

    def _buckets(self, pieces: pa.Array, mask: np.ndarray) -> Iterator[tuple]:
        """Bucket selected pieces by length; yield indices and byte ids padded on both sides."""
        lengths = to_numpy(pc.binary_length(pieces))
        buckets = np.ceil(2 * np.log2(lengths))
        for bucket in np.unique(buckets[mask]):
            indices = np.flatnonzero(mask & (buckets == bucket))
            raw_bytes = np.frombuffer(
                b"".join(to_numpy(pieces.take(indices))), np.uint8
            )
            width = lengths[indices].max()
            matrix = np.full((len(indices), width + 2), _NO_TOKEN, np.int32)
            matrix[:, 1:-1][np.arange(width) < lengths[indices, None]] = self._byte_ids[
                raw_bytes
            ]
            yield indices, matrix

    def _merge(self, ids: np.ndarray) -> Iterator[tuple]:
        """Repeatedly merge each row's leftmost lowest-rank pair, yielding rows as they finish.

        Each pass shrinks the matrix by one column and looks up only the two pairs adjacent to
        each merge.
        """
        rows = np.arange(len(ids))
        ranks = self._pairs.rank(ids, np.roll(ids, -1, axis=1))
        while True:
            pos = ranks.argmin(axis=1)
            token = ranks[np.arange(len(rows)), pos]
            if (done := token == _NO_TOKEN).any():
                yield rows[done], ids[done]
                if done.all():
                    return
                rows, ids, ranks, pos, token = (
                    x[~done] for x in (rows, ids, ranks, pos, token)
                )
            row_idx = np.arange(len(rows))
            ids[row_idx, pos] = token
            ranks[row_idx, pos - 1] = self._pairs.rank(ids[row_idx, pos - 1], token)
            ranks[row_idx, pos] = self._pairs.rank(token, ids[row_idx, pos + 2])
            mask = np.ones(ids.shape, bool)
            mask[row_idx, pos + 1] = False
            ids, ranks = ids[mask].reshape(len(rows), -1), ranks[mask].reshape(
                len(rows), -1
            )

    def _merge_long(self, matrix: np.ndarray) -> Iterator[tuple]:
        """Merge long rows, for which :meth:`_merge` would take quadratic time.

        Each pass batches merges that would run consecutively anyway: all lowest-rank pairs from
        left to right, up to and including the first merge that creates an even lower-rank pair.
        """
        for row, ids in enumerate(matrix):
            ranks = self._pairs.rank(ids, np.roll(ids, -1))
            while (token := ranks.min()) != _NO_TOKEN:
                pos = np.flatnonzero(ranks == token)
                run_start = np.maximum.accumulate(
                    np.where(np.diff(pos, prepend=-2) > 1, pos, 0)
                )
                pos = pos[(pos - run_start) % 2 == 0]
                tokens = np.full(len(pos), token)
                left_ids = np.where(np.diff(pos, prepend=-2) == 2, token, ids[pos - 1])
                left_ranks = self._pairs.rank(left_ids, tokens)
                right_ranks = self._pairs.rank(tokens, ids[pos + 2])
                batch = slice(
                    np.append(
                        np.minimum(left_ranks, right_ranks) < token, True
                    ).argmax()
                    + 1
                )
                pos = pos[batch]
                ids[pos], ranks[pos] = token, right_ranks[batch]
                ids = np.delete(ids, pos + 1)
                ranks = np.delete(ranks, pos + 1)
                ranks[pos - np.arange(len(pos)) - 1] = left_ranks[batch]
            yield [row], ids[None]


class _PairTable:
    """Open-addressing hash table that maps a pair of token ids to the merged token's rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.zeros(2**self._bits, np.uint64)
        self._ranks = np.full(2**self._bits, _NO_TOKEN, np.int32)
        for key, slot, rank in zip(*self._locate(left, right), merged):
            while self._ranks[slot] != _NO_TOKEN:
                slot = (slot + 1) % len(self._ranks)
            self._keys[slot], self._ranks[slot] = key, rank

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair. The result has the same shape as the inputs."""
        keys, slots = self._locate(left.ravel(), right.ravel())
        ranks = self._ranks[slots]
        collisions = np.flatnonzero((ranks != _NO_TOKEN) & (self._keys[slots] != keys))
        while len(collisions):
            slots[collisions] = next_slots = (slots[collisions] + 1) % len(self._ranks)
            ranks[collisions] = self._ranks[next_slots]
            collisions = collisions[
                (ranks[collisions] != _NO_TOKEN)
                & (self._keys[next_slots] != keys[collisions])
            ]
        return ranks.reshape(left.shape)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.uint64) << 32) | right.astype(np.uint64)
        return keys, (keys * np.uint64(0x9E3779B97F4A7C15) >> (64 - self._bits)).astype(
            np.intp
        )


@lru_cache(maxsize=1)
def _get_word_cache(codec: ByteBpe) -> WordCache:
    # About 28 MB. Workers alternate between encoding and decoding, so a core may hold two caches.
    return WordCache(codec.split_and_merge, max_words=2**19, max_ids=5 * 2**19)


def _split_on_spaces(texts: pa.Array) -> Pieces:
    """Split texts before spaces that are followed by a non-whitespace character.

    Every such space starts a ``SPLIT_PATTERN`` match, and splitting there doesn't change the
    preceding matches, so the parts can be encoded independently.
    """
    data = b"".join(to_numpy(texts.cast(pa.binary())))
    raw_bytes = np.frombuffer(data, np.uint8)
    text_offsets = offsets(to_numpy(pc.binary_length(texts)))
    space_positions = np.flatnonzero(raw_bytes[:-1] == ord(" "))
    is_boundary = np.zeros(len(raw_bytes) + 1, bool)
    is_boundary[space_positions] = ~np.isin(
        raw_bytes[space_positions + 1], _WHITE_SPACE_STARTS
    )
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    encoded = words.dictionary_encode()
    return Pieces(
        encoded.dictionary,
        to_numpy(encoded.indices),
        np.searchsorted(word_offsets, text_offsets),
    )


def _strip_padding(matrix: np.ndarray) -> pa.ListArray:
    is_token = matrix != _NO_TOKEN
    return to_lists(matrix[is_token], is_token.sum(axis=1))
