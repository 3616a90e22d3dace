"""Shingling, MinHash signatures, and pruning and exact verification of candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, substring, xxhash64

from tablepulse.llm.batches import to_numpy
from tablepulse.llm.pieces import Pieces

_SHINGLES_PER_BLOCK = 512


@dataclass(frozen=True)
class MinHash:
    """A MinHash LSH scheme defined by a similarity threshold and a false negative rate.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words; a shorter text forms
    a single shingle. Words are split on ASCII whitespace, and only A to Z are lowercased.

    Attributes:
        threshold: Minimum Jaccard similarity for two sets to count as similar.
        shingle_words: Number of words per shingle.
        miss_probability: False negative rate for a pair exactly at the threshold, split evenly
            between banding and pruning. It is far lower for more similar pairs.
        hashes: Signature length. Each minimum is reduced to one byte, which can only add
            matches.
        batch: Number of hashes compared between pruning decisions.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6
    hashes: int = 256
    batch: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if self.hashes % self.batch or self._bands_needed(1) > self.hashes:
            raise ValueError(
                "hashes must be whole batches, and enough for the miss probability"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The LSH band count and width, using the widest bands of which enough fit a signature."""
        width = 1
        while self._bands_needed(width + 1) * (width + 1) <= self.hashes:
            width += 1
        return self._bands_needed(width), width

    @cached_property
    def least_agreements(self) -> list[int]:
        """The minimum number of matching hashes for a pair to stay a candidate after each batch.

        With a uniform prior, ``m`` matches among ``n`` give the similarity a Beta(m + 1,
        n - m + 1) posterior (Satuluri and Parthasarathy, 2012). Its mass above the threshold is
        the probability of at most ``m`` successes in ``n + 1`` trials at that rate. A pair at the
        threshold falls below a posterior bound with probability at most bound / (1 - threshold).
        """
        p, q = self.threshold, 1 - self.threshold
        bound = self.miss_probability / 2 * q / (self.hashes // self.batch)
        min_matches = []
        for trials in range(self.batch + 1, self.hashes + 2, self.batch):
            pmf = (
                math.comb(trials, m) * p**m * q ** (trials - m) for m in range(trials)
            )
            min_matches.append(sum(posterior < bound for posterior in accumulate(pmf)))
        return min_matches

    def reaches(self, intersection: int | Column, union: int | Column) -> bool | Column:
        """Check whether these set sizes meet the Jaccard threshold, using integer arithmetic."""
        ratio = Fraction(str(self.threshold))
        return intersection * ratio.denominator >= union * ratio.numerator

    def buckets(self, signature: str) -> Column:
        """Return one LSH bucket key per band, equal for signatures that match on that band."""
        bands, width = self.banding
        parts = (substring(signature, band * width + 1, width) for band in range(bands))
        return array(*(xxhash64(lit(band), part) for band, part in enumerate(parts)))

    def shingle_hashes(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as 64-bit hashes in ascending order."""
        words = Pieces.words(pc.ascii_lower(texts))
        word_bytes = to_numpy(words.distinct.cast(pa.binary()))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            words.index
        ]
        weights = _generate_hash_multipliers(self.shingle_words, np.uint64)
        ngram_hashes = sum(
            np.roll(hashes, -i) * weight for i, weight in enumerate(weights)
        )
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= self.shingle_words:
                shingles = np.sort(ngram_hashes[start : end - self.shingle_words + 1])
                yield shingles[np.append(True, shingles[1:] != shingles[:-1])]
            else:
                yield np.cumsum(hashes[start:end] * weights[: end - start])[-1:]

    def sketch(self, texts: pa.Array) -> tuple[list, list, list]:
        """Compute the size, 128-bit digest and MinHash signature of each text's shingle set."""
        permutations = _generate_hash_multipliers(self.hashes, np.uint32)
        sizes, digests, signatures = [], [], []
        for shingles in self.shingle_hashes(texts):
            folded = (shingles ^ (shingles >> 32)).astype(np.uint32) | 1
            min_hashes = np.full(self.hashes, 2**32 - 1, np.uint32)
            for start in range(0, len(folded), _SHINGLES_PER_BLOCK):
                block = folded[start : start + _SHINGLES_PER_BLOCK, None] * permutations
                min_hashes = np.minimum(min_hashes, block.min(axis=0))
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            signatures.append(
                (min_hashes * permutations >> 24).astype(np.uint8).tobytes()
            )
        return sizes, digests, signatures

    def may_be_similar(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Compare signature pairs batch by batch, pruning pairs with too few matching hashes."""
        sigs_a, sigs_b = (
            np.frombuffer(b"".join(to_numpy(side)), np.uint8).reshape(
                len(side), -1, self.batch
            )
            for side in (left, right)
        )
        active = np.ones(len(sigs_a), bool)
        matches = np.zeros(len(sigs_a), np.int64)
        for step, min_matches in enumerate(self.least_agreements):
            matches[active] += (sigs_a[active, step] == sigs_b[active, step]).sum(
                axis=1
            )
            active &= matches >= min_matches
        return active

    def are_similar(self, left: pa.Array, right: pa.Array) -> list[bool]:
        """Check text pairs by exact Jaccard similarity, comparing shingles rather than hashes."""
        words = Pieces.words(pc.ascii_lower(pa.concat_arrays([left, right])))
        sets = [
            self._shingles(words.index[start:end])
            for start, end in pairwise(words.bounds)
        ]
        results = []
        for set_a, set_b in zip(sets, sets[len(left) :]):
            overlap = pc.is_in(set_a, set_b).true_count
            results.append(
                overlap > 0 and self.reaches(overlap, len(set_a) + len(set_b) - overlap)
            )
        return results

    def _shingles(self, word_ids: np.ndarray) -> pa.Array:
        """Return the distinct shingles, each encoded as the bytes of its word ids."""
        padding = np.full(
            max(self.shingle_words - len(word_ids), 0), -1, word_ids.dtype
        )
        ngrams = sliding_window_view(np.append(word_ids, padding), self.shingle_words)[
            : len(word_ids)
        ]
        dtype = pa.binary(word_ids.itemsize * self.shingle_words)
        return pa.Array.from_buffers(
            dtype, len(ngrams), [None, pa.py_buffer(ngrams.tobytes())]
        ).unique()

    def _bands_needed(self, width: int) -> int:
        return math.ceil(
            math.log(self.miss_probability / 2) / math.log1p(-(self.threshold**width))
        )


def _generate_hash_multipliers(
    count: int, dtype: type[np.unsignedinteger]
) -> np.ndarray:
    """Generate odd pseudorandom multipliers that are deterministic across machines."""
    hashes = [xxhash.xxh3_64_intdigest(b"", seed) for seed in range(count)]
    return np.array(hashes, np.uint64).astype(dtype) | 1
