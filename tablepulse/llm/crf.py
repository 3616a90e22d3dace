"""Linear-chain conditional random field (CRF) for word-level language identification."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablepulse.llm.batches import to_numpy
from tablepulse.llm.descent import minimize
from tablepulse.llm.pieces import Pieces, offsets, concat_ranges

_SLOT_BITS = 17
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
_LEXICON_MIN_COUNT = 3
_REGULARIZATION = 1e-5
# Odd multipliers: one for the rolling n-gram hash, and one per feature type so that the same
# characters hash to different slots as an n-gram, prefix or suffix.
_ROLLING, _GRAM, _PREFIX, _SUFFIX = np.uint32(
    [0x01000193, 0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35]
)

# Parallel arrays of word indices and feature slots for one feature type.
Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class WordCrf:
    """A trained CRF model.

    Attributes:
        labels: Language labels.
        lexicons: For each language, the words seen at least ``_LEXICON_MIN_COUNT`` times in
            its training data.
        weights: For each language, the hashed feature weights followed by the lexicon weights.
        transitions: Transition scores between the languages of consecutive words.
    """

    labels: Sequence[str]
    lexicons: Sequence[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, words: Pieces, targets: np.ndarray, labels: Sequence[str]) -> WordCrf:
        """Maximize the L2-regularized likelihood of ``targets``, the label index of each token."""
        n_labels, n_tokens = len(labels), len(targets)
        counts = [
            np.bincount(words.index[targets == label]) for label in range(n_labels)
        ]
        lexicons = [
            words.distinct.take(np.flatnonzero(n >= _LEXICON_MIN_COUNT)) for n in counts
        ]
        weights = np.zeros((n_labels, 2**_SLOT_BITS + n_labels))
        transitions = np.zeros((n_labels, n_labels))
        model = cls(labels, lexicons, weights, transitions)
        if not n_tokens:
            return model
        features = list(model._features(words.distinct))
        packed = PackedSequences(words.bounds)
        non_start_idx = np.setdiff1d(np.arange(n_tokens), words.bounds)
        observed_counts = np.zeros((n_labels, n_labels))
        np.add.at(
            observed_counts, (targets[non_start_idx - 1], targets[non_start_idx]), 1
        )

        def compute_loss_and_gradients() -> tuple[float, list[np.ndarray]]:
            scores = model._scores(features, len(words.distinct))
            errors, expected_counts, log_z = packed.forward_backward(
                scores, words.index, transitions
            )
            true_score = (
                scores[words.index, targets].sum()
                + (observed_counts * transitions).sum()
            )
            errors[np.arange(n_tokens), targets] -= 1
            gradient = _REGULARIZATION * weights
            for label_gradient, label_errors in zip(gradient, errors.T):
                word_errors = (
                    np.bincount(words.index, label_errors, len(words.distinct))
                    / n_tokens
                )
                for word_idx, slots in features:
                    np.add.at(label_gradient, slots, word_errors[word_idx])
            loss = (log_z - true_score) / n_tokens + _REGULARIZATION / 2 * (
                weights**2
            ).sum()
            return loss, [gradient, (expected_counts - observed_counts) / n_tokens]

        minimize(
            compute_loss_and_gradients,
            [weights, transitions],
            rate=0.15,
            tolerance=2e-3,
        )
        return model

    def marginals(self, words: Pieces) -> np.ndarray:
        """Return the language probabilities of each word occurrence, given its full text."""
        scores = self._scores(self._features(words.distinct), len(words.distinct))
        return PackedSequences(words.bounds).forward_backward(
            scores, words.index, self.transitions
        )[0]

    def _features(self, words: pa.Array) -> Iterator[Features]:
        """Yield prefix, suffix and character n-gram features, then lexicon membership features."""
        codepoints = np.frombuffer(
            "".join(to_numpy(words)).encode("utf-32-le"), np.uint32
        )
        lengths = to_numpy(pc.utf8_length(words))
        word_offsets = offsets(lengths)
        word_idx = np.repeat(np.arange(len(words)), lengths)
        chars_left = word_offsets[word_idx + 1] - np.arange(len(codepoints))
        hashes = np.zeros(len(codepoints), np.uint32)
        for size in range(1, _LONGEST_AFFIX + 1):
            hashes = hashes * _ROLLING + np.roll(codepoints, 1 - size)
            eligible_idx = np.flatnonzero(lengths >= size)
            yield eligible_idx, _slots(hashes[word_offsets[eligible_idx]], _PREFIX)
            yield eligible_idx, _slots(
                hashes[word_offsets[eligible_idx + 1] - size], _SUFFIX
            )
            if size <= _LONGEST_GRAM:
                yield word_idx[chars_left >= size], _slots(
                    hashes[chars_left >= size], _GRAM
                )
        for slot, lexicon in enumerate(self.lexicons, 2**_SLOT_BITS):
            matched_idx = np.flatnonzero(to_numpy(pc.is_in(words, lexicon)))
            yield matched_idx, np.full(len(matched_idx), slot)

    def _scores(self, features: Iterable[Features], n_words: int) -> np.ndarray:
        """Compute emission scores per word and language, shifted so each word's maximum is 0."""
        scores = np.zeros((len(self.labels), n_words))
        for word_idx, slots in features:
            for label_scores, weights in zip(scores, self.weights):
                label_scores += np.bincount(word_idx, weights[slots], n_words)
        return (scores - scores.max(axis=0)).T


class PackedSequences:
    """Variable-length sequences packed in time-major order so each time step is vectorized.

    Within a time step, sequences are sorted by descending length. The sequences active at one
    step are therefore a prefix of those active at the previous step.
    """

    def __init__(self, sequence_offsets: np.ndarray) -> None:
        lengths = np.diff(sequence_offsets)
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        time_steps = concat_ranges(np.zeros_like(lengths), lengths)
        step_offsets = offsets(np.bincount(time_steps))
        self._places = step_offsets[time_steps] + np.repeat(length_ranks, lengths)
        bounds = step_offsets.tolist()
        self._first = slice(0, bounds[1])
        self._steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(bounds, bounds[1:], bounds[2:])
        ]

    def forward_backward(
        self, scores: np.ndarray, index: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the marginals, expected transition counts and log partition function.

        The emission scores of element ``i`` are ``scores[index[i]]``.
        """
        packed_index = np.empty_like(index)
        packed_index[self._places] = index
        probs = np.exp(scores, order="C").take(packed_index, axis=0)
        potentials = np.exp(transitions)
        norms = np.empty((len(probs), 1))
        ones = np.ones((len(potentials), 1))
        probs[self._first] /= np.dot(probs[self._first], ones, out=norms[self._first])
        for prev_step, step in self._steps:
            step_probs = probs[step]
            step_probs *= probs[prev_step].dot(potentials)
            step_probs /= step_probs.dot(ones, out=norms[step])
        unscaled_counts = np.zeros_like(potentials)
        for prev_step, step in reversed(self._steps):
            prev_probs = probs[prev_step]
            posterior_ratio = probs[step] / prev_probs.dot(potentials)
            unscaled_counts += prev_probs.T.dot(posterior_ratio)
            prev_probs *= posterior_ratio.dot(potentials.T)
        return (
            probs.take(self._places, axis=0),
            unscaled_counts * potentials,
            np.log(norms).sum(),
        )


def _slots(hashes: np.ndarray, multiplier: np.uint32) -> np.ndarray:
    return (hashes * multiplier >> (32 - _SLOT_BITS)).astype(np.intp)
