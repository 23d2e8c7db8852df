"""A hashed maximum-entropy model for next-symbol prediction, with a class-factored softmax.

The 4096 symbols are the leaves of a class hierarchy, so a prediction takes three 16-way softmaxes
instead of one over all symbols (Goodman, "Classes for Fast Maximum Entropy Training",
ICASSP 2001). A choice's logit is its log prior plus one weight per context feature. Features are
hashed to the rows of a fixed-size table (Mikolov et al., "Strategies for Training Large Scale
Neural Network Language Models", ASRU 2011), so the model does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from chalkline.llm.texts import batch_slices

LEVELS, CHOICE_BITS = 3, 4
CHOICES = 1 << CHOICE_BITS
SYMBOLS = CHOICES**LEVELS

# Lookback distances for each feature: the bigram, the trigram, and two skip bigrams.
FEATURE_DISTANCES = ((1,), (1, 2), (2,), (3,))

_START_SYMBOL = SYMBOLS
_TOKEN_BATCH_SIZE = 1 << 14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PRIOR_STRENGTH = 10.0


@dataclass(frozen=True)
class MaxEntModel:
    """Per-level model parameters: log priors by (class, choice), weights by (feature, row, choice)."""

    log_priors: tuple[np.ndarray, ...]
    weights: np.ndarray

    @classmethod
    def untrained(cls, masses: np.ndarray, hash_bits: int) -> MaxEntModel:
        """Create a model that predicts each symbol in proportion to its mass, ignoring context."""
        log_priors = []
        for level in range(LEVELS):
            totals = masses.reshape(CHOICES**level, CHOICES, -1).sum(axis=2) + 1e-9
            log_priors.append(
                np.log(totals / totals.sum(1, keepdims=True)).astype(np.float32)
            )
        shape = (LEVELS, len(FEATURE_DISTANCES), 1 << hash_bits, CHOICES)
        return cls(tuple(log_priors), np.zeros(shape, np.float32))

    def log10_chances(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each symbol given the preceding symbols in its text."""
        log_probs = np.zeros(len(symbols))
        for batch, _, _, targets, probs in self._predict(symbols, offsets):
            log_probs[batch] += np.log10(
                probs.ravel()[np.arange(len(targets)) * CHOICES + targets]
            )
        return log_probs

    def new_tally(self) -> np.ndarray:
        """Return zeroed observed and expected counts for each weight, with rows as the last axis."""
        n_levels, n_features, n_rows, _ = self.weights.shape
        return np.zeros((2, n_levels, n_features, CHOICES, n_rows), np.float32)

    def tally(
        self, symbols: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> None:
        """Add a batch to `counts`; observed minus expected is the log-likelihood gradient."""
        observed, expected = counts
        n_rows = observed.shape[-1]
        for _, level, feature_rows, targets, probs in self._predict(symbols, offsets):
            # An unpickled array has a copy of its dtype, which makes np.add.at ten times slower.
            probs_by_choice = np.ascontiguousarray(probs.T).view(np.float32)
            for feature, rows in enumerate(feature_rows):
                np.add.at(
                    observed[level, feature].ravel(),
                    targets * n_rows + rows,
                    np.float32(1),
                )
                for totals, choice_probs in zip(
                    expected[level, feature], probs_by_choice
                ):
                    np.add.at(totals, rows, choice_probs)

    def step(self, counts: np.ndarray, learning_rate: float) -> MaxEntModel:
        """Take one gradient ascent step under a Gaussian prior, scaled by per-weight curvature."""
        observed, expected = counts.swapaxes(-1, -2)
        gradient = observed - expected - _PRIOR_STRENGTH * self.weights
        curvature = (observed + expected) / 2 + _PRIOR_STRENGTH
        weights = self.weights + learning_rate * gradient / curvature
        return replace(self, weights=np.ascontiguousarray(weights, np.float32))

    def _predict(self, symbols: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (batch slice, level, feature rows, targets, probabilities) per batch and level."""
        text_positions = np.arange(len(symbols)) - np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        ones = np.ones(CHOICES, np.float32)
        for batch in batch_slices(len(symbols), _TOKEN_BATCH_SIZE):
            contexts = [
                _context_keys(symbols, text_positions, batch, d)
                for d in FEATURE_DISTANCES
            ]
            for level, log_priors in enumerate(self.log_priors):
                path = symbols[batch] >> CHOICE_BITS * (LEVELS - 1 - level)
                classes, targets = path >> CHOICE_BITS, path & CHOICES - 1
                feature_rows = [
                    self._row(keys * len(log_priors) + classes) for keys in contexts
                ]
                probs = log_priors.take(classes, axis=0)
                for weights, rows in zip(self.weights[level], feature_rows):
                    probs += weights.take(rows, axis=0)
                np.exp(probs, out=probs)
                probs *= (1 / (probs @ ones))[:, None]
                yield batch, level, feature_rows, targets, probs

    def _row(self, feature_ids: np.ndarray) -> np.ndarray:
        """Hash each feature id to a row of the weight table."""
        shift = 65 - self.weights.shape[2].bit_length()
        return (feature_ids.view(np.uint64) * _HASH_MULTIPLIER >> shift).view(np.int64)


def _context_keys(
    symbols: np.ndarray,
    text_positions: np.ndarray,
    batch: slice,
    distances: tuple[int, ...],
) -> np.ndarray:
    """Encode the symbols at the given lookback distances as one integer key per batch position."""
    keys = 0
    positions = np.arange(batch.start, batch.stop)
    for distance in distances:
        context_symbols = symbols.take(positions - distance, mode="clip")
        context_symbols[text_positions[batch] < distance] = _START_SYMBOL
        keys = keys * (SYMBOLS + 1) + context_symbols
    return keys
