"""NumPy implementation of a log-bilinear language model (Mnih and Teh, 2012) that runs within a single Spark task.

The model predicts vocabulary units, indexed by descending frequency. The embeddings of the preceding units are each
projected by a position-specific matrix and summed into a hidden vector. A unit's logit is its log frequency plus the
dot product of the hidden vector and its output embedding. Units of similar frequency form classes, which also have
embeddings. The probability factorizes as P(class) * P(unit | class), so exact normalization takes two small softmaxes
instead of one over all units.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.random import Generator

_TRAINED_TOKENS, _SCORED_TOKENS = 1_024, 512
# Number of consecutive tokens in a batch that share noise samples, so that scoring them is one matrix product.
_TOKENS_PER_NOISE_GROUP = 32
# Each embedding is updated with its mean gradient over a batch, damped by this many extra zero-gradient tokens.
_DAMPING = 4.0
_NOISE_TABLE_SIZE = 2**20


class Weights(NamedTuple):
    """Model parameters: context embeddings, stacked position matrices, and output embeddings of units and classes.

    The last context embedding is the start-of-text marker. The first element of the hidden vector is fixed at 1, so the
    first element of an output embedding acts as its bias.
    """

    contexts: np.ndarray
    positions: np.ndarray
    units: np.ndarray
    classes: np.ndarray

    def flat(self) -> np.ndarray:
        """Return all weights as one flat array."""
        return np.concatenate([matrix.ravel() for matrix in self])

    def filled(self, flat_weights: np.ndarray) -> Weights:
        """Unflatten `flat_weights` into new weights with the same shapes as these."""
        chunks = np.split(
            flat_weights.astype(np.float32),
            np.cumsum([matrix.size for matrix in self])[:-1],
        )
        return Weights(
            *(chunk.reshape(matrix.shape) for chunk, matrix in zip(chunks, self))
        )


class LogBilinear:
    """Log-bilinear model over units with descending `unigram_probs`. Before training, it predicts that distribution."""

    def __init__(
        self, unigram_probs: np.ndarray, context: int, width: int, seed: int
    ) -> None:
        sqrt_probs = np.sqrt(unigram_probs)
        bins = np.floor(
            (np.cumsum(sqrt_probs) - sqrt_probs)
            / sqrt_probs.sum()
            * math.sqrt(len(unigram_probs) / 2)
        )
        _, class_starts, self.class_of = np.unique(
            bins, return_index=True, return_inverse=True
        )
        self.bounds = np.append(class_starts, len(unigram_probs))
        self.shares = unigram_probs
        self.class_shares = np.add.reduceat(unigram_probs, class_starts)
        contexts = (
            np.random.default_rng(seed).standard_normal(
                (len(unigram_probs) + 1, width), np.float32
            )
            / 8
        )
        output_embeddings = (
            np.zeros((count, width), np.float32)
            for count in (len(unigram_probs), len(class_starts))
        )
        positions = np.tile(
            np.eye(width, dtype=np.float32) / math.sqrt(context), (context, 1)
        )
        self.context = context
        self.weights = Weights(contexts, positions, *output_embeddings)

    def histories(self, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one row per unit with its preceding units, nearest first, for concatenated texts of given `lengths`."""
        histories = np.empty((len(units), self.context), np.uint16)
        for lag in range(self.context):
            histories[:, lag] = np.roll(histories[:, lag - 1] if lag else units, 1)
            histories[np.cumsum(lengths) - lengths, lag] = len(self.shares)
        return histories

    def log_probabilities(self, units: np.ndarray, histories: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each unit given its history, normalized over all units."""
        classes = self.class_of[units]
        log_probs = np.empty(len(units))
        class_order = np.argsort(classes.astype(np.uint16), kind="stable")
        class_embeddings = _with_unigram_bias(self.weights.classes, self.class_shares)
        unit_embeddings = _with_unigram_bias(self.weights.units, self.shares)
        for class_id, token_indices in enumerate(
            np.split(class_order, np.cumsum(np.bincount(classes))[:-1])
        ):
            start, end = self.bounds[class_id : class_id + 2]
            for batch in _iter_batches(token_indices, _SCORED_TOKENS):
                hidden = self._contexts(histories.take(batch, axis=0))[1].T
                in_class_log_probs = _log_softmax_at(
                    unit_embeddings[start:end] @ hidden, units[batch] - start
                )
                log_probs[batch] = (
                    _log_softmax_at(class_embeddings @ hidden, class_id)
                    + in_class_log_probs
                )
        return log_probs

    def train(
        self,
        units: np.ndarray,
        histories: np.ndarray,
        num_noise: int,
        learning_rate: float,
        rng: Generator,
    ) -> None:
        """Train in place by noise-contrastive estimation (NCE) of classes and units, with `num_noise` unigram samples."""
        weights = self.weights
        order = rng.permutation(len(units))
        order = np.resize(
            order,
            math.ceil(len(order) / _TOKENS_PER_NOISE_GROUP) * _TOKENS_PER_NOISE_GROUP,
        )
        table_bounds = np.floor(
            np.cumsum(self.shares) * _NOISE_TABLE_SIZE + rng.random()
        ).astype(np.intp)
        noise_table = np.repeat(
            np.arange(len(table_bounds), dtype=np.uint16),
            np.diff(table_bounds, prepend=0),
        )
        updater = _SparseUpdater(weights.contexts.shape, learning_rate)
        for batch in _iter_batches(order, _TRAINED_TOKENS):
            batch_histories = histories.take(batch, axis=0)
            targets = units[batch].reshape(-1, _TOKENS_PER_NOISE_GROUP)
            candidates = np.hstack(
                [targets, rng.choice(noise_table, (len(targets), num_noise))],
                dtype=np.intp,
            )
            embeddings, hidden = self._contexts(batch_histories)
            hidden_grad = _apply_nce_step(weights.units, hidden, candidates, updater)
            hidden_grad += _apply_nce_step(
                weights.classes, hidden, self.class_of[candidates], updater
            )
            hidden_grad[:, 0] = 0
            updater(
                weights.contexts,
                batch_histories.astype(np.intp),
                hidden_grad @ weights.positions.T,
            )
            weights.positions[:] += (
                learning_rate
                / (len(batch) + _DAMPING)
                / self.context
                * (embeddings.T @ hidden_grad)
            )

    def _contexts(self, histories: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings and the hidden vector of each history."""
        embeddings = self.weights.contexts.take(histories, axis=0).reshape(
            len(histories), -1
        )
        hidden = embeddings @ self.weights.positions
        hidden[:, 0] = 1
        return embeddings, hidden


class _SparseUpdater:
    """Adds damped gradients to selected rows of a matrix.

    The cost of a scatter-add is per element, so each pair of floats is processed as one complex number.
    """

    def __init__(self, max_shape: tuple[int, int], learning_rate: float) -> None:
        self._pairs = np.arange(math.prod(max_shape) // 2).reshape(max_shape[0], -1)
        self._rate = learning_rate

    def __call__(
        self, embeddings: np.ndarray, rows: np.ndarray, gradients: np.ndarray
    ) -> None:
        rows, gradients = rows.ravel(), gradients.reshape(rows.size, -1)
        gradients *= self._rate / (
            np.bincount(rows)[rows, None].astype(np.float32) + _DAMPING
        )
        flat_indices = self._pairs.take(rows, axis=0).ravel()
        np.add.at(
            embeddings.view(np.complex64).ravel(),
            flat_indices,
            gradients.view(np.complex64).ravel(),
        )


def _apply_nce_step(
    embeddings: np.ndarray,
    hidden: np.ndarray,
    candidates: np.ndarray,
    updater: _SparseUpdater,
) -> np.ndarray:
    """Apply an NCE gradient ascent step to the output `embeddings`, and return the gradient with respect to `hidden`.

    Each row of `candidates` holds the targets of a group of tokens, followed by their noise samples. The log frequency
    in a logit cancels against that of the noise distribution, leaving the dot product minus log(number of samples).
    """
    grouped = hidden.reshape(len(candidates), _TOKENS_PER_NOISE_GROUP, -1)
    vectors = embeddings.take(candidates, axis=0)
    target_vectors = vectors[:, :_TOKENS_PER_NOISE_GROUP]
    noise_vectors = vectors[:, _TOKENS_PER_NOISE_GROUP:]
    target_error = (
        1
        - _nce_posterior(
            np.einsum("gtw,gtw->gt", grouped, target_vectors), noise_vectors.shape[1]
        )[..., None]
    )
    noise_error = _nce_posterior(grouped @ noise_vectors.mT, noise_vectors.shape[1])
    hidden_grad = target_error * target_vectors - noise_error @ noise_vectors
    updater(
        embeddings,
        candidates,
        np.hstack([target_error * grouped, -(noise_error.mT @ grouped)]),
    )
    return hidden_grad.reshape(hidden.shape)


def _nce_posterior(dot_products: np.ndarray, num_noise: int) -> np.ndarray:
    """Return the probability that a candidate is the target, using the tanh form of the sigmoid to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * (dot_products - math.log(num_noise)))


def _iter_batches(indices: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        indices[start : start + batch_size]
        for start in range(0, len(indices), batch_size)
    )


def _with_unigram_bias(embeddings: np.ndarray, unigram_probs: np.ndarray) -> np.ndarray:
    biased = embeddings.copy()
    biased[:, 0] += np.log(unigram_probs)
    return biased


def _log_softmax_at(logits: np.ndarray, targets: np.ndarray | int) -> np.ndarray:
    """Return the log-softmax of each column of `logits` at the row given by `targets`. Overwrites `logits`."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(logits.shape[1])]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))
