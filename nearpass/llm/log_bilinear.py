"""Task-local log-bilinear trigram language model (Mnih and Hinton, 2007).

Trained with noise-contrastive estimation (Mnih and Teh, 2012), using the unigram distribution as noise.
"""

import math
from typing import NamedTuple

import numpy as np

_BATCH = 2048
_NOISE_SAMPLES = 8
_NOISE_GROUP_SIZE = 16
_LEARNING_RATE = 0.1
_INITIAL_SCALE = 0.1


class Trigrams(NamedTuple):
    """Parallel arrays of the token ids at positions i - 2 (``far``), i - 1 (``near``) and i (``target``)."""

    far: np.ndarray
    near: np.ndarray
    target: np.ndarray


class LogBilinear:
    """Trigram model with P(w | u, v) proportional to unigram(w) exp(dot(r_u C_far + r_v C_near, q_w) + b_w).

    All parameters are views of the first row of ``state``. The second row holds the AdaGrad accumulators (sums of
    squared gradients), so training can resume from the averaged state of several replicas.
    """

    def __init__(self, unigram: np.ndarray, dimensions: int, state: np.ndarray):
        self.unigram = unigram
        self.dimensions = dimensions
        self.state = state.astype(np.float32).reshape(2, -1)
        self._gradient = np.zeros_like(self.state[0])
        self._inputs, self._outputs, self._positions, self._biases = self._parts(
            self.state[0]
        )

    @classmethod
    def untrained(
        cls, unigram: np.ndarray, dimensions: int, seed: int
    ) -> "LogBilinear":
        """Initialise a model that predicts the unigram distribution in every context."""
        n_params = (2 * dimensions + 1) * len(unigram) + 2 * dimensions**2
        model = cls(
            unigram, dimensions, np.stack([np.zeros(n_params), np.ones(n_params)])
        )
        model._inputs[:] = np.random.default_rng(seed).normal(
            0, _INITIAL_SCALE, model._inputs.shape
        )
        model._positions[:] = np.eye(dimensions)
        return model

    def learn(self, trigrams: Trigrams, rng: np.random.Generator) -> None:
        """Train for one shuffled epoch, padding the last noise-sharing group with repeated tokens."""
        n_groups = math.ceil(len(trigrams.target) / _NOISE_GROUP_SIZE)
        order = np.resize(
            rng.permutation(len(trigrams.target)), n_groups * _NOISE_GROUP_SIZE
        )
        noise = rng.choice(
            len(self.unigram), (n_groups, _NOISE_SAMPLES), p=self.unigram
        )
        for start in range(0, len(order), _BATCH):
            batch = Trigrams(
                *(token_ids[order[start : start + _BATCH]] for token_ids in trigrams)
            )
            self._step(
                batch,
                noise[
                    start // _NOISE_GROUP_SIZE : (start + _BATCH) // _NOISE_GROUP_SIZE
                ],
            )

    def scoring_tables(self) -> dict[str, np.ndarray]:
        """Precompute the lookup tables used by :func:`log_probabilities`.

        An unnormalised probability has one factor per context token, so a single matrix product gives the exact
        softmax denominators for all contexts.
        """
        far, near = self._inputs @ self._positions
        with np.errstate(divide="ignore"):
            biases = self._biases + np.log(self.unigram).astype(np.float32)
        denominators = (
            np.exp(far @ self._outputs.T) @ np.exp(near @ self._outputs.T + biases).T
        )
        return {
            "far": far,
            "near": near,
            "outputs": self._outputs,
            "biases": biases,
            "log_sums": np.log(denominators),
        }

    def _step(self, batch: Trigrams, noise: np.ndarray) -> None:
        contexts = np.stack([batch.far, batch.near])
        inputs = self._inputs.take(contexts, axis=0)
        predicted = inputs[0] @ self._positions[0] + inputs[1] @ self._positions[1]
        grouped = predicted.reshape(len(noise), -1, self.dimensions)
        target_vectors = self._outputs.take(batch.target, axis=0)
        noise_vectors = self._outputs.take(noise, axis=0)

        # The unigram factor cancels against the noise distribution, leaving this bias in the data-vs-noise logits.
        logit_bias = self._biases - math.log(_NOISE_SAMPLES)
        target_grad = _sigmoid(
            -np.einsum("td,td->t", predicted, target_vectors) - logit_bias[batch.target]
        )[:, None]
        noise_grad = -_sigmoid(
            noise_vectors @ grouped.mT + logit_bias[noise][:, :, None]
        )
        predicted_grad = target_grad * target_vectors + (
            noise_grad.mT @ noise_vectors
        ).reshape(predicted.shape)

        self._gradient[:] = 0
        input_grad, output_grad, position_grad, bias_grad = self._parts(self._gradient)
        _scatter_add_rows(input_grad, contexts, predicted_grad @ self._positions.mT)
        _scatter_add_rows(output_grad, batch.target, target_grad * predicted)
        _scatter_add_rows(output_grad, noise, noise_grad @ grouped)
        position_grad[:] = inputs.mT @ predicted_grad
        np.add.at(bias_grad, batch.target, target_grad[:, 0])
        np.add.at(bias_grad, noise.ravel(), noise_grad.sum(axis=2).ravel())
        self.state[1] += self._gradient**2
        self.state[0] += _LEARNING_RATE * self._gradient / np.sqrt(self.state[1])

    def _parts(self, values: np.ndarray) -> tuple[np.ndarray, ...]:
        vocab_size = len(self.unigram)
        dim = self.dimensions
        inputs, outputs, positions, biases = np.split(
            values, [vocab_size * dim, 2 * vocab_size * dim, -vocab_size]
        )
        return (
            inputs.reshape(-1, dim),
            outputs.reshape(-1, dim),
            positions.reshape(2, dim, dim),
            biases,
        )


def log_probabilities(tables: dict[str, np.ndarray], trigrams: Trigrams) -> np.ndarray:
    """Return the natural logarithm of each target token's normalised probability."""
    predicted = tables["far"].take(trigrams.far, axis=0) + tables["near"].take(
        trigrams.near, axis=0
    )
    scores = np.einsum(
        "td,td->t", predicted, tables["outputs"].take(trigrams.target, axis=0)
    )
    return (
        scores
        + tables["biases"][trigrams.target]
        - tables["log_sums"][trigrams.far, trigrams.near]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    """Add ``updates`` to the given rows in place, flattening the indices to use the ``np.add.at`` fast path."""
    width = table.shape[1]
    np.add.at(
        table.reshape(-1),
        (row_indices.reshape(-1, 1) * width + np.arange(width)).ravel(),
        updates.ravel(),
    )
