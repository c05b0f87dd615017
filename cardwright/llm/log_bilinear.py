"""A log-bilinear language model over a fixed set of units, trained by noise-contrastive estimation (NCE).

The predicted embedding is the sum of the context embeddings, each multiplied by a position-specific matrix.
A unit's logit is the dot product of that prediction and its output embedding, plus a bias (Mnih and Hinton, 2007).
NCE discriminates targets from sampled noise without a softmax (Mnih and Teh, 2012); scoring uses the full softmax.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cardwright.llm.batches import factorize

LEARNING_RATE = 0.1
NOISE_SAMPLES = 8
# Tokens in a group share their noise samples, so the noise terms can be computed as matrix products.
GROUP_TOKENS = 32
STEP_TOKENS = 4096
SOFTMAX_ROWS = 128
SCORED_TOKENS = 1 << 19


class ModelShape(NamedTuple):
    """The number of units, the embedding dimension and the context length."""

    units: int
    dimensions: int
    context: int

    @property
    def parts(self) -> list[tuple[int, ...]]:
        """The shapes of the input embeddings, position matrices, output embeddings and biases."""
        embedding_shape = (self.units, self.dimensions)
        return [
            embedding_shape,
            (self.context * self.dimensions, self.dimensions),
            embedding_shape,
            (self.units,),
        ]

    def split(self, weights: np.ndarray) -> list[np.ndarray]:
        end_offsets = np.cumsum([np.prod(shape) for shape in self.parts])
        return [
            flat.reshape(shape)
            for flat, shape in zip(np.split(weights, end_offsets), self.parts)
        ]


def initialize_weights(shape: ModelShape, unigram: np.ndarray) -> np.ndarray:
    """Return initial weights that predict the unigram distribution regardless of context."""
    rng = np.random.default_rng(0)
    input_shape, position_shape, output_shape, _ = shape.parts
    params = [
        rng.normal(0, 0.1, input_shape),
        rng.normal(0, position_shape[0] ** -0.5, position_shape),
        np.zeros(output_shape),
    ]
    return np.concatenate([*params, np.log(unigram)], axis=None, dtype=np.float32)


class LogBilinear:
    """A log-bilinear model with all parameters in the flat array ``weights``, so replicas are easy to average."""

    def __init__(self, shape: ModelShape, weights: np.ndarray):
        self.shape = shape
        self.weights = weights.astype(np.float32)
        self._inputs, self._places, self._outputs, self._biases = shape.split(
            self.weights
        )
        self._squared_gradients = np.ones_like(self.weights)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's natural log-probability given its row of ``contexts``, normalised over all units."""
        chunks = (
            slice(start, start + SCORED_TOKENS)
            for start in range(0, len(targets), SCORED_TOKENS)
        )
        return np.concatenate(
            [
                self._normalised_scores(contexts[chunk], targets[chunk])
                for chunk in chunks
            ]
        )

    def train(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        unigram: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Run one AdaGrad pass over the shuffled tokens, sampling noise from ``unigram``."""
        n_groups = -(-len(targets) // GROUP_TOKENS)
        shuffled_indices = np.resize(
            rng.permutation(len(targets)), (n_groups, GROUP_TOKENS)
        )
        noise = rng.choice(self.shape.units, (n_groups, NOISE_SAMPLES), p=unigram)
        log_expected_noise = np.log(NOISE_SAMPLES * unigram).astype(np.float32)
        for start in range(0, n_groups, STEP_TOKENS // GROUP_TOKENS):
            batch = slice(start, start + STEP_TOKENS // GROUP_TOKENS)
            indices = shuffled_indices[batch].ravel()
            gradient = self.gradient(
                contexts.take(indices, axis=0),
                targets[indices],
                noise[batch],
                log_expected_noise,
            )
            self._squared_gradients += gradient * gradient
            self.weights += LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)

    def gradient(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise: np.ndarray,
        log_expected_noise: np.ndarray,
    ) -> np.ndarray:
        """Return the NCE log-likelihood gradient, with targets as positives and their group's ``noise`` as negatives."""
        features = self._features(contexts)
        predicted = features @ self._places
        grouped = predicted.reshape(len(noise), -1, self.shape.dimensions)
        target_embeddings = self._outputs.take(targets, axis=0)
        noise_embeddings = self._outputs.take(noise, axis=0)
        offsets = self._biases - log_expected_noise
        target_grad = _sigmoid(
            -np.einsum("td,td->t", predicted, target_embeddings) - offsets[targets]
        )[:, None]
        noise_grad = -_sigmoid(
            grouped @ noise_embeddings.swapaxes(1, 2) + offsets[noise][:, None, :]
        )

        predicted_grad = target_grad * target_embeddings + (
            noise_grad @ noise_embeddings
        ).reshape(predicted.shape)
        output_ids = np.concatenate([targets, noise.ravel()])
        param_grads = [
            self._sum_by_unit(contexts.ravel(), predicted_grad @ self._places.T),
            features.T @ predicted_grad,
            self._sum_by_unit(
                output_ids,
                np.concatenate(
                    [target_grad * predicted, noise_grad.swapaxes(1, 2) @ grouped],
                    axis=None,
                ),
            ),
            self._sum_by_unit(
                output_ids,
                np.concatenate([target_grad, noise_grad.sum(axis=1)], axis=None),
            ),
        ]
        return np.concatenate(param_grads, axis=None, dtype=np.float32)

    def _normalised_scores(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's log-softmax, normalising once per distinct context with batched matrix products."""
        dims = (self.shape.units,) * self.shape.context
        distinct_contexts, codes = factorize(np.ravel_multi_index(contexts.T, dims))
        predicted = (
            self._features(np.column_stack(np.unravel_index(distinct_contexts, dims)))
            @ self._places
        )
        augmented_predicted = np.column_stack(
            [predicted, np.ones(len(predicted), np.float32)]
        )
        augmented_outputs = np.vstack([self._outputs.T, self._biases])
        log_normalisers = np.empty(len(predicted))
        for start in range(0, len(predicted), SOFTMAX_ROWS):
            logits = (
                augmented_predicted[start : start + SOFTMAX_ROWS] @ augmented_outputs
            )
            max_logits = logits.max(axis=1)
            logits -= max_logits[:, None]
            log_normalisers[start : start + SOFTMAX_ROWS] = max_logits + np.log(
                np.exp(logits, out=logits).sum(axis=1)
            )
        logits = np.einsum(
            "td,td->t",
            predicted.take(codes, axis=0),
            self._outputs.take(targets, axis=0),
        )
        return logits + self._biases[targets] - log_normalisers[codes]

    def _features(self, contexts: np.ndarray) -> np.ndarray:
        return self._inputs.take(contexts, axis=0).reshape(
            len(contexts), len(self._places)
        )

    def _sum_by_unit(self, unit_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        columns = values.reshape(len(unit_ids), -1).T
        return np.column_stack(
            [np.bincount(unit_ids, column, self.shape.units) for column in columns]
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values.clip(-30, 30)))
