"""A convolutional text classifier (Kim, "Convolutional Neural Networks for Sentence Classification", EMNLP 2014).

Each word embedding is the sum of three rows of a hashed embedding table: two for the word, to mitigate hash
collisions, and one for its stem, which inflected forms share. Convolution filters of several widths are applied to
the embeddings, followed by global max pooling and a logistic output layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from aerotally.llm.words import (
    RaggedArray,
    bounds_from_sizes,
    distinct,
    mix64,
    tokenize_normalized,
    concat_ranges,
)
from aerotally.session import register_pickle_by_value

register_pickle_by_value(__name__)

Weights = dict[str, np.ndarray]

ROWS_PER_WORD = 3
PADDING = 0
# Long texts are convolved in chunks of this many words to bound memory use.
STRETCH = 1 << 14


@dataclass(frozen=True)
class ConvNet:
    """Network architecture and training hyperparameters. Weights are stored separately as plain arrays."""

    table_rows: int = 1 << 20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    stem_bytes: int = 4
    steps: int = 800
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.3
    word_dropout: float = 0.2
    seed: int = 0

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Map words to embedding indices. Each text is right-padded, so none is empty and no filter spans two texts."""
        words = tokenize_normalized(texts)
        word_hashes = words.hashes()
        stem_hashes = mix64(words.hashes(self.stem_bytes).values)
        hashes = np.stack(
            [word_hashes.values, word_hashes.values >> np.uint64(32), stem_hashes],
            axis=1,
        ).astype(np.uint32)
        bounds = bounds_from_sizes(word_hashes.sizes() + max(self.widths))
        embedding_indices = np.full((bounds[-1], ROWS_PER_WORD), PADDING, np.int32)
        embedding_indices[concat_ranges(bounds[:-1], word_hashes.sizes())] = (
            hashes % np.uint32(self.table_rows - 1) + 1
        )
        return RaggedArray(embedding_indices, bounds)

    def predict(self, weights: Weights, texts: RaggedArray) -> np.ndarray:
        """Return the probability that each encoded text belongs to class 1."""
        pooled = np.zeros((len(texts.bounds) - 1, len(weights["bias"])), np.float32)
        text_indices = texts.owners()
        for start in range(0, len(text_indices), STRETCH):
            chunk_indices = text_indices[start : start + STRETCH]
            text_starts = np.flatnonzero(np.diff(chunk_indices, prepend=-1))
            chunk_max = np.maximum.reduceat(
                self._responses(weights, texts, start, len(chunk_indices))[1],
                text_starts,
                axis=1,
            )
            pooled[chunk_indices[text_starts]] = np.maximum(
                pooled[chunk_indices[text_starts]], chunk_max.T + weights["bias"]
            )
        return _sigmoid(
            pooled.astype(np.float64) @ weights["output"] + weights["offset"]
        )

    def fit(self, examples: Sequence[np.ndarray], labels: np.ndarray) -> Weights:
        """Minimise log loss, using Adam for the dense weights and sparse SGD for the embedding table.

        Batches are class-balanced. If either class is missing, the model predicts the smoothed prior of class 1.
        Word dropout never removes a text's most predictive word, since that could invalidate its label.
        """
        rng = np.random.default_rng(self.seed)
        weights = self._initial_weights(rng)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if min(map(len, class_indices)) == 0:
            weights["output"][:] = 0
            weights["offset"][:] = np.log(
                (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
            )
            return weights
        weights["table"][:, 0] = self._evidence(examples, labels)
        top_word_positions = np.array(
            [weights["table"][example, 0].sum(axis=1).argmax() for example in examples]
        )
        moments = {
            name: np.zeros((2, *values.shape))
            for name, values in weights.items()
            if name != "table"
        }
        for step in range(1, self.steps + 1):
            batch_indices = np.concatenate(
                [rng.choice(indices, self.batch_size // 2) for indices in class_indices]
            )
            batch = _concat_examples([examples[index] for index in batch_indices])
            dropout_mask = rng.random(len(batch.values)) < self.word_dropout
            dropout_mask[batch.bounds[:-1] + top_word_positions[batch_indices]] = False
            batch.values[dropout_mask] = PADDING
            gradients, embedding_indices = self.gradients(
                weights, batch, labels[batch_indices]
            )
            lr_decay = 1 - (step - 1) / self.steps
            np.subtract.at(
                weights["table"],
                embedding_indices,
                lr_decay * self.embedding_rate * gradients["table"],
            )
            weights["table"][PADDING] = 0
            for name, (first_moment, second_moment) in moments.items():
                first_moment += 0.1 * (gradients[name] - first_moment)
                second_moment += 0.001 * (gradients[name] ** 2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
                )
                weights[name] -= lr_decay * self.learning_rate * update
        return weights

    def gradients(
        self, weights: Weights, texts: RaggedArray, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the mean log loss gradients and the embedding index for each row of the sparse ``table`` gradient."""
        windows, activations = self._responses(weights, texts, 0, len(texts.values))
        max_positions = np.stack(
            [
                activations[:, start:end].argmax(axis=1) + start
                for start, end in pairwise(texts.bounds)
            ]
        )
        pooled = np.maximum(
            activations[np.arange(len(activations)), max_positions] + weights["bias"], 0
        )
        logit_grad = (
            _sigmoid(pooled @ weights["output"] + weights["offset"]) - labels
        ) / len(labels)
        activation_grad = logit_grad[:, None] * weights["output"] * (pooled > 0)
        embedding_grad = (activation_grad[:, :, None] * weights["filters"]).reshape(
            -1, self.dimensions
        )
        gradients = {
            "offset": logit_grad.sum(keepdims=True),
            "output": logit_grad @ pooled,
            "bias": activation_grad.sum(axis=0),
            "filters": np.einsum("tf,tfw->fw", activation_grad, windows[max_positions])
            * self._footprints(),
            "table": np.repeat(embedding_grad, ROWS_PER_WORD, axis=0).astype(
                np.float32
            ),
        }
        return (
            gradients,
            texts.values[
                max_positions[:, :, None] + np.arange(max(self.widths))
            ].ravel(),
        )

    def _responses(
        self, weights: Weights, texts: RaggedArray, start: int, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``count`` sliding windows beginning at ``start``, and each filter's activation on each window."""
        max_width = max(self.widths)
        embedding_indices = texts.values[start : start + count + max_width - 1]
        embeddings = np.zeros(
            (count + max_width - 1, self.dimensions), weights["table"].dtype
        )
        for indices in embedding_indices.T:
            embeddings[: len(embedding_indices)] += weights["table"].take(
                indices, axis=0
            )
        windows = np.concatenate(
            [embeddings[shift : shift + count] for shift in range(max_width)], axis=1
        )
        activations = weights["filters"] @ windows.T
        boundary_windows = (
            texts.bounds[1:, None] - np.arange(1, max_width)
        ).ravel() - start
        activations[
            :, boundary_windows[(boundary_windows >= 0) & (boundary_windows < count)]
        ] = -np.inf
        return windows, activations

    def _footprints(self) -> np.ndarray:
        """Return each filter's input mask over the widest window, so that one matrix product covers all widths."""
        input_sizes = np.repeat(self.widths, self.filters_per_width) * self.dimensions
        return np.arange(max(self.widths) * self.dimensions) < input_sizes[:, None]

    def _initial_weights(self, rng: np.random.Generator) -> Weights:
        filter_masks = self._footprints()
        filters = rng.normal(0, 0.2, filter_masks.shape) * filter_masks
        filters[:, 0] += 1
        table = rng.standard_normal((self.table_rows, self.dimensions), np.float32)
        table *= 0.01
        table[PADDING] = 0
        dense = {
            "filters": filters,
            "bias": np.zeros(len(filters)),
            "output": rng.normal(0.1, 0.1, len(filters)),
        }
        return {"table": table, "offset": np.zeros(1, np.float32)} | {
            name: np.float32(dense[name]) for name in dense
        }

    def _evidence(
        self, examples: Sequence[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Score each embedding row by how far the Wilson lower bound of its class 1 rate exceeds the base rate.

        Max pooling backpropagates to only one window per text. Initialising with this score steers that window
        towards a predictive word rather than a rare one that the network would overfit to.
        """
        doc_freq = np.zeros((2, self.table_rows), np.float32)
        for example, label in zip(examples, labels):
            doc_freq[
                label,
                distinct(
                    RaggedArray(example.ravel(), np.array([0, example.size]))
                ).values,
            ] += 1
        doc_freq[:, PADDING] = 0
        total_freq = doc_freq.sum(axis=0)
        base_rate = (doc_freq[1].sum() + 1) / (doc_freq.sum() + 2)
        z = 3.0
        margin = z * np.sqrt(
            doc_freq[0] * doc_freq[1] / np.maximum(total_freq, 1) + z * z / 4
        )
        return np.maximum(
            (doc_freq[1] + z * z / 2 - margin) / (total_freq + z * z) - base_rate, 0
        ) / (1 - base_rate)


def _concat_examples(examples: Sequence[np.ndarray]) -> RaggedArray:
    return RaggedArray(
        np.concatenate(examples),
        bounds_from_sizes([len(example) for example in examples]),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
