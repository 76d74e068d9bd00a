"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy.

Each word vector is the sum of the hashed embeddings of the word and its prefixes, so inflected
forms share parameters. Filters of several widths are convolved over the vectors. K-max pooling
keeps the top two activations per filter, so a single outlier word has less influence than several
matches. The pooled features feed a logistic output layer.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from cohortline.llm.arrays import mix64
from cohortline.llm.training import sigmoid

_WORD_PATTERN = re.compile(r"\w+")
_SHORTEST_STEM, _LONGEST_STEM = 3, 7
_LETTER_FACTORS = mix64(np.arange(1, _LONGEST_STEM + 1, dtype=np.uint64))
_WINDOWS_AT_ONCE = 2**16

# Smoothing pseudo-count that shrinks each term's label association toward zero.
_PRIOR_COUNT = 8


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters.

    Each epoch reshuffles the texts and takes one gradient step per text, without truncation.
    """

    buckets: int = 2**19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    maxima: int = 2
    epochs: int = 3
    learning_rate: float = 0.02
    word_dropout: float = 0.1

    def hashed_words(self, text: str) -> np.ndarray:
        """Return hash bucket ids: one row for the lowercased words and one per prefix length."""
        words = _WORD_PATTERN.findall(text.lower())
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        chars = (
            np.array(words, f"U{_LONGEST_STEM}")
            .view(np.uint32)
            .reshape(-1, _LONGEST_STEM)
        )
        stems = (chars * _LETTER_FACTORS).T.cumsum(axis=0)[_SHORTEST_STEM - 1 :]
        return (
            np.vstack([word_hashes, mix64(stems)]) % np.uint64(self.buckets)
        ).astype(np.int32)


class ConvolutionalNetwork:
    """A binary classifier, trained at construction on hashed texts and their 0/1 labels."""

    def __init__(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, settings: NetworkSettings
    ):
        self.settings = settings
        rng = np.random.default_rng(0)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        shape = len(widths), widths.max(), settings.dimensions
        # Filters are zero-padded to the maximum width.
        self._reach = (np.arange(widths.max()) < widths[:, None])[:, :, None]
        self.filters = (rng.normal(0, 0.1, shape) * self._reach).astype(np.float32)
        self.filters[:, :, 0] += self._reach[:, :, 0] / widths[:, None]
        self.filter_biases = np.zeros((len(widths), 1), np.float32)
        self.output = np.zeros((len(widths), settings.maxima), np.float32)
        self.output[:, 0] = 1 / len(widths)
        self.output_bias = np.zeros(1, np.float32)
        # Gradients only reach the words selected by pooling. Initialize one dimension with each
        # term's association with label 1, so predictive words are selected from the first step.
        self.embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
        self.embeddings[:, 0] = _compute_label_association(
            texts, labels, settings.buckets
        )
        self._train(texts, labels, rng)

    def logit(self, words: np.ndarray) -> float:
        """Return the log odds of label 1 for a hashed text, without truncation."""
        vectors = self._vectors(words)
        overlap = self.filters.shape[1] - 1
        top_k = np.empty((len(self.filters), 0), np.float32)
        for start in range(0, len(vectors) - overlap, _WINDOWS_AT_ONCE):
            activations = self._responses(
                vectors[start : start + _WINDOWS_AT_ONCE + overlap]
            )
            top_k, _ = self._max_pool(np.hstack([top_k, activations]))
        pooled = np.maximum(top_k + self.filter_biases, 0)
        return float(np.vdot(self.output, pooled) + self.output_bias[0])

    def gradients(
        self, words: np.ndarray, label: int
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return log-loss gradients for ``dense_parameters``, bucket ids and bucket gradients."""
        vectors = self._vectors(words)
        width = self.filters.shape[1]
        top_k, positions = self._max_pool(self._responses(vectors))
        pooled = np.maximum(top_k + self.filter_biases, 0)
        error = sigmoid(np.vdot(self.output, pooled) + self.output_bias) - label
        d_pooled = error * self.output * (pooled > 0)
        indices = positions[:, :, None] + np.arange(width)
        d_filters = (d_pooled[:, :, None, None] * vectors[indices]).sum(
            axis=1
        ) * self._reach
        is_word = (indices >= width) & (indices < width + words.shape[1])
        d_words = (d_pooled[:, :, None, None] * self.filters[:, None])[is_word]
        grads = [d_filters, d_pooled.sum(axis=1, keepdims=True), error * pooled, error]
        return (
            grads,
            words[:, indices[is_word] - width].ravel(),
            np.tile(d_words, (len(words), 1)),
        )

    def dense_parameters(self) -> list[np.ndarray]:
        """Return all trainable parameters except the embeddings."""
        return [self.filters, self.filter_biases, self.output, self.output_bias]

    def _train(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run stochastic gradient descent, decaying the learning rate linearly to zero."""
        rows = [
            row
            for _ in range(self.settings.epochs)
            for row in rng.permutation(len(texts))
        ]
        learning_rates = np.linspace(
            self.settings.learning_rate, 0, len(rows), endpoint=False
        )
        for row, learning_rate in zip(rows, learning_rates.astype(np.float32)):
            keep_mask = rng.random(texts[row].shape[1]) >= self.settings.word_dropout
            grads, buckets, d_buckets = self.gradients(
                texts[row][:, keep_mask], int(labels[row])
            )
            for parameter, gradient in zip(self.dense_parameters(), grads):
                parameter -= learning_rate * gradient
            np.subtract.at(self.embeddings, buckets, learning_rate * d_buckets)

    def _vectors(self, words: np.ndarray) -> np.ndarray:
        """Return the word vectors, zero-padded by one filter width at each end."""
        width = self.filters.shape[1]
        vectors = np.zeros(
            (words.shape[1] + 2 * width, self.settings.dimensions), np.float32
        )
        for buckets in words:
            vectors[width:-width] += self.embeddings.take(buckets, axis=0)
        return vectors

    def _responses(self, vectors: np.ndarray) -> np.ndarray:
        """Return each filter's convolution output at each position, before adding the bias."""
        width = self.filters.shape[1]
        windows = np.hstack(
            [vectors[i : len(vectors) - width + 1 + i] for i in range(width)]
        )
        return self.filters.reshape(len(self.filters), -1) @ windows.T

    def _max_pool(self, activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top-k activations and positions, masking the input in place."""
        filters = np.arange(len(activations))
        top_k = np.empty_like(self.output)
        positions = np.empty(top_k.shape, np.intp)
        for rank in range(self.settings.maxima):
            positions[:, rank] = best = activations.argmax(axis=1)
            top_k[:, rank], activations[filters, best] = (
                activations[filters, best],
                -np.inf,
            )
        return top_k, positions


def _compute_label_association(
    texts: Sequence[np.ndarray], labels: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Score each term from 0 to 1 by how far its rate of label 1 exceeds the base rate."""
    counts = np.zeros((2, num_buckets))
    for words, label in zip(texts, labels):
        terms, term_counts = np.unique(words, return_counts=True)
        counts[label, terms] += np.sqrt(term_counts)
    base_rate = (counts[1].sum() + 1) / (counts.sum() + 2)
    excess = (counts[1] - base_rate * counts.sum(axis=0)) / (1 - base_rate)
    return np.maximum(excess, 0) / (counts.sum(axis=0) + _PRIOR_COUNT)
