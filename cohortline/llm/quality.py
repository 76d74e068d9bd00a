"""Document quality classifier using a support vector machine with naive Bayes features (NBSVM).

Each n-gram's indicator is scaled by the log ratio of its counts in the two classes (Wang and
Manning, "Baselines and Bigrams", 2012), and a linear hinge-loss model is fitted to the result by
dual coordinate descent (Hsieh et al., 2008).
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_64_intdigest

from cohortline.llm.arrays import GOLDEN_GAMMA, iter_decoded, mix64, run_start_mask
from cohortline.llm.corpus import to_utf8_bytes
from cohortline.llm.tasks import call_on_batches
from cohortline.llm.training import (
    NUM_FOLDS,
    PlattScaling,
    count_by_class,
    assign_fold,
    sample_labelled_texts,
)

NUM_FEATURES = 2**20

_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]+|\n")
_TOKEN_ORDER, _SHAPE_ORDER = 2, 5
_SHORT_WORD_LENGTH = 3
_TOLERANCE = 0.05


def extract_ngram_features(text: str) -> np.ndarray:
    """Return the distinct hashed token n-grams and word-shape n-grams of a text.

    A token is a word, a run of symbols or a newline. A word's shape encodes only whether it is
    short, alphabetic, uppercase and equal to the previous word, so it generalizes across languages.
    """
    tokens = _TOKEN_PATTERN.findall(text)
    hashes, lengths, is_word, is_alpha, is_upper = (
        np.fromiter(map(feature_fn, tokens), np.uint64, len(tokens))
        for feature_fn in (
            xxh3_64_intdigest,
            len,
            str.isalnum,
            str.isalpha,
            str.isupper,
        )
    )
    word_shapes = ((is_upper * 2 + is_alpha) * 2 + run_start_mask(hashes)) * 2
    shapes = np.where(
        is_word, word_shapes + (lengths > _SHORT_WORD_LENGTH) + 1, ~hashes
    )
    ngrams = np.concatenate(
        _hash_ngrams(hashes, _TOKEN_ORDER) + _hash_ngrams(shapes, _SHAPE_ORDER)
    )
    features = np.sort((mix64(ngrams) & np.uint64(NUM_FEATURES - 1)).astype(np.int32))
    return features[run_start_mask(features)]


def _hash_ngrams(hashes: np.ndarray, max_order: int) -> list[np.ndarray]:
    ngrams = [hashes]
    for offset in range(1, max_order):
        ngrams.append(ngrams[-1][:-1] * GOLDEN_GAMMA + hashes[offset:])
    return ngrams


def fit_linear_svm(
    indices: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    labels: np.ndarray,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM to sparse rows with 0/1 labels and return its weights and bias.

    Each step solves the dual problem exactly for one row's Lagrange multiplier. Training stops when
    every projected gradient in a full epoch is near zero.
    """
    weights, bias = np.zeros(NUM_FEATURES), 0.0
    signs = (2.0 * labels - 1).tolist()
    alphas = [0.0] * len(labels)
    hessian_diag = [float(row @ row) + 1 for row in values]
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > _TOLERANCE:
        max_violation = 0.0
        for row in rng.permutation(len(labels)).tolist():
            gradient = (
                signs[row] * (weights.take(indices[row]) @ values[row] + bias) - 1
            )
            new_alpha = min(max(alphas[row] - gradient / hessian_diag[row], 0.0), cost)
            if new_alpha != alphas[row]:
                step, alphas[row] = (new_alpha - alphas[row]) * signs[row], new_alpha
                weights[indices[row]] += step * values[row]
                bias += step
                max_violation = max(max_violation, abs(gradient))
    return weights, bias


@dataclass(frozen=True)
class NaiveBayesSvm:
    """A linear model over binary features that are scaled by ``ratios`` and then L2-normalized."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, examples: Sequence[np.ndarray], labels: np.ndarray, cost: float
    ) -> "NaiveBayesSvm":
        """Fit the model to per-example feature indices and 0/1 labels."""
        counts = np.zeros((2, NUM_FEATURES), np.float32)
        for features, label in zip(examples, labels):
            counts[label, features] += 1
        # Smooth in proportion to class size so that unseen n-grams get a log ratio of zero.
        class_sizes = np.bincount(labels, minlength=2)[:, None] + 1
        rates = counts / class_sizes + 1 / class_sizes.min()
        ratios = np.log(rates[1] / rates[0]).astype(np.float32)
        values = [_l2_normalize(ratios[features]) for features in examples]
        weights, bias = fit_linear_svm(examples, values, labels, cost)
        return cls(ratios, weights.astype(np.float32), bias)

    def margin(self, features: np.ndarray) -> float:
        """Return the signed margin. Positive values predict label 1."""
        return (
            float(
                self.weights.take(features) @ _l2_normalize(self.ratios.take(features))
            )
            + self.bias
        )


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    return values / (np.sqrt(values @ values) or 1)


@dataclass(frozen=True)
class QualityClassifier:
    """Estimates the probability that a text has label 1."""

    model: NaiveBayesSvm
    scaling: PlattScaling

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_examples: int = 3_000,
        max_bytes: int = 2**24,
        cost: float = 1.0,
    ) -> "QualityClassifier":
        """Train on the ``text`` of documents labelled 0 or 1 in ``labels``, joined on ``doc_id``.

        Each class is capped at roughly ``max_examples`` untruncated texts and ``max_bytes``; see
        ``sample_labelled_texts`` for edge cases. Scores are calibrated on cross-validated margins,
        with each class reweighted to its full labelled count so sampling preserves the class
        priors. With no labels every text scores 0.5; with a single class all scores favour it.
        """
        texts, classes = sample_labelled_texts(
            docs, labels, label, max_examples, max_bytes
        )
        features = [extract_ngram_features(text) for text in texts]
        margins = np.zeros(len(texts))
        folds = np.array([assign_fold(text) for text in texts])
        for fold in range(NUM_FOLDS) if len(set(classes)) == 2 else ():
            is_train = folds != fold
            model = NaiveBayesSvm.fit(
                list(compress(features, is_train)), classes[is_train], cost
            )
            margins[~is_train] = [
                model.margin(example) for example in compress(features, ~is_train)
            ]
        sample_weights = (
            count_by_class(docs, labels, label)[classes] / np.bincount(classes)[classes]
        )
        scaling = PlattScaling.fit(margins, classes, counts=sample_weights)
        return cls(NaiveBayesSvm.fit(features, classes, cost), scaling)

    def score(self, text: Column | str) -> Column:
        """Score the full text from 0 to 1. Null is treated as an empty string.

        Returns a column expression, so no rows are dropped and other columns are unaffected.
        """
        return call_on_batches(self._score_all, "double", to_utf8_bytes(text))

    def _score_all(self, texts: pa.Array) -> pa.Array:
        margins = [
            self.model.margin(extract_ngram_features(text))
            for text in iter_decoded(texts)
        ]
        return pa.array(self.scaling(np.array(margins)))
