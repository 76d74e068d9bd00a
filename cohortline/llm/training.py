"""Shared text classifier utilities: bounded training samples and probability calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cohortline.llm.arrays import iter_decoded
from cohortline.llm.corpus import to_utf8_bytes
from cohortline.sources.scratch import broadcast_if_small, materialize, scratch_scope

NUM_FOLDS = 3

# Every task holds a model or threshold per language. This cap exceeds the living language count.
MAX_LANGUAGES = 10_000

_SAMPLING_HASH_RANGE = 2**52
_NEWTON_TOLERANCE = 1e-9


def sample_by_class(df: DataFrame, key: str, size: Column, budget: int) -> DataFrame:
    """Sample rows totalling about ``budget`` in size per ``label``, keeping smaller classes whole.

    Sampling uses a hash of ``key``, so it is independent of row order and partitioning. The key
    with the smallest hash is always included, so a class of large or duplicate rows is not lost.
    """
    unit_hash = (
        F.pmod(F.xxhash64(key), F.lit(_SAMPLING_HASH_RANGE)) / _SAMPLING_HASH_RANGE
    )
    fraction = F.greatest(
        budget / F.greatest(F.sum(size), F.lit(1)), F.min(F.when(size > 0, unit_hash))
    )
    fractions_df = broadcast_if_small(df.groupBy("label").agg(fraction.alias("share")))
    return (
        df.join(fractions_df, "label")
        .filter(unit_hash <= F.col("share"))
        .select(*df.columns)
    )


def validate_language_count(docs_df: DataFrame) -> int:
    """Count distinct non-null ``lang`` values, raising ``ValueError`` above ``MAX_LANGUAGES``."""
    num_languages = docs_df.select("lang").dropna().distinct().count()
    if num_languages > MAX_LANGUAGES:
        raise ValueError(f"lang has {num_languages} values, too many to be languages")
    return num_languages


def select_valid_labels(labels_df: DataFrame, label: str) -> DataFrame:
    """Return distinct (``doc_id``, ``label``) pairs whose label is 0 or 1."""
    int_labels_df = labels_df.select("doc_id", F.col(label).cast("int").alias("label"))
    return int_labels_df.filter(F.col("label").isin(0, 1)).distinct()


def sample_labelled_texts(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label: str,
    max_examples: int,
    max_bytes: int,
) -> tuple[list[str], np.ndarray]:
    """Return a sorted, deduplicated sample of full texts and their 0/1 labels.

    Each class is capped at about ``max_examples`` texts and ``max_bytes``. Labels are sampled
    before joining to the texts to avoid shuffling the corpus. Labels that are null, not 0 or 1,
    or have no matching document are ignored. Null text is treated as empty.
    """
    matched_df = select_valid_labels(labels_df, label).join(
        docs_df.select("doc_id"), "doc_id", "semi"
    )
    texts_df = docs_df.select("doc_id", to_utf8_bytes("text").alias("text"))
    with scratch_scope():
        sampled_labels_df = sample_by_class(
            materialize(matched_df), "doc_id", F.lit(1), max_examples
        )
        texts_df = (
            texts_df.join(broadcast_if_small(sampled_labels_df), "doc_id")
            .drop("doc_id")
            .distinct()
        )
        sample = sample_by_class(
            materialize(texts_df), "text", F.length("text"), max_bytes
        ).toArrow()
    sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])
    return list(iter_decoded(sample["text"])), sample["label"].to_numpy()


def count_by_class(docs_df: DataFrame, labels_df: DataFrame, label: str) -> np.ndarray:
    """Count the documents labelled 0 and 1 that ``sample_labelled_texts`` samples from."""
    matched_df = select_valid_labels(labels_df, label).join(
        docs_df.select("doc_id"), "doc_id", "semi"
    )
    return np.array(
        matched_df.agg(
            *(F.count_if(F.col("label") == value) for value in (0, 1))
        ).first()
    )


def assign_fold(text: str) -> int:
    """Hash a text to a cross-validation fold, so a model fitted on other folds never sees it."""
    return xxh3_64_intdigest(text) % NUM_FOLDS


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(np.multiply(logits, 0.5))


@dataclass(frozen=True)
class PlattScaling:
    """Converts a classifier's margins to probabilities (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, margins: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> "PlattScaling":
        """Fit to the margins of held-out rows, weighted by ``counts``.

        Targets are smoothed by class size, so perfectly separated classes give a finite slope,
        a single class gives a constant probability, and empty input gives 0.5.
        """
        positives = counts @ labels
        negatives = counts @ (1 - labels)
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design = np.column_stack([margins, np.ones(len(margins))])
        weights = np.zeros(2)

        def loss(params: np.ndarray) -> float:
            return counts @ (
                np.logaddexp(0, design @ params) - targets * (design @ params)
            )

        step = np.ones(2)
        while np.abs(step).max() > _NEWTON_TOLERANCE:
            probs = sigmoid(design @ weights)
            hessian = design.T * (counts * probs * (1 - probs)) @ design
            step = (
                np.linalg.pinv(hessian, 1e-10) @ design.T @ (counts * (targets - probs))
            )
            while (
                loss(weights + step) >= loss(weights)
                and np.abs(step).max() > _NEWTON_TOLERANCE
            ):
                step /= 2
            weights += step
        return cls(*weights.tolist())

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)
