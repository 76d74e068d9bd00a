"""A convolutional toxicity classifier with per-language thresholds."""

import math
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.llm.arrays import iter_decoded
from cohortline.llm.convolution import ConvolutionalNetwork, NetworkSettings
from cohortline.llm.corpus import to_utf8_bytes
from cohortline.llm.tasks import call_on_batches
from cohortline.llm.training import (
    NUM_FOLDS,
    PlattScaling,
    validate_language_count,
    assign_fold,
    select_valid_labels,
    sample_labelled_texts,
)
from cohortline.sources.scratch import broadcast_if_small, scratch_scope


@dataclass(frozen=True)
class ToxicityClassifier:
    """Scores texts for toxicity and flags them using per-language thresholds.

    The score depends only on the text and is the probability of label 1 across all languages.
    The network's confidence varies by language, so ``language_thresholds`` holds the score at
    which that probability reaches ``threshold`` within each language.

    Scores and thresholds are column expressions, so existing rows and columns are unaffected.
    """

    network: ConvolutionalNetwork
    scaling: PlattScaling
    threshold: float
    language_thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        label: str = "toxic",
        threshold: float = 0.7,
        max_examples: int = 3_000,
        max_bytes: int = 2**24,
        prior_examples: int = 20,
        settings: NetworkSettings = NetworkSettings(),
    ) -> "ToxicityClassifier":
        """Train on document ``text``, with 0/1 labels joined from ``labels_df`` on ``doc_id``.

        The network trains on full texts, capped at about ``max_examples`` and ``max_bytes`` per
        class; see ``sample_labelled_texts`` for null and invalid rows. Scaling and thresholds are
        calibrated on all labelled documents, and only the thresholds use ``lang``. With no labels
        every text scores 0.5, and with a single class all scores favour that class.

        Each language is calibrated with ``prior_examples`` pseudo-examples distributed like the
        whole corpus, which shrinks languages with few examples towards ``threshold``. A language
        falls back to ``threshold`` if higher scores do not make label 1 more likely, since no
        other value would do better.
        """
        texts, targets = sample_labelled_texts(
            docs_df, labels_df, label, max_examples, max_bytes
        )
        features = [settings.hashed_words(text) for text in texts]
        folds = np.array([assign_fold(text) for text in texts])
        fold_models = [
            ConvolutionalNetwork(
                list(compress(features, is_train)), targets[is_train], settings
            )
            for is_train in (folds != fold for fold in range(NUM_FOLDS))
        ]
        logit = (
            _out_of_fold_logit(fold_models) if len(set(targets)) == 2 else F.lit(0.0)
        )
        counts = _count_by_logit(docs_df, select_valid_labels(labels_df, label), logit)
        scaling, thresholds = _calibrate(counts, threshold, prior_examples)
        return cls(
            ConvolutionalNetwork(features, targets, settings),
            scaling,
            threshold,
            thresholds,
        )

    def score(self, text: Column | str) -> Column:
        """Return the full text's toxicity score, from 0 to 1. Null text is treated as empty."""
        return call_on_batches(self._score_all, "double", to_utf8_bytes(text))

    def threshold_for(self, language: Column | str) -> Column:
        """Return the minimum score to flag, or ``threshold`` for a null or unknown language."""
        keys = F.lit(list(self.language_thresholds)).cast("array<string>")
        values = F.lit(list(self.language_thresholds.values())).cast("array<double>")
        language_threshold = F.try_element_at(F.map_from_arrays(keys, values), language)
        return F.coalesce(language_threshold, F.lit(self.threshold))

    def _score_all(self, texts: pa.Array) -> pa.Array:
        features = map(self.network.settings.hashed_words, iter_decoded(texts))
        return pa.array(
            self.scaling(np.fromiter(map(self.network.logit, features), float))
        )


def _out_of_fold_logit(fold_models: list[ConvolutionalNetwork]) -> Column:
    """Return the logit of each ``text`` from the model trained with its fold held out."""

    def predict_logit(text: str) -> float:
        network = fold_models[assign_fold(text)]
        return network.logit(network.settings.hashed_words(text))

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(predict_logit, iter_decoded(texts)), pa.float64())

    return call_on_batches(predict_batch, "double", to_utf8_bytes("text"))


def _count_by_logit(
    docs_df: DataFrame, labels_df: DataFrame, logit: Column
) -> pa.Table:
    """Build a histogram of the labelled documents' logits for each ``lang`` and ``label``."""
    validate_language_count(docs_df)
    with scratch_scope():
        labelled_df = docs_df.select("doc_id", "text", "lang").join(
            broadcast_if_small(labels_df), "doc_id"
        )
        scored_df = labelled_df.select(
            "lang", "label", F.round(logit, 1).alias("logit")
        )
        counts = scored_df.groupBy("lang", "label", "logit").count().toArrow()
    return counts.sort_by([(name, "ascending") for name in ("logit", "label", "count")])


def _calibrate(
    counts: pa.Table, threshold: float, prior_examples: int
) -> tuple[PlattScaling, dict[str, float]]:
    def build_histogram(bins: pa.Table) -> np.ndarray:
        bins = bins.group_by(["logit", "label"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        return np.array([column.to_numpy() for column in bins.columns], float)

    global_hist = build_histogram(counts)
    thresholds = {}
    scaling = PlattScaling.fit(*global_hist)
    total_count = global_hist[-1].sum()
    log_odds = math.log(threshold / (1 - threshold))
    for lang in counts["lang"].unique().drop_null().to_pylist():
        lang_hist = build_histogram(counts.filter(pc.field("lang") == lang))
        logits, labels, weights = np.hstack([global_hist, lang_hist])
        weights[: global_hist.shape[1]] *= prior_examples / total_count
        # Rescale weights to the corpus total so label smoothing is as weak as in the global fit.
        lang_scaling = PlattScaling.fit(
            logits, labels, weights * total_count / weights.sum()
        )
        if lang_scaling.slope > 0:
            thresholds[lang] = float(
                scaling((log_odds - lang_scaling.intercept) / lang_scaling.slope)
            )
    return scaling, thresholds
