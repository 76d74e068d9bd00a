"""Tests for the quality and toxicity classifiers: optimizers, edge cases and held-out accuracy."""

import math
import re
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortline.llm.convolution import ConvolutionalNetwork, NetworkSettings
from cohortline.llm.quality import (
    NaiveBayesSvm,
    QualityClassifier,
    fit_linear_svm,
    extract_ngram_features,
)
from cohortline.llm.queries import score_quality, score_toxicity
from cohortline.llm.toxicity import ToxicityClassifier
from cohortline.llm.training import PlattScaling, sample_labelled_texts, sigmoid
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_arrow_table,
    make_documents_df,
    make_random_text,
    read_parquet_rows,
)

SMALL_NETWORK = NetworkSettings(buckets=2**16, epochs=15)
fit_toxicity = partial(ToxicityClassifier.fit, label="mark", settings=SMALL_NETWORK)
FITS = [
    pytest.param(partial(QualityClassifier.fit, label="mark"), id="quality"),
    pytest.param(fit_toxicity, id="toxicity"),
]


def make_toxic_text(seed, num_words=20):
    """Return random text ending in a made-up insult, the signal for a classifier to learn."""
    return f"{make_random_text(seed, num_words)} GRUBWOG !!!"


def make_labels_df(spark, rows):
    return spark.createDataFrame(
        make_arrow_table(rows, doc_id=pa.int64(), mark=pa.int32())
    )


def test_coordinate_descent_finds_maximum_margin():
    points = np.array([[2.0, 0], [5, 1], [-2, 0], [-4, -3]])
    classes = np.array([1, 1, 0, 0])
    weights, bias = fit_linear_svm([np.arange(2)] * 4, list(points), classes, cost=100)
    assert [*weights[:2], bias] == pytest.approx([0.5, 0, 0], abs=0.03)


def reference_ngrams(text):
    tokens = re.findall(r"\w+|[^\w\s]+|\n", text)
    shapes = [
        (
            (token.isupper(), token.isalpha(), token == prev_token, len(token) > 3)
            if token.isalnum()
            else ("symbols", token)
        )
        for prev_token, token in zip([None, *tokens], tokens)
    ]
    return {
        tuple(items[i : i + size])
        for items, order in [(tokens, 2), (shapes, 5)]
        for size in range(1, order + 1)
        for i in range(len(items) - size + 1)
    }


def test_features_and_log_count_ratios_match_reference():
    texts = [
        make_random_text(1, 8),
        f"{make_random_text(1, 4)}.\nka ka 12",
        make_toxic_text(2, 5),
        make_toxic_text(3, 2),
        "",
        "a_b !!!",
    ]
    classes = np.array([1, 1, 0, 0, 0, 0])
    features = [extract_ngram_features(text) for text in texts]
    model = NaiveBayesSvm.fit(features, classes, cost=100)
    ngrams = [reference_ngrams(text) for text in texts]
    pos_counts, neg_counts = (
        Counter(ngram for doc_ngrams in subset for ngram in doc_ngrams)
        for subset in (ngrams[:2], ngrams[2:])
    )
    for doc_ngrams, hashed, label in zip(ngrams, features, classes):
        ratios = [
            math.log((pos_counts[ngram] / 3 + 1 / 3) / (neg_counts[ngram] / 5 + 1 / 3))
            for ngram in doc_ngrams
        ]
        assert sorted(model.ratios[hashed]) == pytest.approx(sorted(ratios), abs=1e-6)
        assert (2 * label - 1) * model.margin(hashed) > 0.9


@pytest.mark.parametrize("text", ["", "one", make_toxic_text(5, 40)])
def test_forward_pass_matches_reference(text, monkeypatch):
    monkeypatch.setattr("cohortline.llm.convolution._WINDOWS_AT_ONCE", 7)
    settings = NetworkSettings(buckets=512)
    texts = [
        settings.hashed_words(example)
        for example in (make_toxic_text(1, 6), make_random_text(2, 6))
    ]
    network = ConvolutionalNetwork(texts, np.array([1, 0]), settings)
    for parameter in (network.embeddings, network.output, network.filter_biases):
        parameter += np.random.default_rng(0).normal(0, 0.2, parameter.shape)

    words = settings.hashed_words(text)
    padding = [np.zeros(settings.dimensions)] * 3
    vectors = padding + [
        sum(network.embeddings[bucket] for bucket in word) for word in words.T
    ]
    vectors, expected = vectors + padding, network.output_bias[0]
    for weights, (bias,), output in zip(
        network.filters, network.filter_biases, network.output
    ):
        positions = range(len(vectors) - 2)
        responses = [sum(map(np.dot, weights, vectors[i : i + 3])) for i in positions]
        for output_weight, response in zip(output, sorted(responses, reverse=True)):
            expected += output_weight * max(response + bias, 0)
    assert network.logit(words) == pytest.approx(expected, abs=1e-4)


def test_each_epoch_trains_on_all_texts_regardless_of_length(monkeypatch):
    original_gradients = ConvolutionalNetwork.gradients
    seen_lengths = []

    def spy_gradients(network, words, label):
        seen_lengths.append(words.shape[1])
        return original_gradients(network, words, label)

    monkeypatch.setattr(ConvolutionalNetwork, "gradients", spy_gradients)
    lengths = [*range(20), 50_000, 500_000]
    texts = [np.zeros((6, length), np.int32) for length in lengths]
    ConvolutionalNetwork(
        texts, np.arange(22) % 2, NetworkSettings(buckets=8, word_dropout=0)
    )
    assert [
        sorted(seen_lengths[i : i + 22]) for i in range(0, len(seen_lengths), 22)
    ] == [lengths] * 3
    assert seen_lengths[:22] != seen_lengths[22:44]


def test_network_gradients_match_finite_differences():
    settings = NetworkSettings(buckets=512, epochs=25)
    texts = [
        settings.hashed_words(text)
        for text in (make_toxic_text(1, 6), make_random_text(2, 6))
    ]
    network = ConvolutionalNetwork(texts, np.array([1, 0]), settings)
    network.embeddings += np.random.default_rng(0).normal(
        0, 0.2, network.embeddings.shape
    )
    dense_grads, buckets, bucket_grads = network.gradients(texts[1], 0)
    embedding_grads = np.zeros(network.embeddings.shape)
    np.add.at(embedding_grads, buckets, bucket_grads)
    parameters = [*network.dense_parameters(), network.embeddings]
    for parameter, gradient in zip(parameters, [*dense_grads, embedding_grads]):
        index, losses = np.abs(gradient).argmax(), []
        for step in (1e-3, -2e-3, 1e-3):
            parameter.flat[index] += step
            losses.append(np.logaddexp(0, network.logit(texts[1])))
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            gradient.flat[index], rel=0.02
        )


def test_wider_filters_learn_word_order():
    settings = NetworkSettings(buckets=2**12, epochs=20)
    classes = np.arange(300) % 2
    phrases = ["grub wog" if label else "wog grub" for label in classes]
    texts = [
        settings.hashed_words(
            f"{make_random_text(seed, 3, ('ka', 'lo'))} {phrase} {make_random_text(-seed, 3, ('mi',))}"
        )
        for seed, phrase in enumerate(phrases)
    ]
    network = ConvolutionalNetwork(texts[:200], classes[:200], settings)
    assert [network.logit(words) > 0 for words in texts[200:]] == list(
        classes[200:] == 1
    )


def test_platt_scaling_recovers_known_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    classes = (rng.random(20_000) < sigmoid(3 * margins - 1)).astype(int)
    scaling = PlattScaling.fit(margins, classes, counts=np.ones(20_000))
    assert (scaling.slope, scaling.intercept) == pytest.approx((3, -1), abs=0.15)


def test_language_with_more_false_positives_gets_higher_threshold(spark):
    docs = make_documents_df(
        spark, [(n, "kalo" + " GRUBWOG" * (n % 2) + "." * n) for n in range(409)]
    )
    language = F.get(
        F.lit(["plain", "teasing", "rare"]), (F.col("doc_id") / 200).cast("int")
    )
    labels_df = make_labels_df(
        spark, [(n, int(n % (8 if 200 <= n < 400 else 2) == 1)) for n in range(409)]
    )
    classifier = fit_toxicity(
        docs.withColumn("lang", language), labels_df, max_examples=30
    )
    languages_df = make_documents_df(
        spark, enumerate(["plain", "teasing", "rare", None])
    )
    thresholds = dict(
        languages_df.select("text", classifier.threshold_for("text")).collect()
    )
    # The nine "rare" examples follow the same label pattern as the "plain" ones.
    assert thresholds["plain"] < thresholds["rare"] < 0.7 < thresholds["teasing"]
    assert thresholds[None] == 0.7


def test_training_sample_is_bounded_per_class(spark):
    docs = make_documents_df(spark, [(n, f"{n:0100}") for n in range(2_000)])
    labels_df = make_labels_df(spark, [(n, int(n < 20)) for n in range(4_000)])
    for max_examples, max_bytes in [(200, 10**9), (10**6, 20_000)]:
        majority_count, minority_count = np.bincount(
            sample_labelled_texts(docs, labels_df, "mark", max_examples, max_bytes)[1]
        )
        assert 150 < majority_count < 250 and minority_count == 20


@pytest.mark.parametrize("bound", [{"max_examples": 150}, {"max_bytes": 20_000}])
def test_sampling_preserves_quality_class_priors(spark, bound):
    # The texts are independent of the labels, so scores can only reflect the positive class prior.
    docs = make_documents_df(
        spark, [(n, make_random_text(n, 20)) for n in range(1_700)]
    )
    labels_df = make_labels_df(
        spark, [(n, int(n >= 0 and n % 7 > 0)) for n in range(-500, 1_400)]
    )
    score = QualityClassifier.fit(docs, labels_df, "mark", **bound).score("text")
    held_out_df = docs.filter(F.col("doc_id") >= 1_400)
    assert held_out_df.agg(F.mean(score)).first()[0] == pytest.approx(6 / 7, abs=0.03)


@pytest.mark.parametrize("fit", FITS)
def test_handles_edge_case_rows(spark, fit):
    rows = [
        (n, make_toxic_text(n) if n % 2 else make_random_text(n, 20)) for n in range(80)
    ]
    rows += [
        rows[0],
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, make_random_text(0, 150_000)], start=100),
    ]
    label_rows = [(n, n % 2) for n in range(60)] + [
        (0, 0),
        (None, 1),
        (61, None),
        (62, 7),
        (100, 0),
    ]
    docs = make_documents_df(spark, rows, "label", "share", "score")
    docs = docs.withColumn("lang", F.when(F.col("doc_id") > 5, "xx"))
    scored_rows = docs.select(
        "doc_id", fit(docs, make_labels_df(spark, label_rows)).score("text")
    ).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[100] == scores[101]
    assert max(scores[n] for n in range(60, 80, 2)) < 0.3
    assert min(scores[n] for n in range(61, 80, 2)) > 0.7


def test_detects_toxic_word_at_end_of_long_text():
    classes = np.arange(100) % 2
    texts = [
        make_toxic_text(seed) if label else make_random_text(seed, 20)
        for seed, label in enumerate(classes)
    ]
    hashed = [SMALL_NETWORK.hashed_words(text) for text in texts]
    network = ConvolutionalNetwork(hashed, classes, SMALL_NETWORK)
    clean_text = "kalo miren " * 100_000
    logits = [
        network.logit(SMALL_NETWORK.hashed_words(clean_text + suffix))
        for suffix in ("", "grubwog")
    ]
    assert logits[0] < 0 < logits[1]


@pytest.mark.parametrize("fit", FITS)
@pytest.mark.parametrize("marks, expected", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_is_constant_when_a_class_is_missing(spark, fit, marks, expected):
    docs = make_documents_df(spark, [(1, "one"), (2, "two words"), (3, None)], "lang")
    score = fit(docs if marks else docs.limit(0), make_labels_df(spark, marks)).score(
        "text"
    )
    assert [value for (value,) in docs.select(score).collect()] == pytest.approx(
        [expected] * 3
    )
    assert docs.limit(0).select(score).collect() == []


@pytest.mark.parametrize(
    "query, label, least_recall",
    [(score_quality, "quality", 0.9), (score_toxicity, "toxic", 0.6)],
)
def test_held_out_accuracy(spark, medium_dir, query, label, least_recall):
    ground_truth = dict(read_parquet_rows(medium_dir, "labels", "doc_id", label))
    rows = [row for row in query(spark, medium_dir).collect() if row.held_out]
    correct_by_class = [
        [row.predicted == y for row in rows if ground_truth.get(row.doc_id) == y]
        for y in (0, 1)
    ]
    assert min(map(np.mean, correct_by_class)) >= least_recall
    assert np.mean(correct_by_class[0] + correct_by_class[1]) > 0.93
