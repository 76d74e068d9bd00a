"""Tests for language identification: code lengths against a reference coder, held-out accuracy."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortline.llm.arrays import byte_view
from cohortline.llm.context_trees import ContextTree, extract_byte_ngrams
from cohortline.llm.language import LanguageIdentifier
from cohortline.llm.queries import identify_languages
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_parquet_rows,
)

TRAINING = [make_random_text(seed, 40) for seed in range(5)] + ["", "k"]
OTHER_SYLLABLES = ("zhu", "qi", "ww", "ö", "by")


def build_context_tree(texts, order):
    ngrams = extract_byte_ngrams(*byte_view(pa.array(texts)), order)
    return ContextTree(*np.unique(ngrams, return_counts=True), order)


def reference_bits(training_texts, text, order):
    def iter_byte_contexts(content):
        padded = b"\xff" * order + content.encode()
        for i in range(order, len(padded)):
            yield [padded[i - length : i] for length in range(order, -1, -1)], padded[i]

    next_byte_counts = defaultdict(Counter)
    for contexts, byte in (
        pair for content in training_texts for pair in iter_byte_contexts(content)
    ):
        for context in contexts:
            next_byte_counts[context][byte] += 1

    def compute_probability(contexts, byte):
        escape_prob, excluded = 1.0, set()
        for counts in (
            next_byte_counts[context]
            for context in contexts
            if context in next_byte_counts
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob, excluded = escape_prob * len(counts) / total, excluded | set(
                counts
            )
        return escape_prob / (256 - len(excluded))

    return -sum(
        math.log2(compute_probability(*pair)) for pair in iter_byte_contexts(text)
    )


@pytest.mark.parametrize("order", [0, 2, 4, 6])
def test_code_lengths_match_reference(order):
    texts = [
        "",
        make_random_text("new", 50),
        "k",
        "",
        TRAINING[0],
        "日本語 unseen bytes",
        "",
    ]
    identifier = LanguageIdentifier({"xx": build_context_tree(TRAINING, order)}, order)
    expected = [reference_bits(TRAINING, text, order) for text in texts]
    assert identifier.code_lengths(pa.array(texts))[:, 0].tolist() == pytest.approx(
        expected
    )


@pytest.mark.parametrize("context", [b"ren", b" ka", b"zzz", b"zka", b"\xff\xff\xff"])
def test_byte_probabilities_sum_to_one(context):
    ngrams = int.from_bytes(context, "big") * 256 + np.arange(256)
    assert np.exp2(
        -build_context_tree(TRAINING, 3).code_lengths(ngrams)
    ).sum() == pytest.approx(1)


def test_fit_deduplicates_texts_per_language(spark):
    texts_by_lang = {
        "aa": TRAINING,
        "bb": [make_random_text(seed, 30, OTHER_SYLLABLES) for seed in range(4)],
    }
    docs = make_documents_df(
        spark,
        [
            *enumerate(texts_by_lang["aa"] * 2),
            *enumerate(texts_by_lang["bb"], start=100),
        ],
    )
    labelled_df = docs.withColumn(
        "lang", F.when(F.col("doc_id") < 100, "aa").otherwise("bb")
    )
    unseen_text = f"{make_random_text('new', 20)} zhuqi"
    (bits,) = (
        LanguageIdentifier.fit(labelled_df)
        .code_lengths(pa.array([unseen_text]))
        .tolist()
    )
    assert bits == pytest.approx(
        [reference_bits(texts, unseen_text, 4) for texts in texts_by_lang.values()]
    )


def test_rejects_too_many_distinct_languages(spark):
    with pytest.raises(ValueError, match="too many to be languages"):
        LanguageIdentifier.fit(
            spark.range(10_001).selectExpr("string(id) lang", "'words' text")
        )


def test_sampled_fit_handles_edge_case_rows(spark):
    training_rows = [(n, make_random_text(n, 50)) for n in range(40)] + [
        (0, make_random_text(0, 50)),
        (1, None),
        (None, "q"),
    ]
    training_rows += [
        (n, make_random_text(n, 50, OTHER_SYLLABLES)) for n in range(40, 80)
    ]
    language = F.when(F.col("doc_id") < 40, "aa").when(F.col("doc_id") >= 40, "bb")
    labelled_df = make_documents_df(spark, training_rows, "label", "share").withColumn(
        "lang", language
    )
    identifier = LanguageIdentifier.fit(labelled_df, max_bytes=5_000)

    mixed_language_text = (
        f"{make_random_text(1, 2_000)} {make_random_text(2, 400_000, OTHER_SYLLABLES)}"
    )
    docs = make_documents_df(
        spark, enumerate([*EDGE_CASE_TEXTS, "kalo miren", mixed_language_text])
    )
    predictions = [
        row[1]
        for row in sorted(docs.select("doc_id", identifier.identify("text")).collect())
    ]
    assert [predictions[i] for i in (0, 1, 2, 4)] == [("und", 0.0, None)] * 4
    assert all(0.5 <= predictions[i].score <= 1 for i in (3, 5, 6, 7))
    assert [prediction.lang for prediction in predictions[-2:]] == ["aa", "bb"]


def test_total_byte_budget_is_split_across_languages(spark):
    docs = make_documents_df(
        spark, [(n, make_random_text(n, 20)) for n in range(1_200)]
    )
    labelled_df = docs.withColumn("lang", (F.col("doc_id") % 20).cast("string"))
    code_lengths = [
        LanguageIdentifier.fit(labelled_df, **bound).code_lengths(
            pa.array([make_random_text("new", 200)])
        )
        for bound in ({"max_total_bytes": 20_000}, {"max_bytes": 1_000}, {})
    ]
    total_capped, per_language_capped, uncapped = code_lengths
    assert (
        total_capped.shape == (1, 20)
        and (total_capped == per_language_capped).all()
        and (total_capped > uncapped).all()
    )


def test_fit_learns_language_with_only_duplicate_texts(spark):
    docs = make_documents_df(
        spark, [(n, make_random_text(n % 2, 50)) for n in range(2_000)]
    )
    labelled_df = docs.withColumn("lang", (F.col("doc_id") % 2).cast("string"))
    assert list(LanguageIdentifier.fit(labelled_df, max_bytes=500).trees) == ["0", "1"]


def test_ties_are_broken_by_language_name(spark):
    docs = make_documents_df(spark, [(1, "abc"), (2, "abc")])
    labelled_df = docs.withColumn(
        "lang", F.when(F.col("doc_id") == 1, "zz").otherwise("aa")
    )
    prediction = docs.select(
        LanguageIdentifier.fit(labelled_df).identify("text")
    ).first()[0]
    assert (prediction.lang, prediction.score) == ("aa", 0.5)


def test_fit_on_empty_input_predicts_undetermined(spark):
    empty_df = make_documents_df(spark, [], "lang")
    predicted_lang = LanguageIdentifier.fit(empty_df).identify("text")["lang"]
    assert empty_df.select(predicted_lang).collect() == []
    assert make_documents_df(spark, [(1, "words")]).select(
        predicted_lang
    ).collect() == [("und",)]


def test_held_out_accuracy(spark, medium_dir):
    ground_truth = dict(read_parquet_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = identify_languages(spark, medium_dir).collect()
    assert len(rows) == len(ground_truth)
    assert (
        np.mean(
            [row.lang_pred == ground_truth[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
