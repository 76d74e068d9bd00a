"""Tests for suffix arrays and repeated passage removal, checked against a sliding-window scan."""

import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortline.llm.corpus import select_document_texts
from cohortline.llm.queries import remove_repeated_passages
from cohortline.llm.repeats import RepeatedPassageDetector
from cohortline.llm.suffixes import longest_previous_factors, suffix_array
from cohortline.sources.scratch import materialize
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_parquet_rows,
)
from tests.support.compare import assert_rows_equal
from tests.support.work import capture_job_metrics


def reference_remove_repeats(rows, window):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for i in range(len(content) - window + 1):
            if content[i : i + window] in seen:
                removal_mask[i : i + window] = b"x" * window
            seen.add(content[i : i + window])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        cleaned = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        yield doc_id, len(content), spans, cleaned


@given(st.text("ab\x00", min_size=20, max_size=80), st.integers(1, 20))
def test_suffix_array_and_longest_previous_factors_match_brute_force(text, depth):
    content = text.encode()
    suffixes = [content[i : i + depth] for i in range(len(content) - depth + 1)]
    args = np.frombuffer(content, np.uint8), np.arange(len(suffixes)), depth
    expected_order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    assert suffix_array(*args)[0].tolist() == expected_order
    assert longest_previous_factors(*args).tolist() == [
        max(
            (len(commonprefix([suffix, previous])) for previous in suffixes[:i]),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]


def test_query_matches_reference(spark, small_dir):
    rows = read_parquet_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
        )
        for doc_id, size, spans, cleaned in reference_remove_repeats(rows, 100)
    ]
    assert_rows_equal(remove_repeated_passages(spark, small_dir), expected)


@pytest.mark.parametrize(
    "window, suffixes_per_sort", [(100, 1_000_000), (100, 500), (7, 2_000)]
)
def test_edge_case_and_skewed_texts_match_reference(spark, window, suffixes_per_sort):
    passage = make_random_text("passage", 60)
    digits = "".join(f"{n:04}" for n in range(60))
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{make_random_text(seed, 20)} {passage} {make_random_text(-seed, 20)}"
            for seed in range(1, 50)
        ],
        *[make_random_text("copy", 50)] * 20,
        *[digits[:99], digits[:99], digits[120:220], digits[120:220]],
        *[digits[:60], digits[60:120], digits[:120]],
        *["z" * 101, "ab" * 2_000, "é" * 120],
        make_random_text("long", 25_000) + make_random_text("long", 300),
    ]
    rows = list(zip(random.Random(3).sample(range(-99, 99), len(texts)), texts))
    docs = make_documents_df(spark, rows, "spans", "kept", "key")
    cleaned = RepeatedPassageDetector(window, suffixes_per_sort).cut(docs)
    assert_rows_equal(cleaned, reference_remove_repeats(rows, window))


def test_skewed_anchor_is_split_across_keys(spark):
    passage = make_random_text("passage", 40)
    texts = select_document_texts(
        make_documents_df(spark, [(n, f"{n} {passage} {n}") for n in range(600)])
    )
    detector = RepeatedPassageDetector(suffixes_per_sort=1_000)

    def get_max_windows_per_key(skewed_slots):
        window_counts = (
            detector._keyed_runs(texts, skewed_slots).groupBy("key").sum("windows")
        )
        return max(count for _, count in window_counts.collect())

    assert get_max_windows_per_key(np.empty(0, int)) > 20_000
    assert get_max_windows_per_key(detector._crowded_slots(texts)) <= 1_000


def test_shuffle_size_for_frequent_passage_is_independent_of_row_order(spark):
    passage = make_random_text("passage", 160)
    rows = [
        (n, f"{make_random_text(n, 30)} {passage} {make_random_text(-n, 30)}")
        for n in range(1, 601)
    ]
    detector = RepeatedPassageDetector(suffixes_per_sort=2_000)
    shuffled_row_counts = []
    for order in (F.asc("doc_id"), F.desc("doc_id")):
        docs = materialize(make_documents_df(spark, rows).sortWithinPartitions(order))
        with capture_job_metrics(spark) as metrics:
            assert_rows_equal(detector.cut(docs), reference_remove_repeats(rows, 100))
        shuffled_row_counts.append(metrics.rows_shuffled())
    assert max(shuffled_row_counts) < min(
        1.1 * min(shuffled_row_counts), len(rows) * len(passage) / 4
    )


def test_remove_preserves_columns_and_returns_valid_utf8(spark):
    shared = "".join(f"{n:04}" for n in range(25))
    rows = [
        (1, f"{shared}é"),
        (2, f"<{shared}è>"),
        (3, None),
        (4, "same"),
        (4, "same"),
        (None, ""),
    ]
    cleaned = RepeatedPassageDetector().remove(
        make_documents_df(spark, rows, "spans", "row")
    )
    expected = [(1, f"{shared}é"), (2, "<>"), (3, None), (4, "same")]
    assert_rows_equal(cleaned, [(*row, "extra", "extra") for row in expected])


def test_empty_table(spark):
    assert RepeatedPassageDetector().cut(make_documents_df(spark, [])).collect() == []
