"""Tests for periodic run detection, checked against a brute-force search of all periods and offsets."""

import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortline.llm.period_tiles import z_function
from cohortline.llm.periodic_runs import PeriodicRunDetector
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_parquet_rows,
)
from tests.support.compare import assert_rows_equal


def reference_collapse_runs(text, min_words=6, min_repeats=4):
    """Return the runs as (start, period, length) tuples and the text with those runs collapsed."""
    words = re.findall(r"[^ \t-\r]+", text or "")
    hashes = np.array([hash(word) for word in words])
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        for match in re.finditer(
            b"\x01+", (hashes[:-period] == hashes[period:]).tobytes()
        ):
            length = len(match[0]) + period
            if length >= max(min_words, min_repeats * period):
                periods.setdefault((match.start(), length), period)
    runs = sorted(
        (start, period, length) for (start, length), period in periods.items()
    )
    removed_indices = {
        i
        for start, period, length in runs
        for i in range(start + period, start + length)
    }
    return runs, " ".join(
        word for i, word in enumerate(words) if i not in removed_indices
    )


def nested_repeats(rng, depth):
    """Generate nested, randomly truncated repetitions of words from a small vocabulary."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    pattern = nested_repeats(rng, depth - 1) + nested_repeats(rng, rng.randrange(depth))
    return (pattern * 6)[
        : rng.randint(len(pattern), 6 * len(pattern))
    ] + nested_repeats(rng, depth - 1)


@given(st.text("ab", min_size=1, max_size=40), st.integers(1, 50))
def test_z_function_matches_brute_force(text, count):
    expected = [len(commonprefix([text, text[i:]])) for i in range(len(text))]
    assert z_function(text, count) == expected[:count]


@pytest.mark.parametrize(
    "min_words, min_repeats, tile_words",
    [(6, 4, 4_096), (6, 4, 1), (2, 2, 16), (25, 3, 50)],
)
def test_nested_and_overlapping_runs(spark, min_words, min_repeats, tile_words):
    rng = random.Random(tile_words)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        *[nested_repeats(rng, depth) for depth in (1, 2, 3) for _ in range(40)],
        *[nested_repeats(rng, 4) for _ in range(3)],
        *[rng.choices("ab", k=300) for _ in range(20)],
        *["a" * length for length in range(30)],
        fibonacci[-1],
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    expected = [
        (doc_id, *reference_collapse_runs(text, min_words, min_repeats))
        for doc_id, text in rows
    ]
    detector = PeriodicRunDetector(min_words, min_repeats, tile_words)
    assert_rows_equal(detector.collapse(make_documents_df(spark, rows)), expected)


def test_detects_minimum_length_run_at_every_offset(spark):
    rows, expected = [], []
    for period in (1, 2, 3, 4, 7, 8, 15, 16, 17):
        min_length = max(6, 4 * period)
        for start in range(3 * period + 3):
            for length in (min_length - 1, min_length):
                words = [*range(-start, 0), *(i % period for i in range(length)), "end"]
                rows.append(
                    (len(rows), " ".join(map(str, words[: len(words) - start % 2])))
                )
            expected.append((len(rows) - 1, start, min_length, period))
    assert_rows_equal(
        PeriodicRunDetector().find(make_documents_df(spark, rows)), expected
    )


def test_generated_and_edge_case_texts_match_reference(spark, small_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        "ha\tha\nha\vha\fha\rha ",
        "ha " * 9,
        "ha Ha " * 4,
        "🙂 " * 7,
        "a a a",
    ]
    rows = [
        *read_parquet_rows(small_dir, "documents", "doc_id", "text"),
        *enumerate(texts * 2, -99),
    ]
    docs = make_documents_df(
        spark, [*rows, *rows[-9:], (None, "a " * 9)], "runs", "period", "start"
    )
    assert_rows_equal(
        PeriodicRunDetector().collapse(docs),
        [(doc_id, *reference_collapse_runs(text)) for doc_id, text in rows],
    )


def test_very_long_runs_are_merged_across_tiles(spark):
    pattern = " ".join(map(str, range(20_000)))
    rows = [(1, "tick tock " * 50_000), (2, f"intro {' '.join([pattern] * 5)} outro")]
    docs = make_documents_df(spark, rows)
    detector = PeriodicRunDetector(tile_words=1_000)
    expected = [
        (1, [(0, 2, 100_000)], "tick tock"),
        (2, [(1, 20_000, 100_000)], f"intro {pattern} outro"),
    ]
    assert_rows_equal(detector.collapse(docs), expected)
    tiles = detector.tiles(docs).filter("shortest = 2")
    assert_rows_equal(
        tiles.agg(F.count("*"), F.max(F.length("words")) < 4 * 1_020), [(100, True)]
    )


def test_non_repetitive_text_produces_few_tiles(spark):
    assert (
        PeriodicRunDetector()
        .tiles(make_documents_df(spark, [(1, make_random_text("plain", 50_000))]))
        .count()
        < 5
    )


def test_empty_table(spark):
    assert PeriodicRunDetector().collapse(make_documents_df(spark, [])).collect() == []
