"""Tests for SetSketch and near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from cohortline.llm.near_duplicates import NearDuplicateDetector
from cohortline.llm.queries import group_near_duplicates
from cohortline.llm.setsketch import SetSketch
from cohortline.operators.skew import HEAVY_ROWS_SETTING
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_parquet_rows,
)
from tests.support.compare import assert_rows_equal

ELEMENTS = np.random.default_rng(1).integers(0, 2**64, 200_000, np.uint64)


def shingles(text, width):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    ngrams = {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    }
    return ngrams - {()}


def brute_force_groups(rows, width, threshold_percent):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    ]


def perturb_text(text, num_edits, seed):
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("left, right", [(1, 1), (3, 5_000), (700, 900), (0, 40)])
def test_merged_sketches_match_sketch_of_union(left, right):
    sketch = SetSketch()
    parts = sketch.registers(ELEMENTS[:left]), sketch.registers(
        ELEMENTS[left : left + right]
    )
    assert np.array_equal(
        sketch.merge(*parts), sketch.registers(ELEMENTS[: left + right])
    )


@pytest.mark.parametrize("base", [1.001, 2.0])
@pytest.mark.parametrize(
    "left, right, common", [(500, 500, 450), (200, 800, 150), (6, 6, 4)]
)
def test_jaccard_estimates_are_unbiased(base, left, right, common):
    sketch = SetSketch(base=base)
    similarity = common / (left + right - common)
    samples = ELEMENTS.reshape(200, -1)
    left_registers = np.stack([sketch.registers(sample[:left]) for sample in samples])
    right_registers = np.stack(
        [sketch.registers(sample[left - common :][:right]) for sample in samples]
    )
    estimates = sketch.similarity(
        left_registers, right_registers, np.full(200, left), np.full(200, right)
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.008)
    assert estimates.std() < 1.4 * (similarity * (1 - similarity) / sketch.size) ** 0.5
    assert (left_registers == right_registers).mean() > similarity - 0.008


def test_query_matches_brute_force(spark, medium_dir):
    expected = brute_force_groups(
        read_parquet_rows(medium_dir, "documents", "doc_id", "text"), 3, 85
    )
    assert_rows_equal(
        group_near_duplicates(spark, medium_dir),
        [(*row, row[0] == row[2]) for row in expected],
    )


def test_large_near_threshold_groups_stay_connected_across_tiles(spark):
    long_text = make_random_text("long", 60_000)
    passage = make_random_text("passage", 90)
    words = make_random_text("chain", 400).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            perturb_text(make_random_text("base", 120), 1 + seed % 3, seed)
            for seed in range(150)
        ],
        *[f"{passage} {make_random_text(seed, 8 + seed % 12)}" for seed in range(60)],
        *[" ".join(words[start : start + 100]) for start in range(0, 300, 9)],
        *["Same TEXT again", "same\ttext AGAIN"] * 20,
        "ÉCOLE",
        "école",
        long_text,
        perturb_text(long_text, 500, 0),
    ]
    rows = list(zip(random.Random(2).sample(range(-500, 500), len(texts)), texts))
    docs = make_documents_df(
        spark, rows, "component_id", "digest", "tile", "n_shingles"
    )
    assert_rows_equal(
        NearDuplicateDetector(tile_side=4).groups(docs), brute_force_groups(rows, 5, 80)
    )


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    original_links = NearDuplicateDetector._links
    tile_row_counts = []

    def spy_on_links(detector, tiles, candidates):
        tile_row_counts.append(tiles.count())
        return original_links(detector, tiles, candidates)

    monkeypatch.setattr(NearDuplicateDetector, "_links", spy_on_links)
    pages = [
        f"{make_random_text('template', 140)} {make_random_text(seed, 60)}"
        for seed in range(600)
    ]
    rows = list(
        enumerate(
            [*pages, perturb_text(pages[300], 1, 0), perturb_text(pages[500], 2, 0)]
        )
    )
    groups = NearDuplicateDetector(tile_side=4).groups(make_documents_df(spark, rows))
    assert_rows_equal(groups, brute_force_groups(rows, 5, 80))
    assert sum(tile_row_counts) < 3 * len(rows)


def test_skewed_groups_match_brute_force_with_heavy_key_plan(spark, configure):
    configure(HEAVY_ROWS_SETTING, 20)
    texts = [make_random_text("copy", 50)] * 60 + [
        make_random_text(seed, 50) for seed in range(60)
    ]
    rows = list(
        enumerate(
            texts
            + [
                perturb_text(make_random_text("near", 200), 1, seed)
                for seed in range(60)
            ]
        )
    )
    assert_rows_equal(
        NearDuplicateDetector().groups(make_documents_df(spark, rows)),
        brute_force_groups(rows, 5, 80),
    )


def test_keep_first_deduplicates_groups_and_preserves_columns(spark):
    base_text, near_duplicate, distinct_text = (
        " ".join(f"w{n}" for n in range(size + 4)) for size in (4, 5, 7)
    )
    rows = [
        (7, base_text),
        (3, near_duplicate),
        (3, near_duplicate),
        (9, distinct_text),
        (1, None),
        (2, None),
        (None, "no id"),
    ]
    deduplicated = NearDuplicateDetector().keep_first(
        make_documents_df(spark, rows, "component_id", "row")
    )
    expected = [(3, near_duplicate), (9, distinct_text), (1, None), (2, None)]
    assert_rows_equal(deduplicated, [(*row, "extra", "extra") for row in expected])


def test_empty_table(spark):
    assert NearDuplicateDetector().groups(make_documents_df(spark, [])).collect() == []
