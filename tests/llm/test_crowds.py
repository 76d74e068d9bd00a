"""Tests for near-duplicate detection on templated pages, against an all-pairs comparison."""

import math
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from cohortline.llm import crowds
from cohortline.llm.crowds import HotBucketPairFinder
from cohortline.llm.near_duplicates import NearDuplicateDetector
from cohortline.llm.setsketch import SetSketch
from cohortline.operators.skew import HEAVY_ROWS_SETTING
from tests.llm.test_near_duplicates import brute_force_groups
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df
from tests.support.compare import assert_rows_equal


def render_template(choices, template="form", spacing=15):
    """Return a synthetic page of boilerplate words with one variable slot per choice."""
    words = [f"{template}{i}" for i in range(spacing * len(choices))]
    words[spacing // 2 :: spacing] = [
        f"slot{i}={value}" for i, value in enumerate(choices)
    ]
    return " ".join(words)


def expected_groups_by_slots(choices):
    """Return the expected near-duplicate groups from the pages' slot values.

    With 598 shingles per page and three per slot, pages are 85% similar if 24 of 40 slots match.
    """
    one_hot = np.eye(4, dtype=np.float32)[choices].reshape(len(choices), -1)
    groups = np.arange(len(choices))
    for pair in np.argwhere(np.triu(one_hot @ one_hot.T >= 24, 1)):
        groups[np.isin(groups, groups[pair])] = groups[pair].min()
    return [(doc_id, 598, group) for doc_id, group in enumerate(groups.tolist())]


def test_near_duplicate_residues_meet_lower_threshold_for_any_template():
    finder = HotBucketPairFinder(3, 0.6, 1e-6, SetSketch())
    rng = np.random.default_rng(0)
    similar_pair_count = 0
    shingle_sets = [
        np.flatnonzero(rng.random(24) < rng.uniform(0.3, 1)) for _ in range(80)
    ]
    for template in (shingle_sets[0], shingle_sets[1], np.arange(0), np.arange(12, 40)):
        for set_a, set_b in combinations(shingle_sets, 2):
            if 5 * len({*set_a} & {*set_b}) >= 3 * len({*set_a, *set_b}):
                (left, left_threshold), (right, right_threshold) = (
                    finder.residue(s, template) for s in (set_a, set_b)
                )
                assert (
                    len({*left} & {*right})
                    >= min(left_threshold, right_threshold) * len({*left, *right})
                    - 1e-9
                )
                similar_pair_count += 1
    assert similar_pair_count > 1_000


def test_pair_at_threshold_shares_enough_buckets():
    mean = crowds._required_poisson_mean(12, 3e-6)
    for collision_prob in (0.9, 0.4, 0.01, 0.0002):
        bands = math.ceil(mean / collision_prob)
        lower_tail = [
            math.comb(bands, k)
            * collision_prob**k
            * (1 - collision_prob) ** (bands - k)
            for k in range(12)
        ]
        assert sum(lower_tail) <= 3e-6


def test_bucket_split_into_blocks_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(crowds, "_FULL_BUCKET", 4)
    rows = [
        (size, doc_id, doc_id // 2, size)
        for size in (3, 4, 5, 21)
        for doc_id in range(size)
    ]
    members = spark.createDataFrame(
        rows, "key long, doc_id long, component_id long, count long"
    )
    pairs = [pair for size in (3, 4, 5, 21) for pair in combinations(range(size), 2)]
    assert_rows_equal(
        crowds._encounters(members), [(a, b) for a, b in pairs if a // 2 != b // 2]
    )


def test_comparisons_scale_subquadratically_for_single_template(spark, monkeypatch):
    original_links = NearDuplicateDetector._links
    original_encounters = crowds._encounters
    tile_pair_counts = []
    bucket_row_counts = []

    def spy_links(detector, tiles, candidates):
        pair_count = F.sum("is_right") * F.sum(1 - F.col("is_right"))
        tile_pair_counts[-1] += sum(
            pairs for _, pairs in tiles.groupBy("tile").agg(pair_count).collect()
        )
        return original_links(detector, tiles, candidates)

    def spy_encounters(members):
        bucket_row_counts[-1] += members.count() + original_encounters(members).count()
        return original_encounters(members)

    monkeypatch.setattr(NearDuplicateDetector, "_links", spy_links)
    monkeypatch.setattr(crowds, "_encounters", spy_encounters)
    for num_pages in (1_000, 4_000):
        tile_pair_counts.append(0)
        bucket_row_counts.append(0)
        choices = np.random.default_rng(num_pages).integers(0, 4, (num_pages, 40))
        choices[-50:, :24] = choices[-100:-50, :24]
        choices[-50:, 24:] = (choices[-100:-50, 24:] + 1) % 4
        docs = make_documents_df(spark, enumerate(map(render_template, choices)))
        assert_rows_equal(
            NearDuplicateDetector(3, 0.85).groups(docs),
            expected_groups_by_slots(choices),
        )
    assert tile_pair_counts[1] < 100 * 4_000
    assert tile_pair_counts[1] + bucket_row_counts[1] < 8 * (
        tile_pair_counts[0] + bucket_row_counts[0]
    )


def test_finds_all_matches_across_hot_bucket_and_default_paths(
    spark, monkeypatch, configure
):
    original_sift = HotBucketPairFinder.sift
    handled_fractions = []

    def spy_sift(finder, pages):
        handled_df, pairs = original_sift(finder, pages)
        handled_fractions.append(handled_df.count() / pages.count())
        return handled_df, pairs

    monkeypatch.setattr(HotBucketPairFinder, "sift", spy_sift)
    monkeypatch.setattr(crowds, "_FULL_BUCKET", 40)
    configure(HEAVY_ROWS_SETTING, 300)
    rng = np.random.default_rng(3)
    texts = list(EDGE_CASE_TEXTS)
    for template in ("form", "list"):
        choices = rng.integers(1, 25, (400, 8))
        # A cluster that overflows its buckets, near duplicates of single members, and separate pairs.
        choices[:60, :3] = 0
        choices[60:90, 3:] = choices[:30, 3:]
        choices[100:140, :5] = choices[200:240, :5]
        texts += [render_template(row, template) for row in choices]
        texts += [
            render_template(row, template).rsplit(maxsplit=9)[0]
            for row in choices[::20]
        ]
    rows = list(zip((rng.permutation(len(texts)) - 400).tolist(), texts))
    docs = make_documents_df(spark, rows, "crowd", "key", "pair", "is_sifted")
    groups = NearDuplicateDetector(3, 0.85, tile_side=16).groups(docs)
    assert_rows_equal(groups, brute_force_groups(rows, 3, 85))
    assert 0.3 < handled_fractions[0] < 1
