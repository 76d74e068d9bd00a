"""Tests that fingerprints give unbiased estimates of the Jaccard similarity of shingle sets."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortline.llm.arrays import GOLDEN_GAMMA, mix64
from cohortline.llm.fingerprints import Fingerprinter
from cohortline.llm.shingles import hash_shingles
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_arrow_table,
    make_documents_df,
    make_random_text,
)


def compute_similarities(spark, fingerprinter, pairs):
    pairs_df = spark.createDataFrame(
        make_arrow_table(pairs, one=pa.string(), other=pa.string())
    )
    fingerprints_df = pairs_df.select(
        [fingerprinter.fingerprint(name).alias(name) for name in pairs_df.columns]
    )
    return [
        value
        for (value,) in fingerprints_df.select(
            fingerprinter.likeness("one", "other")
        ).collect()
    ]


def reference_fingerprint(text, bins, bits):
    def hash_int(value):
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    min_hashes = {}
    for shingle in hash_shingles(text.encode()).tolist():
        bin_index = (shingle >> 32) * bins >> 32
        min_hashes[bin_index] = min(shingle, min_hashes.get(bin_index, shingle))
    bit_string = ""
    for target_bin in range(bins):
        probe_hashes = {
            n: hash_int((n * bins + target_bin + 1) * int(GOLDEN_GAMMA))
            for n in range(bins)
        }
        probe_ranks = sorted(probe_hashes, key=probe_hashes.get)
        probe_order = sorted(range(bins), key=probe_ranks.__getitem__)
        source_bin = next(n for n in [target_bin, *probe_order] if n in min_hashes)
        bit_string += f"{hash_int(min_hashes[source_bin] + target_bin):064b}"[-bits:]
    return int(bit_string, 2).to_bytes(len(bit_string) // 8, "big")


@pytest.mark.parametrize("bins, bits", [(96, 1), (64, 4)])
def test_fingerprints_match_reference(spark, bins, bits):
    rows = [
        (num_words, make_random_text(num_words, num_words))
        for num_words in (1, 7, 60, 2_000)
    ]
    fingerprints_df = make_documents_df(spark, rows).select(
        "doc_id", Fingerprinter(bins, bits).fingerprint("text")
    )
    assert dict(fingerprints_df.collect()) == {
        n: reference_fingerprint(text, bins, bits) for n, text in rows
    }


@pytest.mark.parametrize(
    "bits, size", [(1, 900), (2, 30), (4, 3), (4, 30), (4, 900), (8, 90)]
)
def test_estimates_are_unbiased_for_sparse_and_full_bins(spark, bits, size):
    def make_text(trial, start):
        return " ".join(f"{trial}-{number}" for number in range(start, start + size))

    pairs = [(make_text(trial, 0), make_text(trial, size // 3)) for trial in range(300)]
    estimates = np.array(
        compute_similarities(spark, Fingerprinter(bits=bits, shingle_words=1), pairs)
    )
    match_prob = 0.5 + 0.5 * 2.0**-bits
    independent_bins_std = (match_prob * (1 - match_prob) / 256) ** 0.5 / (
        1 - 2.0**-bits
    )
    assert estimates.mean() == pytest.approx(0.5, abs=0.012)
    assert estimates.std() < 1.5 * independent_bins_std


def test_handles_edge_case_texts(spark):
    long_text = make_random_text("long", 100_000)
    equivalent_pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, " "),
        ("A  b", "a\nB"),
        (long_text, long_text),
    ]
    dissimilar_pairs = [
        (None, long_text),
        ("x", "y"),
        (make_random_text(1, 300), make_random_text(2, 300)),
    ]
    half_overlap_pair = (long_text, f"{long_text} {make_random_text('more', 100_000)}")
    *similarities, half_overlap_similarity = compute_similarities(
        spark,
        Fingerprinter(),
        [*equivalent_pairs, *dissimilar_pairs, half_overlap_pair],
    )
    assert set(similarities[: len(equivalent_pairs)]) == {1.0}
    assert all(0 <= value < 0.06 for value in similarities[len(equivalent_pairs) :])
    assert half_overlap_similarity == pytest.approx(0.5, abs=0.1)


def test_preserves_input_rows_and_columns(spark):
    fingerprinter = Fingerprinter()
    docs = make_documents_df(spark, [(1, "a"), (1, "a"), (None, None)], "fingerprint")
    lengths_df = docs.select("fingerprint", F.length(fingerprinter.fingerprint("text")))
    assert lengths_df.collect() == [("extra", 128)] * 3
    assert (
        make_documents_df(spark, []).select(fingerprinter.fingerprint("text")).collect()
        == []
    )
    null_similarity = fingerprinter.likeness(
        F.lit(None).cast("binary"), F.lit(bytes(128))
    )
    assert docs.select(null_similarity).first() == (None,)


def test_rejects_bit_widths_that_cannot_be_packed():
    with pytest.raises(ValueError):
        Fingerprinter(bits=3)
