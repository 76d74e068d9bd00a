"""Tests for sequence packing, checked against known optima and direct tokenizer output."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortline.llm.configurations import (
    OPTIMALITY_GAP,
    add_by_best_fit,
    solve_unbounded_knapsack,
    plan_sequences,
    solve_relaxation,
)
from cohortline.llm.packing import (
    TOKEN_ID_DTYPE,
    assemble_sequences,
    tokenize_and_split,
    pack,
)
from cohortline.llm.queries import pack_documents
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_parquet_rows,
)
from tests.support.compare import assert_rows_equal

FRAGMENTS = [" ", " ", "\n", " ", " ", "'s", "it", "7", "é", "!", "<|endoftext|>"]


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(rows, path, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_ID_DTYPE,
        )
        stops = sorted(range(len(token_ids), 0, -capacity))
        for piece_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, piece_index, start, stop - start, token_ids[
                start:stop
            ].tobytes()


def sequence_sizes(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    return list(sizes.values())


def test_knapsack_prefers_two_smaller_items_with_higher_total_value():
    values, choices = solve_unbounded_knapsack(np.array([0, 0, 0, 4.0, 0, 7.0, 0]))
    assert (values.tolist(), choices) == ([0, 0, 0, 4, 4, 7, 8], [0, 0, 0, 3, 3, 5, 3])


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=40))
def test_plan_has_exactly_one_slot_per_piece(counts):
    slots = np.zeros(len(counts) + 1, np.int64)
    for configuration, num_sequences in plan_sequences(np.array([0, *counts])).items():
        assert (
            0 < sum(length * copies for length, copies in configuration) <= len(counts)
        )
        for length, copies in configuration:
            slots[length] += copies * num_sequences
    assert slots[1:].tolist() == counts


def test_linear_program_finds_optimum_that_best_fit_misses():
    counts = np.zeros(101, np.int64)
    counts[[51, 27, 26, 23]] = 6_000, 6_000, 6_000, 12_000
    assert add_by_best_fit(Counter(), counts.tolist()).total() == 11_000
    assert solve_relaxation(counts).total() == pytest.approx(9_000)
    assert plan_sequences(counts).total() == 9_000


@pytest.mark.parametrize(
    "spikes, least",
    [
        # Each 1,100-token piece needs a separate sequence; the other pieces fit in the remaining space.
        ({1100: 60_000, 512: 60_000}, 60_000),
        ({1100: 60_000, 512: 30_000, 680: 30_000}, 60_000),
        # Best fit packs 760 + 760, although 760 + 600 + 600 is more efficient.
        ({1100: 60_000, 760: 90_000, 600: 120_000}, 110_000),
    ],
)
def test_plan_for_skewed_lengths_is_within_optimality_gap(spikes, least):
    counts = np.zeros(2049, np.int64)
    counts[list(spikes)] = list(spikes.values())
    for plan in solve_relaxation(counts), plan_sequences(counts):
        assert least <= round(plan.total()) <= least * (1 + OPTIMALITY_GAP)


@pytest.mark.parametrize("seed", range(20))
def test_plan_never_uses_more_sequences_than_best_fit(seed):
    rng = np.random.default_rng(seed)
    counts = np.zeros(257, np.int64)
    counts[rng.integers(20, 180, 6)] = rng.integers(1, 10_000, 6)
    assert (
        plan_sequences(counts).total()
        <= add_by_best_fit(Counter(), counts.tolist()).total()
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_reference_tokenization(spark, name):
    mixed_texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 14))
        for seed in range(1_500)
    ]
    boundary_texts = [" a" * num_tokens for num_tokens in (6, 7, 8, 15, 16)]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *mixed_texts,
                *boundary_texts,
                make_random_text("long", 20_000),
            ]
        )
    )
    docs = make_documents_df(spark, [*rows, rows[3], (None, "no id")], "ids", "length")
    pieces = tokenize_and_split(docs, tokenizer_path(name), capacity=8, end_id=0)
    assert_rows_equal(pieces, reference_pieces(rows, tokenizer_path(name), 8))


def test_sequences_contain_every_piece_at_its_offset(spark):
    rows = [(n, make_random_text(n % 30, n % 30)) for n in range(200)]
    pieces = tokenize_and_split(
        make_documents_df(spark, rows), tokenizer_path(), capacity=32, end_id=0
    )
    with_conflicting_columns = pieces.withColumns(
        {name: F.lit("extra") for name in ("offset", "salt", "row")}
    )
    packed = pack(with_conflicting_columns, 32)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    packed_rows = packed.collect()
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_rows
    ]
    assert_rows_equal(actual, reference_pieces(rows, tokenizer_path(), 32))
    assert max(sequence_sizes(packed_rows)) <= 32 and {
        row.salt for row in packed_rows
    } == {"extra"}
    with pytest.raises(ValueError, match="from 1 to 31"):
        pack(pieces, 31)


def test_empty_table(spark):
    assert (
        pack(
            tokenize_and_split(make_documents_df(spark, []), tokenizer_path(), 8, 0), 8
        ).collect()
        == []
    )


def test_query_is_within_one_sequence_of_the_lower_bound(spark, medium_dir):
    rows = read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    pieces = reference_pieces(rows, tokenizer_path(), 2048)
    expected = [
        (*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in pieces
    ]
    packed_rows = pack_documents(spark, medium_dir).collect()
    assert_rows_equal([row[:5] for row in packed_rows], expected)
    sizes = sequence_sizes(packed_rows)
    assert max(sizes) <= 2048 and len(sizes) <= math.ceil(sum(sizes) / 2048) + 1
