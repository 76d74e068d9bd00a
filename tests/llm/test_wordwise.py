"""Tests that the word cache avoids recomputation without changing results."""

import random

import pyarrow as pa
import pytest

from cohortline.llm.wordwise import TOKEN_LIST_TYPE, WordCache


def collect_cache_misses(cache, batches):
    """Look up each batch, verify the results, and return the words that missed the cache."""
    misses = []

    def encode_bytes(words):
        misses.extend(words.to_pylist())
        return pa.array(map(list, words.to_pylist()), TOKEN_LIST_TYPE)

    for words in batches:
        encoded = cache.look_up(pa.array(words, pa.large_binary()), encode_bytes)
        assert encoded.to_pylist() == [list(word) for word in words]
    return misses


@pytest.mark.parametrize("max_bytes", [0, 30, 10_000])
def test_results_are_independent_of_cache_size(max_bytes):
    vocabulary = [str(i**3).encode() for i in range(40)]
    batches = [random.Random(seed).sample(vocabulary, seed % 15) for seed in range(60)]
    misses = collect_cache_misses(WordCache(max_bytes), batches)
    assert (len(misses) == len(vocabulary)) == (max_bytes == 10_000)


def test_evicts_least_recently_used_word():
    batches = [[b"aa", b"bb"], [b"bb"], [b"cc"], [b"bb", b"cc"], [b"aa"]]
    assert collect_cache_misses(WordCache(max_bytes=4), batches) == [
        b"aa",
        b"bb",
        b"cc",
        b"aa",
    ]
