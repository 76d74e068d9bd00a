"""Word-level text processing with a per-worker cache to avoid recomputing repeated words."""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from uuid import UUID

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cohortline.llm.arrays import to_binary_array, slice_by_bytes, byte_view

TOKEN_LIST_TYPE = pa.list_(pa.int32())

# Splitting texts into words allocates temporary arrays many times the size of the input.
TEXT_CHUNK_BYTES = 2**22

_BYTES_PER_CALL = 2**17
_CACHE_BYTES = 2**22


class Words:
    """Dictionary-encoded words of concatenated texts, split at ``offsets`` and ``split_points``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray):
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_points] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        self.distinct: pa.Array = words.dictionary
        self._occurrences = words.indices
        self._first_words = np.searchsorted(boundaries, offsets)

    def joined(self, word_results: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists for each text in word order."""
        expanded = word_results.take(self._occurrences)
        return pa.ListArray.from_arrays(
            expanded.offsets.take(self._first_words), expanded.values
        )

    def all_hold(self, word_mask: np.ndarray) -> np.ndarray:
        """For each text, return whether a mask over the distinct words is true for every word."""
        failed_indices = np.flatnonzero(~word_mask[self._occurrences.to_numpy()])
        return np.diff(np.searchsorted(failed_indices, self._first_words)) == 0


class WordCache:
    """An LRU cache of per-word results, holding up to ``max_bytes`` of words."""

    def __init__(self, max_bytes: int = _CACHE_BYTES):
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._results: pa.Array | None = None

    def look_up(
        self, words: pa.Array, convert: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return results for the distinct ``words``, applying ``convert`` only to cache misses."""
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        results = convert(misses)
        if self._results is not None:
            results = pa.concat_arrays([self._results, results])

        recency_order = np.concatenate(
            [cache_indices, np.flatnonzero(input_indices < 0)]
        )
        all_words = pa.concat_arrays([self._words, misses]).take(recency_order)
        results = results.take(recency_order)
        num_retained = np.searchsorted(
            byte_view(all_words)[1][1:], self._max_bytes, "right"
        )
        self._words, self._results = all_words[:num_retained], results[:num_retained]
        return results[: len(words)]


@lru_cache(maxsize=1)
def get_word_cache(job: UUID) -> WordCache:
    """Return the cache that a Python worker reuses across tasks of the same job."""
    return WordCache()


def iter_text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Decode UTF-8 texts and yield them in chunks sized for a single tokenizer call."""
    for chunk_slice in slice_by_bytes(texts, _BYTES_PER_CALL):
        yield [text.decode(errors="replace") for text in np.asarray(texts[chunk_slice])]


def encode_chunk(tokenizer: Tokenizer, texts: Sequence[str]) -> list[list[int]]:
    """Return the token ids for each text, without adding special tokens."""
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def concat_token_lists(chunks: Iterator[list[list[int]]]) -> pa.ListArray:
    """Concatenate chunks of token id lists into a single Arrow array."""
    arrays = [pa.array(chunk, TOKEN_LIST_TYPE) for chunk in chunks]
    return pa.chunked_array(arrays, TOKEN_LIST_TYPE).combine_chunks()
