"""Byte-level prediction by partial matching with escape method C and exclusions (Moffat, 1990).

Each byte is encoded in the longest context in which it was observed, after an escape from each
longer known context. Counts are static, so a byte's code length depends only on that byte and its
preceding context. Each n-gram is packed into one integer, with the predicted byte in the least
significant position.
"""

from dataclasses import dataclass

import numpy as np

from cohortline.llm.arrays import find_runs, run_start_mask

MAX_ORDER = 6

# Pads the context at the start of a text. This byte never occurs in valid UTF-8.
_START_PADDING_BYTE = 0xFF


def extract_byte_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> np.ndarray:
    """Pack each byte of concatenated texts with the ``order`` preceding bytes of the same text."""
    ngrams = data.astype(np.int64)
    shifted = data
    starts = offsets[offsets < len(data)]
    for lag in range(1, order + 1):
        shifted = np.roll(shifted, 1)
        shifted[starts] = _START_PADDING_BYTE
        ngrams |= shifted.astype(np.int64) << 8 * lag
    return ngrams


@dataclass(frozen=True)
class _ContextLevel:
    """Sorted contexts of a single order and their next-byte statistics."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    # Total count of each context's next bytes in the next lower order, excluded after an escape.
    excluded: np.ndarray


class ContextTree:
    """A static PPM model of one language, built from its highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_ContextLevel] = []
        for length in range(order + 1):
            suffixes, inverse = np.unique(
                _last_bytes(ngrams, length + 1), return_inverse=True
            )
            suffix_counts = np.bincount(inverse, counts)
            starts, distinct = find_runs(run_start_mask(suffixes >> 8))
            parent_counts = np.ones(len(suffixes))
            if length:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    _find(parent.grams, _last_bytes(suffixes, length))[0]
                ]
            totals, excluded = (
                np.add.reduceat(arr, starts) for arr in (suffix_counts, parent_counts)
            )
            self._levels.append(
                _ContextLevel(
                    suffixes,
                    suffix_counts,
                    suffixes[starts] >> 8,
                    totals,
                    distinct,
                    excluded,
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes."""
        probs = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self._levels))):
            suffixes = _last_bytes(ngrams[pending], length + 1)
            context_idx, has_context = _find(level.contexts, suffixes >> 8)
            context_idx = context_idx[has_context]
            rows = pending[has_context]
            ngram_idx, has_ngram = _find(level.grams, suffixes[has_context])
            escape_counts = level.distinct[context_idx]
            denominator = level.totals[context_idx] - excluded[rows] + escape_counts
            probs[rows] *= (
                np.where(has_ngram, level.counts[ngram_idx], escape_counts)
                / denominator
            )
            excluded[rows] = level.excluded[context_idx]
            pending = np.concatenate([pending[~has_context], rows[~has_ngram]])
        probs[pending] /= 256 - excluded[pending]
        return -np.log2(probs)


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & (256**num_bytes - 1)


def _find(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_keys, query_keys).clip(max=len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == query_keys
