"""Compute suffix arrays and longest previous factors (LPF) for the suffixes within one task.

See Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time and Applications" (2008).
Suffixes are compared up to a given depth, so all match lengths are capped at that depth.
"""

import numpy as np

_WORD_BYTES = 8
_BYTE_LIMITS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of ``starts`` in suffix order and the longest common prefix (LCP) array.

    Each LCP value is relative to the preceding suffix. Each pass compares the next eight bytes and
    sorts only the tied groups that are out of order. The sort is stable: suffixes that are equal
    up to ``depth`` keep their order in ``starts``.
    """
    padded = np.concatenate([data, np.zeros(_WORD_BYTES, np.uint8)])
    words = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.arange(len(starts))
    positions = starts.copy()
    is_tied = order > 0
    lcp = np.where(is_tied, depth, 0)
    for offset in range(0, depth, _WORD_BYTES):
        key_bytes = min(_WORD_BYTES, depth - offset)
        keys = words[offset:].take(positions) >> np.uint64(
            8 * (_WORD_BYTES - key_bytes)
        )
        inversions = np.flatnonzero(is_tied[1:] & (keys[1:] < keys[:-1]))
        if len(inversions):
            group_ids = np.cumsum(~is_tied)
            rows = np.flatnonzero(
                np.isin(group_ids, group_ids[inversions], kind="table")
            )
            perm = rows[np.lexsort((keys[rows], group_ids[rows]))]
            order[rows], positions[rows], keys[rows] = (
                order[perm],
                positions[perm],
                keys[perm],
            )
        splits = np.flatnonzero(is_tied[1:] & (keys[1:] != keys[:-1])) + 1
        unmatched_bytes = np.searchsorted(
            _BYTE_LIMITS, keys[splits] ^ keys[splits - 1], "right"
        )
        lcp[splits], is_tied[splits] = offset + key_bytes - unmatched_bytes, False
    return order, lcp


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return the length of the longest prefix each suffix shares with an earlier one in ``starts``.

    The longest earlier match is at the previous or next smaller position in suffix order. Every
    suffix must be at least ``depth`` bytes long.
    """
    order, lcp = suffix_array(data, starts, depth)
    # Among suffixes that are equal up to the full depth, the previous smaller position is adjacent.
    factors = np.full(len(starts), depth)
    order, lcp = order[lcp < depth], lcp[lcp < depth]
    previous_lcp = _lcp_with_previous_smaller(order, lcp)
    next_lcp = _lcp_with_previous_smaller(order[::-1], np.roll(lcp, -1)[::-1])[::-1]
    factors[order] = np.maximum(previous_lcp, next_lcp)
    return factors


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Compute each suffix's LCP with the previous smaller position, using pointer jumping."""
    previous = np.arange(len(positions)) - 1
    min_lcp = lcp.copy()
    rows = np.arange(len(positions))
    while len(rows):
        rows = rows[(min_lcp[rows] > 0) & (positions[previous[rows]] > positions[rows])]
        skipped = previous[rows]
        min_lcp[rows], previous[rows] = (
            np.minimum(min_lcp[rows], min_lcp[skipped]),
            previous[skipped],
        )
    return min_lcp
