"""Cuckoo filters, based on Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (2014).

A filter stores a 16-bit fingerprint of each 64-bit hash in one of two buckets. Either bucket can be
derived from the other and the fingerprint, so entries can be relocated and deleted. There are no
false negatives, and the false-positive rate is about 1 in 10,000.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from cohortline.llm.arrays import mix64, lengths_to_offsets

_FINGERPRINT_DTYPE = np.dtype("<u2")
_EMPTY_SLOT = 0
_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500


class CuckooFilter:
    """A mutable, approximate set of hashes. The bucket count is a power of two."""

    def __init__(
        self, data: bytes = bytes(_FINGERPRINT_DTYPE.itemsize * _SLOTS_PER_BUCKET)
    ):
        self.slots = (
            np.frombuffer(data, _FINGERPRINT_DTYPE)
            .reshape(-1, _SLOTS_PER_BUCKET)
            .copy()
        )

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter from ``hashes``, with capacity for about twice as many."""
        num_buckets = 1 << (2 * len(hashes) // _SLOTS_PER_BUCKET).bit_length()
        while True:
            cuckoo_filter = cls(
                bytes(num_buckets * _SLOTS_PER_BUCKET * _FINGERPRINT_DTYPE.itemsize)
            )
            if cuckoo_filter.insert(hashes):
                return cuckoo_filter
            num_buckets *= 2

    def __bytes__(self) -> bytes:
        return self.slots.tobytes()

    def __len__(self) -> int:
        return np.count_nonzero(self.slots)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each hash may be in the filter."""
        return _probe_buckets(self.slots, 0, len(self.slots), hashes)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes. Return False on overflow, which loses entries and invalidates the filter.

        In each iteration, every target bucket stores one pending fingerprint, evicting a random
        entry if it is full. Evicted and remaining fingerprints then try their alternate bucket.
        """
        buckets, pending = _buckets_and_fingerprints(hashes, len(self.slots))
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(pending):
                break
            targets, idx = np.unique(buckets, return_index=True)
            is_free = self.slots[targets] == _EMPTY_SLOT
            victims = rng.integers(_SLOTS_PER_BUCKET, size=len(targets))
            slots = np.where(is_free.any(axis=1), is_free.argmax(axis=1), victims)
            pending[idx], self.slots[targets, slots] = (
                self.slots[targets, slots],
                pending[idx],
            )
            buckets = buckets[pending != _EMPTY_SLOT]
            pending = pending[pending != _EMPTY_SLOT]
            buckets = _alternate_buckets(buckets, pending, len(self.slots))
        return not len(pending)

    def delete(self, hashes: np.ndarray) -> None:
        """Delete stored hashes. Deleting an absent hash could remove another hash's fingerprint."""
        buckets, fingerprints = _buckets_and_fingerprints(hashes, len(self.slots))
        pairs = np.column_stack(
            [buckets, _alternate_buckets(buckets, fingerprints, len(self.slots))]
        )
        for pair, fingerprint in zip(pairs, fingerprints):
            side, slot = np.argwhere(self.slots[pair] == fingerprint)[0]
            self.slots[pair[side], slot] = _EMPTY_SLOT


class ShardedFilter:
    """Per-shard filters concatenated into one array, so a single call can probe any shard."""

    def __init__(self, filters: Sequence[CuckooFilter]):
        self._sizes = np.array([len(shard.slots) for shard in filters])
        self._firsts = lengths_to_offsets(self._sizes)
        self._slots = np.concatenate([shard.slots for shard in filters])

    def contains(self, shards: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return whether each hash may be in its shard's filter."""
        return _probe_buckets(
            self._slots, self._firsts[shards], self._sizes[shards], hashes
        )


def _probe_buckets(
    slots: np.ndarray,
    offset: np.ndarray | int,
    size: np.ndarray | int,
    hashes: np.ndarray,
) -> np.ndarray:
    buckets, fingerprints = _buckets_and_fingerprints(hashes, size)
    candidates = offset + np.stack(
        [buckets, _alternate_buckets(buckets, fingerprints, size)]
    )
    return (slots[candidates] == fingerprints[:, None]).any(axis=(0, 2))


def _buckets_and_fingerprints(
    hashes: np.ndarray, size: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's primary bucket and its fingerprint, which is never ``_EMPTY_SLOT``."""
    buckets = (hashes >> np.uint64(16)).astype(np.int64) & (size - 1)
    return buckets, np.maximum(hashes.astype(_FINGERPRINT_DTYPE), _EMPTY_SLOT + 1)


def _alternate_buckets(
    buckets: np.ndarray, fingerprints: np.ndarray, size: np.ndarray | int
) -> np.ndarray:
    return (buckets ^ mix64(fingerprints.astype(np.uint64)).view(np.int64)) & (size - 1)
