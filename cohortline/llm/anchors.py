"""Shuffle keys that co-locate identical byte windows, using only a few keys per window length.

A window's anchor is its minimizer (Roberts et al., 2004): the substring with the lowest hash among
those a third of the window's length. Identical windows have the same anchor, and adjacent windows
usually share one, so a document splits into runs of windows with one key per run. Hashes are used
only for partitioning: collisions add work but never change the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cohortline.llm.arrays import (
    GOLDEN_GAMMA,
    slice_by_bytes,
    byte_view,
    mix64,
    ranges,
    find_runs,
    run_start_mask,
)

RUN_SCHEMA = "key long, doc_id long, start int, windows int, is_copy boolean"

# Hot anchors are tracked by hash modulo this slot count, which bounds the size of their list.
HOT_ANCHOR_SLOTS = 2**24

_CHUNK_BYTES = 2**17
_BATCH_BYTES = 2**21
_CACHE_BYTES = 2**24
_POSITION_MASK = np.uint64(2**24 - 1)

# The ``doc_id``, ``start`` and ``windows`` columns for a batch of runs.
RunLocations = dict[str, np.ndarray]


class AnchorRunSplitter:
    """Splits a task's documents into runs of windows that share a key.

    To avoid skew, hot anchors (too frequent for one task) are not used as keys. Their runs are
    flagged ``is_copy`` if this task has seen the same bytes at an earlier corpus position. The rest
    are split into single windows, which are either flagged the same way or keyed by a hash of the
    full window. Each batch is sorted by ``doc_id``, so it shuffles those bytes at most once,
    regardless of input row order.
    """

    def __init__(self, window_size: int, hot_slots: np.ndarray):
        self._window = window_size
        self._is_crowded = np.zeros(HOT_ANCHOR_SLOTS, bool)
        self._is_crowded[hot_slots] = True
        self._earliest: dict[bytes, tuple[int, int]] = {}
        self._remembered_bytes = 0

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``RUN_SCHEMA`` batches that cover every window of every ``text`` exactly once."""
        for batch in (raw_batch.sort_by("doc_id") for raw_batch in batches):
            for row_slice in slice_by_bytes(batch["text"], _BATCH_BYTES):
                doc_ids = batch["doc_id"][row_slice].to_numpy()
                data, offsets = byte_view(batch["text"][row_slice])
                chunk_size = _CHUNK_BYTES + self._window - 1
                for pos in range(0, len(data) - self._window + 1, _CHUNK_BYTES):
                    yield from self._cut_stretch(
                        data[pos : pos + chunk_size], offsets - pos, doc_ids
                    )

    def _cut_stretch(
        self, data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        def locate_runs(starts: np.ndarray, lengths: np.ndarray) -> RunLocations:
            doc_idx = np.searchsorted(offsets, starts, "right") - 1
            positions = (starts - offsets[doc_idx]).astype(np.int32)
            return {
                "doc_id": doc_ids[doc_idx],
                "start": positions,
                "windows": lengths.astype(np.int32),
            }

        keys, starts, lengths = _find_anchor_runs(data, offsets, self._window)
        is_hot = self._is_crowded[keys % np.uint64(HOT_ANCHOR_SLOTS)]
        yield _build_keyed_batch(
            keys[~is_hot], locate_runs(starts[~is_hot], lengths[~is_hot])
        )
        if not is_hot.any():
            return
        starts, lengths = starts[is_hot], lengths[is_hot]
        is_copy = np.zeros(len(data), bool)
        is_seen = self._met_earlier(data, starts, locate_runs(starts, lengths))
        is_copy[ranges(starts[is_seen], lengths[is_seen])] = True
        window_idx = ranges(starts[~is_seen], lengths[~is_seen])
        is_copy[window_idx] = self._met_earlier(
            data, window_idx, locate_runs(window_idx, np.ones_like(window_idx))
        )
        window_idx = window_idx[~is_copy[window_idx]]
        keys = _hash_substrings(data, self._window)[window_idx]
        yield _build_keyed_batch(
            keys, locate_runs(window_idx, np.ones_like(window_idx))
        )

        is_start = run_start_mask(is_copy)
        is_start[offsets[(offsets >= 0) & (offsets < len(data))]] = True
        starts, lengths = find_runs(is_start)
        yield _copies(locate_runs(starts[is_copy[starts]], lengths[is_copy[starts]]))

    def _met_earlier(
        self, data: np.ndarray, starts: np.ndarray, locations: RunLocations
    ) -> np.ndarray:
        """Flag duplicates of earlier cached runs and cache the rest. Eviction only adds work."""
        if self._remembered_bytes > _CACHE_BYTES:
            self._earliest, self._remembered_bytes = {}, 0
        chunk, is_copy = data.tobytes(), []
        ends = starts + locations["windows"] + self._window - 1
        corpus_positions = zip(
            locations["doc_id"].tolist(), locations["start"].tolist()
        )
        for start, end, position in zip(
            starts.tolist(), ends.tolist(), corpus_positions
        ):
            is_copy.append(self._earliest.get(chunk[start:end], position) < position)
            if not is_copy[-1]:
                self._earliest[chunk[start:end]] = position
                self._remembered_bytes += end - start
        return np.array(is_copy, bool)


def _build_keyed_batch(
    keys: np.ndarray, locations: RunLocations, is_copy: bool = False
) -> pa.RecordBatch:
    copy_flags = np.full(len(keys), is_copy)
    return pa.record_batch(
        {"key": keys.view(np.int64), **locations, "is_copy": copy_flags}
    )


def _copies(locations: RunLocations) -> pa.RecordBatch:
    """Key known duplicates by location to spread them evenly, as they need no co-location."""
    keys = mix64(locations["doc_id"].astype(np.uint64)) + locations["start"].astype(
        np.uint64
    )
    return _build_keyed_batch(keys, locations, is_copy=True)


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor hash, start offset and window count of each run within a single document.

    A run in which the anchor repeats may contain duplicate windows. It is split in two, so a key
    with only one run always guarantees that the run's windows are unique.
    """
    hashes = _hash_substrings(data, max(window_size // 3, 1))
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(len(hashes) - (len(data) - window_size)):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    anchor_positions = (minimizers & _POSITION_MASK).view(np.int64)
    keys = hashes[anchor_positions]
    is_start = run_start_mask(keys)
    boundaries = np.concatenate([offsets, offsets - window_size + 1])
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(keys))]] = True
    starts, lengths = find_runs(is_start)
    is_start[
        starts[anchor_positions[starts] != anchor_positions[starts + lengths - 1]] + 1
    ] = True
    starts, lengths = find_runs(is_start)
    within_doc = (
        starts + window_size <= offsets[np.searchsorted(offsets, starts, "right")]
    )
    return keys[starts[within_doc]], starts[within_doc], lengths[within_doc]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    steps = list(_doubling_steps(length))
    factors = mix64(
        np.arange(1, len(steps) + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ) | np.uint64(1)
    for step, factor in zip(steps, factors):
        hashes = hashes[:-step] * factor + hashes[step:]
    return mix64(hashes)


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that grow a window from size 1 to ``length``, at most doubling each time."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        yield step
        covered += step
