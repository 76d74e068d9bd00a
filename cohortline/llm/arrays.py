"""Small NumPy and Arrow tools for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit numbers, in which every bit affects all others."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several adjoining parts starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def find_runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first index and the length of each run, given whether each index starts one."""
    firsts = np.flatnonzero(starts)
    return firsts, np.diff(firsts, append=len(starts))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a list into slices whose sizes add up to less than ``limit`` plus their last one."""
    firsts, lengths = find_runs(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return map(slice, firsts.tolist(), (firsts + lengths).tolist())


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or binary values without nulls, end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between byte offsets, as binary values that share its memory."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_padded_matrix(lists: pa.Array, kind: type, width: int) -> np.ndarray:
    """Lists of numbers without nulls as the rows of a matrix, filled up with zeros."""
    matrix = np.zeros((len(lists), width), kind)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten()
    )
    return matrix


def slice_by_bytes(values: pa.Array, limit: int) -> Iterator[slice]:
    """Slices of about ``limit`` bytes. No value is ever cut."""
    return slice_by_size(np.diff(byte_view(values)[1]), limit)


def iter_values(values: pa.Array) -> Iterator:
    """The values as Python objects, without holding a copy of all of them."""
    return (value.as_py() for value in values)


def iter_decoded(texts: pa.Array) -> Iterator[str]:
    """UTF-8 bytes as strings, one at a time. Invalid bytes become replacement characters."""
    return (text.decode(errors="replace") for text in iter_values(texts))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by an integer key, so that no key spans two of them."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (held and held[-1][key][-1].as_py() != keys[-1]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)
