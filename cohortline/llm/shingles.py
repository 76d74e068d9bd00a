"""Hash texts into sets of word shingles and measure their overlap."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cohortline.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    iter_values,
    find_runs,
    run_start_mask,
    rebatch_by_key,
)
from cohortline.llm.tasks import Batches, map_batches
from cohortline.operators.frames import get_shuffle_partitions

SHINGLE_WORDS = 5

_SHINGLES_PER_CHUNK = 4_096


def hash_shingles(text: bytes, shingle_size: int = SHINGLE_WORDS) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the word shingles in a UTF-8 text.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_size`` words produces a single shingle; a text with no words produces none.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingle_size = min(shingle_size, len(words))
    num_shingles = len(words) - shingle_size + 1
    shingles = word_hashes[:num_shingles]
    for offset in range(1, shingle_size):
        shingles = shingles * GOLDEN_GAMMA + word_hashes[offset : offset + num_shingles]
    shingles = np.sort(mix64(shingles))
    return shingles[run_start_mask(shingles)]


def compute_pairwise_overlaps(
    sets: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute pairwise intersection and union sizes from chunks of the sets' incidence matrix."""
    sizes = [len(shingles) for shingles in sets]
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    doc_freqs = find_runs(run_start_mask(shingles[order]))[1]
    rows = np.repeat(np.arange(len(sets)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(doc_freqs), _SHINGLES_PER_CHUNK):
        chunk_size = min(_SHINGLES_PER_CHUNK, len(doc_freqs) - start)
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros((len(sets), chunk_size), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections, np.add.outer(sizes, sizes) - intersections


def count_exclusive_shingles(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Count the shingles unique to each ``doc_id`` as ``private``, omitting documents with none.

    Shingles are deduplicated within each batch and shuffled as one list per hash range.
    """
    num_partitions = get_shuffle_partitions(texts)

    def partition_shingles(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            sets = [
                hash_shingles(text, shingle_size) for text in iter_values(batch["text"])
            ]
            owners = np.repeat(
                batch["doc_id"].to_numpy(), [len(hashes) for hashes in sets]
            )
            shingles, owners = _resolve_shingle_owners(
                np.concatenate(sets), pa.array(owners)
            )
            offsets = np.searchsorted(
                assign_hash_range(shingles, num_partitions),
                np.arange(num_partitions + 1),
            )
            columns = {
                "shingles": pa.ListArray.from_arrays(offsets, shingles.view(np.int64)),
                "owners": pa.ListArray.from_arrays(offsets, owners),
            }
            yield pa.record_batch(
                {"part": np.arange(num_partitions), **columns}
            ).filter(np.diff(offsets) > 0)

    def count_exclusive(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "part"):
            shingles = batch["shingles"].flatten().to_numpy()
            owners = batch["owners"].flatten()
            owner_counts = (
                _resolve_shingle_owners(shingles, owners)[1].drop_null().value_counts()
            )
            yield pa.record_batch(owner_counts.flatten(), names=["doc_id", "private"])

    bucketed = map_batches(
        texts, partition_shingles, "part long, shingles array<long>, owners array<long>"
    )
    partitioned = bucketed.repartition("part").sortWithinPartitions("part")
    partial_counts = map_batches(
        partitioned, count_exclusive, "doc_id long, private long"
    )
    return partial_counts.groupBy("doc_id").agg(F.sum("private").alias("private"))


def assign_hash_range(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Assign each hash to one of ``num_ranges`` equal-width ranges."""
    return (hashes >> np.uint64(32)).view(np.int64) * num_ranges >> 32


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return the sorted distinct shingles and the owner of each, or null if it has several."""
    order = np.argsort(shingles)
    run_starts, counts = find_runs(run_start_mask(shingles[order]))
    return shingles[order[run_starts]], owners.take(
        pa.array(order[run_starts], mask=counts > 1)
    )
