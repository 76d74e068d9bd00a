"""Product quantization: encode integer vectors as one byte per subvector, using k-means on all rows.

Each pass assigns subvectors within their partition and checkpoints the vectors and their distance
bounds to shared storage for the next pass; see ``distance_bounds``. Vectors are never shuffled.
Each task emits one partial sum per codebook cell, and only the codebooks are collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from cohortline.llm.arrays import (
    to_binary_array,
    byte_view,
    lengths_to_offsets,
    to_padded_matrix,
)
from cohortline.llm.distance_bounds import (
    Bounds,
    Points,
    compute_centroid_drift,
    initial_bound_count,
    next_bound_count,
)
from cohortline.llm.tasks import Batches, call_on_batches, map_batches
from cohortline.sources.scratch import IterationCheckpointer

MAX_ERROR = 2**63 - 1

_DIFFERENCES_PER_CHUNK = 2**20

# Each bound is quantized to one byte, as a multiple of the vector's ``unit``, rounded down.
_BOUND_STEPS = 255

_STATE_SCHEMA = (
    "closest binary, bounds binary, unit double, depths binary, code binary, error long"
)


@dataclass(frozen=True)
class QuantizationResult:
    """The codes, codebooks and search statistics from quantizing a table.

    ``codebooks`` is indexed by subvector, centroid and dimension. ``depths`` holds one histogram
    per pass, counting subvectors by the number of bounds they passed. The last bin counts full
    codebook scans, so the number of centroids a pass tracked is its number of bins minus two.
    """

    codes: DataFrame
    codebooks: np.ndarray
    depths: list[np.ndarray]

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector from its code. A null code returns null."""
        codebooks = self.codebooks
        num_subvectors, _, sub_dim = codebooks.shape

        def decode_batch(codes: pa.Array) -> pa.Array:
            is_valid = np.asarray(codes.is_valid())
            centroid_ids = byte_view(codes.drop_null())[0].reshape(-1, num_subvectors)
            values = codebooks[np.arange(num_subvectors), centroid_ids].ravel()
            offsets = lengths_to_offsets(is_valid * num_subvectors * sub_dim)
            return pa.ListArray.from_arrays(offsets, values, mask=codes.is_null())

        return call_on_batches(decode_batch, "array<long>", code)


@dataclass(frozen=True)
class ProductQuantizer:
    """Encodes vectors as ``parts`` subvectors, each with its own codebook of ``entries`` centroids.

    Codebooks are initialized from the vectors with the lowest IDs, or from all vectors if there are
    too few. Each of the ``rounds`` iterations assigns every subvector to its nearest centroid,
    breaking ties by lowest index, and updates each non-empty cluster's centroid to its mean,
    rounded down. A final assignment pass produces the codes.

    Vectors that are null or contain nulls are dropped. The rest are zero-padded to the smallest
    multiple of ``parts`` that fits the longest, with no length limit. Rows with duplicate or null
    IDs are all trained on and encoded; initialization breaks ID ties by vector and sorts null IDs
    last. Arithmetic is exact for all longs, but errors are capped at ``MAX_ERROR``. Only ``vec_id``
    and ``embedding`` affect the encoding. Empty input produces no codes and empty codebooks.
    """

    parts: int = 16
    entries: int = 64
    rounds: int = 2

    def __post_init__(self) -> None:
        if self.parts < 1 or not 1 <= self.entries <= 256:
            raise ValueError("use one part at least, and from 1 to 256 entries")

    def compress(
        self, vectors: DataFrame, carry: Sequence[str] = ()
    ) -> QuantizationResult:
        """Compute ``code`` and squared ``error`` per ``vec_id``, passing through ``carry`` columns."""
        if not isinstance(
            vectors.schema["embedding"].dataType.elementType, IntegralType
        ):
            raise TypeError("scale and round the vectors to integers first")
        df = vectors.filter(F.forall("embedding", F.isnotnull)).select(
            F.struct("vec_id", *carry).alias("row"),
            F.col("embedding").cast("array<long>"),
        )
        codebooks = self._seeds(df)
        checkpointer = IterationCheckpointer()
        depths = []
        step = _AssignmentPass(codebooks, initial_bound_count(codebooks.shape[1]))
        for _ in range(self.rounds):
            df = checkpointer.hand_on(step.assign(df))
            codebooks, depth_counts = step.means_and_depths(df)
            depths.append(depth_counts)
            num_bounds = (
                next_bound_count(depth_counts, codebooks.shape[1])
                if step.has_bounds
                else step.tracked
            )
            step = _AssignmentPass(
                codebooks, num_bounds, compute_centroid_drift(step.codebooks, codebooks)
            )
        encoded = checkpointer.hand_on(step.assign(df).select("row", "code", "error"))
        return QuantizationResult(
            encoded.select("row.*", "code", "error"), codebooks, depths
        )

    def _seeds(self, df: DataFrame) -> np.ndarray:
        (max_dim,) = df.agg(F.max(F.size("embedding"))).first()
        sub_dim = math.ceil((max_dim or 1) / self.parts)
        seed_rows = df.orderBy(F.asc_nulls_last("row.vec_id"), "embedding").limit(
            self.entries
        )
        vectors = seed_rows.select("embedding").toArrow()["embedding"].combine_chunks()
        seeds = to_padded_matrix(vectors, np.int64, self.parts * sub_dim)
        return seeds.reshape(-1, self.parts, sub_dim).transpose(1, 0, 2).copy()


@dataclass(frozen=True)
class _AssignmentPass:
    """One k-means assignment pass over all subvectors. The first has no ``moves`` or bounds yet."""

    codebooks: np.ndarray
    tracked: int
    moves: np.ndarray | None = None

    @property
    def has_bounds(self) -> bool:
        return self.moves is not None

    def assign(self, df: DataFrame) -> DataFrame:
        """Return the rows with their codes and the distance bounds for the next pass."""
        schema = StructType(
            [*df.select("row", "embedding").schema, *StructType.fromDDL(_STATE_SCHEMA)]
        )
        return map_batches(
            df, lambda batches: map(self._assign, self._sliced(batches)), schema
        )

    def means_and_depths(self, assigned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Compute the updated codebooks and the number of subvectors at each search depth."""
        projected = assigned.select("embedding", "code", "depths")
        sums = map_batches(projected, self._sum_up, "cell long, total decimal(38, 0)")
        totals = self._no_totals()
        for cell, total in sums.groupBy("cell").sum("total").collect():
            totals[cell] = int(total)
        sums, counts, depths = self._sections(totals)
        means = np.where(counts > 0, sums // np.maximum(counts, 1), self.codebooks)
        return means.astype(np.int64), depths.astype(np.int64)

    def _assign(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        points = self._points(batch)
        if self.has_bounds:
            bounds = _unpack_bounds(batch, len(points.books))
            bounds = bounds.loosened(points.books, self.moves, self.tracked)
        else:
            bounds = Bounds.unknown(len(points.books), self.tracked)
        errors, depths = bounds.assign(points)
        errors = np.minimum(errors.reshape(len(batch), -1).sum(axis=1), MAX_ERROR)
        return pa.record_batch(
            {
                "row": batch["row"],
                "embedding": batch["embedding"],
                **_packed(bounds, len(batch)),
                "depths": _serialize_per_vector(depths, len(batch)),
                "code": _serialize_per_vector(bounds.closest[:, 0], len(batch)),
                "error": errors.astype(np.int64),
            }
        )

    def _sum_up(self, batches: Batches) -> Batches:
        """Compute a task's partial sums, using Python integers to avoid overflow at any row count."""
        totals = self._no_totals()
        for batch in self._sliced(batches):
            points = self._points(batch)
            batch_totals = np.zeros(len(totals), points.coordinates.dtype)
            sums, counts, depths = self._sections(batch_totals)
            assignments = points.books, byte_view(batch["code"])[0]
            np.add.at(sums, assignments, points.coordinates)
            np.add.at(counts, assignments, 1)
            np.add.at(depths, byte_view(batch["depths"])[0], 1)
            totals += batch_totals.astype(object)
        cells = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": cells, "total": pa.array(totals[cells], pa.decimal128(38))}
        )

    def _no_totals(self) -> np.ndarray:
        num_subvectors, num_centroids, sub_dim = self.codebooks.shape
        return np.zeros(
            num_subvectors * num_centroids * (sub_dim + 1) + self.tracked + 2, object
        )

    def _sections(
        self, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split ``totals`` into views of the per-centroid sums and counts, and the depth histogram."""
        num_subvectors, num_centroids, sub_dim = self.codebooks.shape
        by_centroid, depths = np.split(
            totals, [num_subvectors * num_centroids * (sub_dim + 1)]
        )
        by_centroid = by_centroid.reshape(num_subvectors, num_centroids, sub_dim + 1)
        return by_centroid[:, :, :sub_dim], by_centroid[:, :, sub_dim:], depths

    def _sliced(self, batches: Batches) -> Batches:
        chunk_size = max(_DIFFERENCES_PER_CHUNK // max(self.codebooks.size, 1), 1)
        return (
            batch.slice(i, chunk_size)
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        )

    def _points(self, batch: pa.RecordBatch) -> Points:
        num_subvectors, _, sub_dim = self.codebooks.shape
        vectors = to_padded_matrix(
            batch["embedding"], np.int64, num_subvectors * sub_dim
        )
        return Points.of_vectors(vectors, self.codebooks)


def _packed(bounds: Bounds, num_vectors: int) -> dict[str, pa.Array | np.ndarray]:
    lower = bounds.lower.reshape(num_vectors, -1)
    scales = np.maximum(lower.max(axis=1), 1) / _BOUND_STEPS
    return {
        "closest": _serialize_per_vector(bounds.closest, num_vectors),
        "bounds": _serialize_per_vector(lower / scales[:, None], num_vectors),
        "unit": scales,
    }


def _unpack_bounds(batch: pa.RecordBatch, num_points: int) -> Bounds:
    quantized = byte_view(batch["bounds"])[0].reshape(len(batch), -1)
    lower = quantized * batch["unit"].to_numpy()[:, None]
    return Bounds(
        byte_view(batch["closest"])[0].reshape(num_points, -1),
        lower.reshape(num_points, -1),
    )


def _serialize_per_vector(values: np.ndarray, num_vectors: int) -> pa.Array:
    data = values.astype(np.uint8).ravel()
    return to_binary_array(
        data, np.arange(num_vectors + 1) * (len(data) // num_vectors)
    ).cast(pa.binary())
