"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. Each
(block, shard) pair forms a tile, which is scored with a matrix product and reduced to the top ``k``
per query by partial selection. Each query's hit lists are then combined by tree aggregation. Full
score matrices exist only within tiles, so the shuffle is limited to each vector once per tile and
``k`` hits per query and shard.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cohortline.llm.arrays import lengths_to_offsets, to_padded_matrix
from cohortline.llm.corpus import deduplicate_by_id
from cohortline.llm.tasks import prepare_session
from cohortline.operators.frames import get_shuffle_partitions

_SCORES_PER_CHUNK = 2**21
_COMPONENT_BYTES = 8
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class ExactSearch:
    """Finds the top ``k`` candidates for each query, breaking ties by the smaller ``vec_id``.

    Each side of a tile has about ``tile_side`` vectors, reduced as needed to fit in ``side_bytes``
    (to a minimum of one vector). Each merge step combines up to ``fan_in`` hit lists.

    Integer vectors get exact long scores, clamped to the int64 range; all others get double
    scores. Vectors that are null or contain a null or non-finite component are excluded. Shorter
    vectors are treated as zero-padded. Rows with a null id are dropped, and duplicate ids are
    resolved by keeping the greatest vector. Columns other than ``vec_id`` and ``embedding`` are
    ignored. A query with fewer than ``k`` candidates returns all of them, which may be zero rows.
    """

    k: int = 10
    tile_side: int = 16_384
    fan_in: int = 32
    side_bytes: int = 2**25

    def search(
        self, queries: DataFrame, candidates: DataFrame, exclude_self: bool = True
    ) -> DataFrame:
        """Return the top hits as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        If ``exclude_self`` is set, the candidate with the same id as the query is excluded.
        """
        prepare_session(candidates.sparkSession)
        queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
            candidates
        )
        dtypes = [
            df.schema["embedding"].dataType.elementType for df in (queries, candidates)
        ]
        is_integral = all(isinstance(dtype, IntegralType) for dtype in dtypes)
        num_blocks = self._parts(queries)
        num_shards = self._parts(candidates)
        num_partitions = min(
            num_blocks * num_shards, get_shuffle_partitions(candidates)
        )

        def group_by_tile(df: DataFrame, block: Column, shard: Column) -> DataFrame:
            tiled = df.select("*", block.alias("block"), shard.alias("shard"))
            return tiled.repartition(num_partitions, "block", "shard").groupBy(
                "block", "shard"
            )

        def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            return self._search_tile(
                block, shard, np.int64 if is_integral else np.float64, exclude_self
            )

        hit_type = (
            f"struct<score: {'long' if is_integral else 'double'}, precedence: long>"
        )
        tiles = group_by_tile(
            queries, _assign_block(num_blocks), _explode_blocks(num_shards)
        ).cogroup(
            group_by_tile(
                candidates, _explode_blocks(num_blocks), _assign_block(num_shards)
            )
        )
        hits = tiles.applyInArrow(
            search_tile, f"query_id long, shard long, hits array<{hit_type}>"
        )
        ranked = self._merge(hits, num_shards).select("query_id", F.posexplode("hits"))
        return ranked.select(
            "query_id",
            (F.col("pos") + 1).alias("rank"),
            F.bitwise_not("col.precedence").alias("vec_id"),
            "col.score",
        )

    def _parts(self, vectors: DataFrame) -> int:
        num_rows, max_dim = vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        max_vectors = max(self.side_bytes // (_COMPONENT_BYTES * (max_dim or 1)), 1)
        return max(math.ceil(num_rows / min(self.tile_side, max_vectors)), 1)

    def _merge(self, hits: DataFrame, num_shards: int) -> DataFrame:
        while num_shards > 1:
            top_k = F.slice(
                F.sort_array(F.flatten(F.collect_list("hits")), asc=False), 1, self.k
            )
            parent_shard = F.floor(F.col("shard") / self.fan_in).alias("shard")
            hits = hits.groupBy("query_id", parent_shard).agg(top_k.alias("hits"))
            num_shards = math.ceil(num_shards / self.fan_in)
        return hits

    def _search_tile(
        self, block: pa.Table, shard: pa.Table, dtype: type, exclude_self: bool
    ) -> pa.Table:
        """Return each query's top hits in a tile, in descending score order.

        ``precedence`` is the bitwise NOT of the id, so a descending sort puts smaller ids first.
        """
        shard = shard.sort_by("vec_id")
        query_ids = block["vec_id"].to_numpy()
        vec_ids = shard["vec_id"].to_numpy()
        queries = _to_matrix(block, dtype)
        candidates = _to_matrix(shard, dtype)
        indices, scores = _top_k_inner_products(
            queries, candidates, min(self.k + exclude_self, len(vec_ids))
        )
        is_hit = (vec_ids[indices] != query_ids[:, None]) | (not exclude_self)
        is_hit &= is_hit.cumsum(axis=1) <= self.k
        fields = [scores[is_hit], ~vec_ids[indices[is_hit]]]
        hits = pa.StructArray.from_arrays(fields, names=["score", "precedence"])
        hit_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(is_hit.sum(axis=1)), hits
        )
        return pa.table(
            {"query_id": query_ids, "shard": block["shard"], "hits": hit_lists}
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    # The alias creates a new attribute; a column shared by both sides of a cogroup is ambiguous.
    vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("embedding")
    )
    return deduplicate_by_id(vectors, "vec_id", "embedding").filter(is_finite)


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))


def _explode_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1)))


def _to_matrix(vectors: pa.Table, dtype: type) -> np.ndarray:
    embeddings = vectors["embedding"].combine_chunks()
    return to_padded_matrix(
        embeddings, dtype, embeddings.value_lengths().to_numpy().max(initial=0)
    )


def _top_k_inner_products(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of each query's top ``k`` candidates, highest score first."""
    top_indices = np.zeros((len(queries), k), np.int64)
    top_scores = np.zeros(top_indices.shape, queries.dtype)
    if not top_scores.size:
        return top_indices, top_scores
    dim = min(queries.shape[1], candidates.shape[1])
    dtype = _choose_exact_dtype(queries, candidates)
    queries, candidates = (
        matrix[:, :dim].astype(dtype) for matrix in (queries, candidates)
    )
    chunk_size = max(_SCORES_PER_CHUNK // len(candidates), 1)
    for start in range(0, len(queries), chunk_size):
        rows = slice(start, start + chunk_size)
        scores = queries[rows] @ candidates.T
        if dtype is object:
            scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        top_indices[rows] = _top_k_indices(scores, k)
        top_scores[rows] = np.take_along_axis(scores, top_indices[rows], axis=1)
    return top_indices, top_scores


def _choose_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return the fastest dtype that computes inner products of integer vectors exactly."""
    bound = math.prod(
        np.linalg.norm(matrix, axis=1).max() for matrix in (queries, candidates)
    )
    if queries.dtype == np.float64 or bound < 2**52:
        return np.float64
    return np.int64 if bound < 2**62 else object


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's top ``k`` column indices, ordered by descending score, then by index."""
    cutoffs = np.partition(scores, -k, axis=1)[:, [-k]]
    is_selected = scores >= cutoffs
    for row in np.flatnonzero(is_selected.sum(axis=1) > k):
        tied_indices = np.flatnonzero(scores[row] == cutoffs[row])
        is_selected[row, tied_indices[k - is_selected[row].sum() :]] = False
    indices = np.nonzero(is_selected)[1].reshape(-1, k)[:, ::-1]
    order = np.argsort(
        np.take_along_axis(scores, indices, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(indices, order, axis=1)[:, ::-1]
