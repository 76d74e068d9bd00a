"""Near-duplicate clustering using SetSketch LSH, verified against the full shingle sets.

Documents with identical shingle sets are deduplicated first. The rest share a bucket if a band of
their registers matches. Buckets are never exploded into pairs, but split into tiles of bounded
size. One task prefilters a tile with the joint similarity estimate; another compares the remaining
documents' full sets and emits one edge per document. There are two passes:

1. Each document is compared with its pivot, the lowest ``doc_id`` in its buckets. This connects
   most of any duplicate cluster, however large, in linear time.
2. In each bucket that still spans several components, documents outside the largest one are
   compared with all others. Every pair sharing a bucket is thus checked unless already connected.

Pages built from one template create hot buckets without being near duplicates. Before the second
pass, documents with too many exclusive shingles to reach the threshold are pruned from hot buckets.
The rest are re-banded on the content that differs from their template; see ``crowds``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cohortline.llm.arrays import (
    byte_view,
    iter_values,
    ranges,
    find_runs,
    slice_by_size,
    run_start_mask,
    rebatch_by_key,
)
from cohortline.llm.corpus import (
    deduplicate_by_id,
    run_and_materialize,
    select_document_texts,
)
from cohortline.llm.crowds import HotBucketPairFinder, explode_blocks, assign_block
from cohortline.llm.setsketch import REGISTER_DTYPE, SetSketch
from cohortline.llm.shingles import (
    SHINGLE_WORDS,
    count_exclusive_shingles,
    compute_pairwise_overlaps,
    hash_shingles,
)
from cohortline.llm.tasks import Batches, map_batches
from cohortline.operators.components import connected_components
from cohortline.operators.frames import union_by_name
from cohortline.operators.skew import lookup
from cohortline.sources.scratch import broadcast_if_small, materialize

# A document occupies one tile slot per this many shingles.
_SHINGLES_PER_SLOT = 1_000
_PAIRS_PER_CHUNK = 8_192
_MAX_RANK = 2**63 - 1
_MEMBER_COLUMNS = ("bucket", "band", "pivot", "doc_id", "places", "component_id")


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Clusters documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    For a pair exactly at the threshold, banding and candidate filtering (in tiles or hot buckets)
    each have a false negative rate of at most ``miss_rate``; it is far lower for more similar pairs.
    Every match is verified exactly. Each side of a tile holds about ``tile_side`` documents, or
    fewer if they are long.

    A text that is null or has no words matches nothing. Rows with a null ``doc_id`` are dropped, and
    duplicate ids are resolved by keeping the maximum text. Columns other than ``doc_id`` and
    ``text`` are ignored. Empty input produces an empty result.
    """

    shingle_words: int = SHINGLE_WORDS
    threshold: float = 0.8
    miss_rate: float = 3e-6
    tile_side: int = 256
    sketch: SetSketch = SetSketch()

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its cluster's lowest id."""
        return run_and_materialize(
            docs.sparkSession, lambda: self._group(select_document_texts(docs))
        )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the lowest id in each cluster, with all its columns."""
        docs = deduplicate_by_id(docs)
        duplicates = (
            self.groups(docs)
            .filter(F.col("doc_id") != F.col("component_id"))
            .select("doc_id")
        )
        duplicates = broadcast_if_small(duplicates)
        return docs.join(
            duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti"
        )

    def _group(self, texts: DataFrame) -> DataFrame:
        schema = "doc_id long, n_shingles long, digest binary, registers binary"
        sketches = materialize(map_batches(texts, self._sketch_batches, schema))
        unique_sets = sketches.filter(F.col("n_shingles") > 0).groupBy(
            "digest", "n_shingles", "registers"
        )
        unique_sets = materialize(unique_sets.agg(F.min("doc_id").alias("doc_id")))
        members = materialize(self._shared_buckets(unique_sets))
        candidate_ids = broadcast_if_small(members.select("doc_id").distinct())
        candidates = materialize(
            texts.join(candidate_ids, "doc_id").join(unique_sets, "doc_id")
        )

        first_pass_edges = self._links(self._tiles_around_pivots(members), candidates)
        first_pass_components = materialize(_find_components(first_pass_edges))
        mixed_buckets = self._mixed_buckets(
            _with_component_id(members, first_pass_components)
        )
        second_pass_edges = self._second_sweep(
            self._without_loners(mixed_buckets, candidates), candidates
        )
        components = _find_components(
            union_by_name([first_pass_components, second_pass_edges])
        )

        component_by_digest = _with_component_id(unique_sets, components).select(
            "digest", "component_id"
        )
        clustered = lookup(
            sketches.drop("registers"), component_by_digest, "digest", "left"
        )
        component_id = F.coalesce("component_id", "doc_id").alias("component_id")
        return clustered.select("doc_id", "n_shingles", component_id)

    def _shared_buckets(self, unique_sets: DataFrame) -> DataFrame:
        """Return the members of non-singleton buckets, with each bucket's lowest id as ``pivot``."""
        num_bands, band_width = self.sketch.banding(self.threshold, self.miss_rate)
        band_bytes = band_width * REGISTER_DTYPE.itemsize
        keys = [
            F.xxhash64(
                F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
            )
            for band in range(num_bands)
        ]
        slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT).alias("places")
        members = unique_sets.select(
            "doc_id", slots, F.posexplode(F.array(keys)).alias("band", "bucket")
        )
        buckets = members.groupBy("bucket").agg(
            F.min("doc_id").alias("pivot"), F.count("*").alias("n")
        )
        return lookup(members, buckets.filter(F.col("n") > 1).drop("n"), "bucket")

    def _tiles_around_pivots(self, members: DataFrame) -> DataFrame:
        non_pivots = members.filter(F.col("doc_id") != F.col("pivot")).groupBy(
            "doc_id", "places"
        )
        non_pivots = non_pivots.agg(F.min(F.struct("pivot", "band")).alias("least"))
        non_pivots = materialize(non_pivots.select("doc_id", "places", "least.*"))
        block_counts = non_pivots.groupBy("pivot").agg(
            self._blocks(F.sum("places")).alias("blocks")
        )
        tiled = lookup(non_pivots, block_counts, "pivot")
        tiled = tiled.withColumn("tile", F.xxhash64("pivot", assign_block("blocks")))
        pivots = tiled.select(
            "tile", F.col("pivot").alias("doc_id"), F.lit(0).alias("band")
        )
        return _union_tile_sides(pivots.distinct(), tiled, rank=F.col("doc_id"))

    def _mixed_buckets(self, members: DataFrame) -> DataFrame:
        """Return members of multi-component buckets, with the tile grid's ``rows`` and ``columns``."""
        members = materialize(members.select(*_MEMBER_COLUMNS))
        component_sizes = members.groupBy("bucket", "component_id").agg(
            F.sum("places").alias("places")
        )
        buckets = component_sizes.groupBy("bucket").agg(
            F.max(F.struct("places", "component_id"))["component_id"].alias("largest"),
            (F.sum("places") - F.max("places")).alias("outsiders"),
            self._blocks(F.sum("places")).alias("columns"),
        )
        buckets = buckets.withColumn("rows", self._blocks(F.col("outsiders")))
        return materialize(lookup(members, buckets.filter(F.col("rows") > 0), "bucket"))

    def _without_loners(
        self, mixed_buckets: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        is_hot = F.col("rows") > 1
        hot_doc_ids = mixed_buckets.filter(is_hot).select("doc_id")
        if hot_doc_ids.isEmpty():
            return mixed_buckets
        texts = candidates.join(hot_doc_ids.distinct(), "doc_id").select(
            "doc_id", "text"
        )
        counts = candidates.join(
            count_exclusive_shingles(texts, self.shingle_words), "doc_id"
        )
        num_shared = F.col("n_shingles") - F.col("private")
        threshold = self._exact_threshold()
        unmatchable = counts.filter(
            num_shared * threshold.denominator
            < F.col("n_shingles") * threshold.numerator
        )
        should_prune = is_hot & (F.col("doc_id") == F.col("loner"))
        remaining = mixed_buckets.join(
            unmatchable.select(F.col("doc_id").alias("loner")),
            should_prune,
            "left_anti",
        )
        return self._mixed_buckets(remaining)

    def _second_sweep(
        self, mixed_buckets: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Find second-pass edges, using ``HotBucketPairFinder`` in hot buckets and tiles elsewhere."""
        hot_members = mixed_buckets.filter(
            (F.col("rows") > 1) & (F.col("component_id") != F.col("largest"))
        )
        if hot_members.isEmpty():
            return self._links(_build_cross_group_tiles(mixed_buckets), candidates)
        hot_docs = _group_hot_buckets(hot_members, mixed_buckets).join(
            candidates.select("doc_id", "text"), "doc_id"
        )
        pair_finder = HotBucketPairFinder(
            self.shingle_words, self.threshold, self.miss_rate, self.sketch
        )
        processed, pairs = pair_finder.sift(materialize(hot_docs))
        pair_tiles = pairs.select(
            F.xxhash64("pair").alias("tile"), F.explode("pair").alias("doc_id")
        )

        # Treat a hot-bucket group's processed documents as one component to avoid recomparing them.
        component_id = F.when(F.isnull("crowd"), F.col("component_id")).otherwise(
            F.xxhash64("crowd")
        )
        relabeled = mixed_buckets.join(processed, "doc_id", "left").withColumn(
            "component_id", component_id
        )
        tiles = _build_cross_group_tiles(self._mixed_buckets(relabeled))
        return union_by_name(
            [self._confirmed(pair_tiles, candidates), self._links(tiles, candidates)]
        )

    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def _blocks(self, slots: Column) -> Column:
        return F.ceil(slots / self.tile_side)

    def _links(self, tiles: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return verified edges with the same connectivity as the tiles' similar pairs."""
        sketches = tiles.join(
            candidates.select("doc_id", "n_shingles", "registers"), "doc_id"
        )
        sketches = sketches.repartition("tile").sortWithinPartitions("tile", "is_right")
        filtered_tiles = map_batches(
            sketches, self._screen_batches, "tile long, doc_id long"
        )
        return self._confirmed(filtered_tiles, candidates)

    def _confirmed(self, tiles: DataFrame, candidates: DataFrame) -> DataFrame:
        texts = tiles.join(candidates.select("doc_id", "text"), "doc_id")
        texts = texts.repartition("tile").sortWithinPartitions("tile", "doc_id")
        return map_batches(
            texts, self._confirm_batches, "doc_id long, component_id long"
        )

    def _sketch_batches(self, batches: Batches) -> Batches:
        for batch in filter(len, batches):
            shingle_sets = (
                hash_shingles(text, self.shingle_words)
                for text in iter_values(batch["text"])
            )
            sketches = [
                (
                    len(shingles),
                    xxh3_128_digest(shingles),
                    bytes(self.sketch.registers(shingles)),
                )
                for shingles in shingle_sets
            ]
            columns = [batch["doc_id"], *map(pa.array, zip(*sketches))]
            yield pa.record_batch(
                columns, names=["doc_id", "n_shingles", "digest", "registers"]
            )

    def _screen_batches(self, batches: Batches) -> Batches:
        """Keep documents whose estimated similarity suggests a match on the tile's other side."""
        num_bands, band_width = self.sketch.banding(self.threshold, self.miss_rate)
        min_estimate = self.sketch.least_estimate(self.threshold, self.miss_rate)
        for batch in rebatch_by_key(batches, "tile"):
            registers = (
                byte_view(batch["registers"])[0]
                .view(REGISTER_DTYPE)
                .reshape(len(batch), -1)
            )
            banded = registers[:, : num_bands * band_width].reshape(
                len(batch), num_bands, band_width
            )
            banded = np.ascontiguousarray(banded.transpose(0, 2, 1))
            sizes = batch["n_shingles"].to_numpy()
            band = batch["band"].to_numpy()
            is_candidate = np.zeros(len(batch), bool)
            for pairs in _iter_pair_indices(batch):
                # A pair that shares several buckets is compared only in the first one.
                first_band = np.equal(*banded[pairs]).all(axis=1).argmax(axis=1)
                pairs = pairs[:, first_band == band[pairs[1]]]
                estimates = self.sketch.similarity(*registers[pairs], *sizes[pairs])
                is_candidate[pairs[:, estimates >= min_estimate]] = True
            candidates = pa.table(batch.select(["tile", "doc_id"]).filter(is_candidate))
            candidates = candidates.group_by(
                ["tile", "doc_id"], use_threads=False
            ).aggregate([])
            yield from candidates.to_batches()

    def _confirm_batches(self, batches: Batches) -> Batches:
        """Link each document to the lowest id reachable in its tile, by exact Jaccard similarity."""
        threshold = self._exact_threshold()
        for batch in rebatch_by_key(batches, "tile"):
            ids, texts = batch["doc_id"].to_numpy(), batch["text"]
            labels = ids.copy()
            for start, count in zip(
                *find_runs(run_start_mask(batch["tile"].to_numpy()))
            ):
                tile = slice(start, start + count)
                shingle_sets = [
                    hash_shingles(text, self.shingle_words)
                    for text in iter_values(texts[tile])
                ]
                intersection, union = compute_pairwise_overlaps(shingle_sets)
                adjacency = (
                    intersection * threshold.denominator >= union * threshold.numerator
                )
                labels[tile] = ids[tile][_label_components(adjacency)]
            yield pa.record_batch({"doc_id": ids, "component_id": labels}).filter(
                labels != ids
            )


def _group_hot_buckets(hot_members: DataFrame, mixed_buckets: DataFrame) -> DataFrame:
    """Group documents of overlapping hot buckets; ``meetings`` is their tiled comparison cost."""
    hot_groups = connected_components(hot_members, "doc_id", "pivot").toDF(
        "doc_id", "crowd"
    )
    outside_largest = mixed_buckets.filter(F.col("component_id") != F.col("largest"))
    comparisons = (F.sum("outsiders") / F.max("places")).alias("meetings")
    return (
        outside_largest.groupBy("doc_id", "component_id")
        .agg(comparisons)
        .join(hot_groups, "doc_id")
    )


def _build_cross_group_tiles(mixed_buckets: DataFrame) -> DataFrame:
    in_largest = F.col("component_id") == F.col("largest")
    left = mixed_buckets.filter(~in_largest).withColumn(
        "column", explode_blocks("columns")
    )
    right = mixed_buckets.withColumn("row", explode_blocks("rows"))
    return _union_tile_sides(
        left.withColumn("tile", F.xxhash64("bucket", assign_block("rows"), "column")),
        right.withColumn("tile", F.xxhash64("bucket", "row", assign_block("columns"))),
        rank=F.when(in_largest, _MAX_RANK).otherwise(F.col("component_id")),
    )


def _union_tile_sides(left: DataFrame, right: DataFrame, rank: Column) -> DataFrame:
    """Build tiles in which each left document is compared with right documents of greater rank."""
    columns = ["tile", "doc_id", "band", rank.alias("rank")]
    return union_by_name(
        side.select(*columns, F.lit(is_right).alias("is_right"))
        for is_right, side in enumerate([left, right])
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges, "doc_id", "component_id").toDF(
        "doc_id", "component_id"
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _iter_pair_indices(tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the left and right row indices of the pairs to compare, a few thousand at a time."""
    is_right = tiles["is_right"].to_numpy()
    ranks = tiles["rank"].to_numpy()
    starts, lengths = find_runs(run_start_mask(tiles["tile"].to_numpy()))
    left_rows = np.flatnonzero(is_right == 0)
    counts = np.repeat(np.add.reduceat(is_right, starts), lengths)[left_rows]
    right_starts = np.repeat(starts + lengths, lengths)[left_rows] - counts
    for chunk in slice_by_size(counts, _PAIRS_PER_CHUNK):
        left = np.repeat(left_rows[chunk], counts[chunk])
        right = ranges(right_starts[chunk], counts[chunk])
        yield np.stack([left, right])[:, ranks[left] < ranks[right]]


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label nodes by their component's lowest node. The matrix must be reflexive and symmetric."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, len(adjacency)).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
