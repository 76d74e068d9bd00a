"""Find near-duplicate candidates in hot LSH buckets caused by pages that share a template.

Most sketch registers of these pages come from the template, so they match whether or not the pages
are near duplicates. A page's residual is the symmetric difference of its shingles and the
template's. Two pages differ in exactly the same shingles as their residuals, so the residuals of
near duplicates have a known minimum similarity (``floor``), while other residuals overlap little.

The residuals are sketched and banded again. Band width grows with the size of the page group
(``crowd``) to keep buckets small, and only pairs that share several buckets need verification. The
cost for ``n`` pages scales as ``n ** (1 + log(floor) / log(typical residual similarity))``.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.llm.arrays import (
    mix64,
    iter_values,
    find_runs,
    slice_by_size,
    run_start_mask,
    rebatch_by_key,
)
from cohortline.llm.setsketch import SetSketch
from cohortline.llm.shingles import compute_pairwise_overlaps, hash_shingles
from cohortline.llm.tasks import Batches, map_batches
from cohortline.operators.frames import get_shuffle_partitions
from cohortline.operators.skew import lookup
from cohortline.sources.scratch import broadcast_if_small, materialize

# Approximate sample limits for choosing a group's template and bands. These affect only cost.
_SAMPLE_PAGES = 48
_SAMPLE_BYTES = 2**25

# Set the similarity floor slightly below a sampled page's, so it also covers similar pages.
_FLOOR_MARGIN = 0.97

_MIN_SHARED_BUCKETS = 12
_FULL_BUCKET = 256
_MAX_REGISTERS = 2**18
_KEYS_PER_CHUNK = 2**20


@dataclass(frozen=True)
class HotBucketPairFinder:
    """Finds hot-bucket pairs that may reach ``threshold``, at false-negative rate ``miss_rate``."""

    shingle_words: int
    threshold: float
    miss_rate: float
    sketch: SetSketch

    def sift(self, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the processed pages (``doc_id``, ``crowd``) and their candidate pairs (``pair``).

        ``pages`` must have ``crowd``, ``doc_id``, ``text``, ``component_id`` and ``meetings``, the
        page's baseline comparison count. Pairs within a component are excluded. A page is left to
        the caller if processing it exceeds the baseline cost or its mean bucket size is too large.
        """
        planned = lookup(pages, materialize(self._plans(pages)), "crowd")
        planned = planned.repartition(get_shuffle_partitions(pages), "doc_id")
        schema = "crowd long, doc_id long, component_id long, meetings double, keys array<long>"
        banded = materialize(map_batches(planned, self._band_batches, schema))
        members = banded.withColumn("key", F.explode("keys")).drop("keys", "crowd")
        buckets = members.groupBy("key").count().filter(F.col("count") > 1)
        members = materialize(lookup(members, buckets, "key"))
        skipped = broadcast_if_small(_find_high_load_pages(members))
        processed = banded.select("doc_id", "crowd").join(
            skipped, "doc_id", "left_anti"
        )
        return processed, _find_frequent_pairs(
            _encounters(members.join(skipped, "doc_id", "left_anti"))
        )

    def residue(
        self, shingles: np.ndarray, template: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return a page's residual and floor. Near duplicates' residuals meet the lower floor.

        Two sets reach threshold ``t`` if their symmetric difference is at most
        ``(1 - t) / (1 + t)`` of their summed sizes, so each page has its own difference budget.
        """
        residual = np.setxor1d(shingles, template, assume_unique=True)
        diff_budget = len(shingles) * (1 - self.threshold) / (1 + self.threshold)
        return residual, (len(residual) - diff_budget) / max(
            len(residual) + diff_budget, 1
        )

    def _plans(self, pages: DataFrame) -> DataFrame:
        group_stats = pages.groupBy("crowd").agg(
            F.count("*").alias("size"), F.avg("meetings").alias("meetings")
        )
        slot = F.pmod(F.xxhash64("doc_id"), F.col("size"))
        sample = lookup(pages.select("crowd", "doc_id", "text"), group_stats, "crowd")
        sample = sample.filter(
            (slot < _SAMPLE_PAGES) & (slot * F.length("text") < _SAMPLE_BYTES)
        )
        sample = sample.repartition("crowd").sortWithinPartitions("crowd", "doc_id")
        schema = "crowd long, template binary, floor double, bands long, width long"
        return map_batches(sample, self._plan_batches, schema)

    def _plan_batches(self, batches: Batches) -> Batches:
        """Yield each group's template (majority shingles) and cheapest banding, if it cuts cost."""
        for batch in rebatch_by_key(batches, "crowd"):
            for sample in map(
                batch.slice, *find_runs(run_start_mask(batch["crowd"].to_numpy()))
            ):
                group, texts = sample[:1].to_pylist()[0], iter_values(sample["text"])
                shingle_sets = [
                    hash_shingles(text, self.shingle_words) for text in texts
                ]
                shingles, doc_counts = np.unique(
                    np.concatenate(shingle_sets), return_counts=True
                )
                template = shingles[2 * doc_counts > len(shingle_sets)]
                residuals, floors = zip(
                    *(self.residue(s, template) for s in shingle_sets)
                )
                bandings = self._bandings(
                    residuals, floors, group["size"], group["meetings"]
                )
                cost, *banding = min(bandings, default=[math.inf])
                if cost < group["meetings"] / 2:
                    plan = [
                        [value]
                        for value in (group["crowd"], template.tobytes(), *banding)
                    ]
                    yield pa.record_batch(
                        plan, ["crowd", "template", "floor", "bands", "width"]
                    )

    def _bandings(
        self,
        residuals: Sequence[np.ndarray],
        floors: Sequence[float],
        size: int,
        base_cost: float,
    ) -> Iterator[tuple[float, float, int, int]]:
        """Yield ``(cost, floor, bands, width)``, where cost is expected keys and pairs per page."""
        intersection, union = compute_pairwise_overlaps(residuals)
        jaccard = (intersection / np.maximum(union, 1))[
            np.triu_indices(len(residuals), 1)
        ]
        shared_buckets = _required_poisson_mean(_MIN_SHARED_BUCKETS, self.miss_rate)
        for floor in {
            _FLOOR_MARGIN * page_floor for page_floor in floors if page_floor > 0
        }:
            below_floor = jaccard[jaccard < floor]
            skip_rate = np.less(floors, floor).mean()
            for width in count(1):
                bands = math.ceil(shared_buckets / floor**width)
                if bands * width > _MAX_REGISTERS or not len(below_floor):
                    break
                pairs = size * np.mean(below_floor**width) / 2
                yield bands * (1 + pairs) + skip_rate * base_cost, floor, bands, width

    def _band_batches(self, batches: Batches) -> Batches:
        """Yield bucket keys for the pages that meet their group's similarity floor."""
        for batch in batches:
            for chunk in slice_by_size(batch["bands"].to_numpy(), _KEYS_PER_CHUNK):
                pages = batch[chunk]
                keys = [
                    self._keys(page) for page in iter_values(pages.to_struct_array())
                ]
                keys = pa.array(keys, pa.list_(pa.int64()))
                pages = pages.select(["crowd", "doc_id", "component_id", "meetings"])
                yield pages.append_column("keys", keys).filter(keys.is_valid())

    def _keys(self, page: dict) -> np.ndarray | None:
        shingles = hash_shingles(page["text"], self.shingle_words)
        residual, floor = self.residue(
            shingles, np.frombuffer(page["template"], np.uint64)
        )
        if floor < page["floor"]:
            return None
        registers = replace(self.sketch, size=page["bands"] * page["width"]).registers(
            residual
        )
        keys = mix64(np.arange(page["bands"], dtype=np.uint64)) ^ np.uint64(
            page["crowd"] % 2**64
        )
        for row in registers.reshape(page["width"], -1):
            keys = mix64(keys) + row
        return keys.view(np.int64)


def assign_block(num_blocks_col: str) -> Column:
    """Hash ``doc_id`` to a block index within its bucket."""
    return F.pmod(F.xxhash64("doc_id"), F.col(num_blocks_col))


def explode_blocks(num_blocks_col: str) -> Column:
    """Generate one row per block index."""
    return F.explode(F.sequence(F.lit(0), F.col(num_blocks_col) - 1))


def _required_poisson_mean(min_count: int, miss_rate: float) -> int:
    """Return a Poisson mean with ``P(X < min_count) <= miss_rate``, also valid for a binomial."""

    def lower_tail(mean: int) -> float:
        return math.exp(-mean) * sum(
            mean**k / math.factorial(k) for k in range(min_count)
        )

    return next(mean for mean in count(min_count) if lower_tail(mean) <= miss_rate)


def _find_high_load_pages(members: DataFrame) -> DataFrame:
    loads = members.groupBy("doc_id", "meetings").agg(
        F.sum(F.col("count") - 1).alias("partners"), F.avg("count").alias("fullness")
    )
    is_high_load = (F.col("partners") > F.col("meetings")) | (
        F.col("fullness") > _FULL_BUCKET
    )
    return loads.filter(is_high_load).select("doc_id")


def _encounters(members: DataFrame) -> DataFrame:
    """Return id pairs from different components, with one row per shared bucket.

    The occasional oversized bucket is split into blocks, and each block pair is joined separately.
    """
    num_blocks = F.ceil(F.col("count") / _FULL_BUCKET).alias("blocks")
    members = members.select("key", "doc_id", "component_id", num_blocks)
    salted = members.select(
        "key",
        assign_block("blocks"),
        explode_blocks("blocks"),
        "doc_id",
        "component_id",
    )
    left = salted.toDF("key", "row", "column", "doc_id", "component_id")
    right = salted.toDF("key", "column", "row", "other_id", "other_component")
    pairs = left.join(right, ["key", "row", "column"])
    return pairs.filter(F.col("component_id") < F.col("other_component")).select(
        "doc_id", "other_id"
    )


def _find_frequent_pairs(collisions: DataFrame) -> DataFrame:
    counts = collisions.groupBy("doc_id", "other_id").count()
    frequent_pairs = counts.filter(F.col("count") >= _MIN_SHARED_BUCKETS)
    return frequent_pairs.select(F.array("doc_id", "other_id").alias("pair"))
