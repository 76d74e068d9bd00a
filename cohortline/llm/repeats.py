"""Deduplicate repeated passages across a corpus using longest previous factor (LPF) arrays.

A suffix array of the whole corpus does not fit in a single task, so it is built in partitions that
co-locate suffixes with equal prefixes:

1. Key each suffix by its first ``min_bytes`` bytes; see ``anchors``. Only keys and positions are
   shuffled, and runs of suffixes with a unique key need no further processing.
2. Shuffle the bytes of the remaining runs by key. Each task sorts its suffixes and derives each
   one's longest earlier match from the previous and next smaller positions.
3. Group the matches by document, merge them into spans and remove those spans from the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.llm.anchors import HOT_ANCHOR_SLOTS, RUN_SCHEMA, AnchorRunSplitter
from cohortline.llm.arrays import (
    to_binary_array,
    byte_view,
    lengths_to_offsets,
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
    to_utf8_bytes,
)
from cohortline.llm.suffixes import longest_previous_factors
from cohortline.llm.tasks import Batches, call_on_batches, map_batches
from cohortline.sources.scratch import materialize

# Minimum number of windows that hot anchor detection samples for an anchor at the size limit.
_SAMPLE_WINDOWS = 5_000
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class RepeatedPassageDetector:
    """Finds every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    "Earlier" means in a document with a smaller id, or at a lower offset in the same document.
    Matches may overlap, never cross document boundaries, and are computed on the original input,
    so the first occurrence is always kept. ``suffixes_per_sort`` is the approximate maximum number
    of suffixes a task holds in memory; it does not affect the result.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Very long
    texts are processed in full, with their suffixes partitioned like any others. Rows with a null
    ``doc_id`` are dropped, and duplicate ids are resolved by keeping the greatest text. Columns
    other than ``doc_id`` and ``text`` are ignored. Empty input produces an empty result.
    """

    min_bytes: int = 100
    suffixes_per_sort: int = 1_000_000

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with repeats and its sorted, maximal, half-open byte ``spans``."""
        return run_and_materialize(
            docs.sparkSession, lambda: self._find(select_document_texts(docs))
        )

    def cut(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``n_bytes``, removed ``spans`` and ``kept`` bytes."""
        spans = F.coalesce("spans", F.array())
        return (
            select_document_texts(docs)
            .join(self.find(docs), "doc_id", "left")
            .select(
                "doc_id",
                F.length("text").cast("long").alias("n_bytes"),
                spans.alias("spans"),
                _remove_spans(F.col("text"), spans, whole_characters=False).alias(
                    "kept"
                ),
            )
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove repeated passages from ``text``, preserving all other columns.

        A character is dropped if any of its bytes is removed, so the text remains valid UTF-8.
        Texts without repeats, including nulls, are returned unchanged.
        """
        rows = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
        cleaned = _remove_spans(
            to_utf8_bytes("row.text"), F.col("spans"), whole_characters=True
        )
        text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(
            cleaned.cast("string")
        )
        updated_row = F.col("row").withField("text", text).alias("row")
        return (
            rows.join(self.find(docs), "doc_id", "left")
            .select(updated_row)
            .select("row.*")
        )

    def _find(self, texts: DataFrame) -> DataFrame:
        runs = self._keyed_runs(texts, self._crowded_slots(texts))
        has_shared_key = F.count("*").over(Window.partitionBy("key")) > 1
        candidates = runs.withColumn(
            "wanted", has_shared_key | F.col("is_copy")
        ).filter("wanted")
        candidates = materialize(_collect_by_document(candidates.drop("wanted")))
        segments = map_batches(
            texts.join(candidates, "doc_id"),
            self._segment_batches,
            f"{RUN_SCHEMA}, segment binary",
        )
        matches = map_batches(
            _partition_and_sort_by_key(segments),
            self._match_batches,
            "doc_id long, start long, stop long",
        )
        return _collect_by_document(matches).select(
            "doc_id", _merged(F.col("items")).alias("spans")
        )

    def _keyed_runs(self, texts: DataFrame, hot_slots: np.ndarray) -> DataFrame:
        def split_into_runs(batches: Batches) -> Batches:
            return AnchorRunSplitter(self.min_bytes, hot_slots).cut(batches)

        return map_batches(texts, split_into_runs, RUN_SCHEMA)

    def _crowded_slots(self, texts: DataFrame) -> np.ndarray:
        """Return the slots of anchors exceeding ``suffixes_per_sort``, sampling by text length."""
        weight = F.floor(
            self.suffixes_per_sort / (_SAMPLE_WINDOWS + 2.0 * F.length("text"))
        )
        weight = F.greatest(weight, F.lit(1))
        sampled = texts.filter(F.pmod(F.xxhash64("doc_id"), weight) == 0)
        # The estimate does not need ids, so reuse doc_id to carry each text's sampling weight.
        runs = self._keyed_runs(sampled.withColumn("doc_id", weight), np.empty(0, int))
        loads = runs.groupBy("key").agg(
            F.sum(F.col("windows") * F.col("doc_id")).alias("load")
        )
        hot_keys = loads.filter(F.col("load") > self.suffixes_per_sort)
        slots = hot_keys.select(F.pmod("key", F.lit(HOT_ANCHOR_SLOTS))).distinct()
        return slots.toArrow()[0].to_numpy()

    def _segment_batches(self, batches: Batches) -> Batches:
        """Yield one row per run with the bytes its windows cover (empty for known duplicates)."""
        for batch in batches:
            data, offsets = byte_view(batch["text"])
            doc_indices = np.repeat(
                np.arange(len(batch)), batch["items"].value_lengths()
            )
            runs = pa.RecordBatch.from_struct_array(batch["items"].flatten())
            runs = runs.add_column(1, "doc_id", batch["doc_id"].take(doc_indices))
            starts = offsets[doc_indices] + runs["start"].to_numpy()
            lengths = runs["windows"].to_numpy() + self.min_bytes - 1
            lengths[np.asarray(runs["is_copy"])] = 0
            for chunk in slice_by_size(lengths, _CHUNK_BYTES):
                chunk_data = data[ranges(starts[chunk], lengths[chunk])]
                segments = to_binary_array(
                    chunk_data, lengths_to_offsets(lengths[chunk])
                ).cast(pa.binary())
                yield runs[chunk].append_column("segment", segments)

    def _match_batches(self, batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "key"):
            is_duplicate = np.asarray(batch["is_copy"])
            duplicates = batch.filter(is_duplicate)
            batch = batch.filter(~is_duplicate)
            yield self._spans(duplicates, 0, duplicates["windows"].to_numpy())
            key_starts, row_counts = find_runs(run_start_mask(batch["key"].to_numpy()))
            suffix_counts = np.add.reduceat(batch["windows"].to_numpy(), key_starts)
            # Most keys have few suffixes, and sorts that fit in the CPU cache are faster.
            for chunk in slice_by_size(
                suffix_counts, max(self.suffixes_per_sort // 32, 1)
            ):
                yield self._matches(
                    batch.slice(key_starts[chunk.start], row_counts[chunk].sum())
                )

    def _matches(self, segments: pa.RecordBatch) -> pa.RecordBatch:
        """Return the spans of suffixes whose longest previous factor reaches ``min_bytes``."""
        data, offsets = byte_view(segments["segment"])
        windows = segments["windows"].to_numpy()
        starts = ranges(offsets[:-1], windows)
        rows = np.repeat(np.arange(len(windows)), windows)
        is_repeated = (
            longest_previous_factors(data, starts, self.min_bytes) == self.min_bytes
        )
        run_starts, counts = find_runs(
            run_start_mask(is_repeated) | run_start_mask(rows)
        )
        run_starts, counts = (
            run_starts[is_repeated[run_starts]],
            counts[is_repeated[run_starts]],
        )
        matched = segments.select(["doc_id", "start"]).take(rows[run_starts])
        return self._spans(
            matched, starts[run_starts] - offsets[rows[run_starts]], counts
        )

    def _spans(
        self,
        runs: pa.RecordBatch,
        start_offsets: np.ndarray | int,
        window_counts: np.ndarray,
    ) -> pa.RecordBatch:
        starts = runs["start"].to_numpy().astype(np.int64) + start_offsets
        stops = starts + window_counts + self.min_bytes - 1
        return pa.record_batch(
            {"doc_id": runs["doc_id"], "start": starts, "stop": stops}
        )


def _collect_by_document(df: DataFrame) -> DataFrame:
    """Collect each document's rows into a sorted ``items`` array, bounded by its byte length."""
    item = F.struct(*[name for name in df.columns if name != "doc_id"])
    by_document = df.repartition("doc_id").groupBy("doc_id")
    return by_document.agg(F.sort_array(F.collect_list(item)).alias("items"))


def _partition_and_sort_by_key(segments: DataFrame) -> DataFrame:
    """Partition runs by key and sort each key's runs in corpus order.

    Every batch may emit the same single-window run for a hot anchor. Only the first occurrence
    keeps its bytes, so the sort stays small regardless of the number of batches.
    """
    previous = F.lag("segment").over(
        Window.partitionBy("key").orderBy("doc_id", "start")
    )
    is_duplicate = (F.col("windows") == 1) & F.col("segment").eqNullSafe(previous)
    flagged = segments.withColumn("is_copy", F.col("is_copy") | is_duplicate)
    payload = F.when(F.col("is_copy"), F.lit(b"")).otherwise(F.col("segment"))
    return flagged.withColumn("segment", payload).sortWithinPartitions(
        "key", "doc_id", "start"
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and stops must be in ascending order."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return F.coalesce(earlier["stop"] < later["start"], F.lit(True))

    return F.zip_with(
        F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span)),
        F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1))),
        lambda first, last: F.struct(
            first["start"].alias("start"), last["stop"].alias("stop")
        ),
    )


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    def remove_from_text(content: bytes, repeats: list[dict] | None) -> bytes:
        if not repeats:
            return content
        bounds = [
            0,
            *(span[key] for span in repeats for key in ("start", "stop")),
            len(content),
        ]
        parts = [content[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    def remove_from_batch(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_text, iter_values(texts), iter_values(repeats)), pa.binary()
        )

    return call_on_batches(remove_from_batch, "binary", text, spans)
