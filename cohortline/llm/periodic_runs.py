"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

1. Explode each document into overlapping tiles, for every power-of-two period range that fits; see
   ``period_tiles``. Tile size depends on the period range. Tiles that no run can cross are pruned.
2. Repartition the tiles and process each independently, so a long document is spread across many
   tasks. Each tile emits the run fragments it contains.
3. Group the fragments by document and period, and merge those that overlap or are adjacent.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.llm.arrays import (
    to_binary_array,
    slice_by_bytes,
    byte_view,
    lengths_to_offsets,
    iter_values,
    ranges,
    find_runs,
    slice_by_size,
    run_start_mask,
)
from cohortline.llm.corpus import run_and_materialize, select_document_texts
from cohortline.llm.period_tiles import PeriodRange
from cohortline.llm.tasks import Batches, call_on_batches, map_batches
from cohortline.operators.frames import get_shuffle_partitions
from cohortline.sources.scratch import broadcast_if_small

_CHUNK_BYTES = 2**20
_WORDS_PER_CHUNK = 2**20
_WORD_DTYPE = np.dtype("<i4")

_TILE_SCHEMA = (
    "doc_id long, shortest long, first long, boundaries array<long>, words binary"
)
_FRAGMENT_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "period", "start", "stop"], pa.int64())
)


@dataclass(frozen=True)
class PeriodicRunDetector:
    """Detects all runs, i.e. maximal word spans that repeat with a fixed period.

    A run is reported with its smallest period if it has at least ``min_words`` words and
    ``min_repeats`` full periods. Words are split on ASCII whitespace and compared exactly. Runs may
    overlap, and period length is unbounded. Each tile covers the boundaries within ``tile_words``
    words, or a single boundary if they are further apart; this setting does not affect the result.

    Null texts and texts without words have no runs, and long texts are never truncated. Rows with a
    null ``doc_id`` are dropped, and duplicate IDs are deduplicated by keeping the maximum text.
    Columns other than ``doc_id`` and ``text`` are ignored. Empty input produces an empty result.
    """

    min_words: int = 6
    min_repeats: int = 4
    tile_words: int = 4_096

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run has two periods at least")

    def find(self, docs: DataFrame) -> DataFrame:
        """Return one row per run: ``doc_id``, plus ``start``, ``length`` and ``period`` in words."""
        return run_and_materialize(
            docs.sparkSession, lambda: self._stitch(self._solve(self.tiles(docs)))
        )

    def collapse(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id``, its ``runs`` sorted by start and period, and the collapsed ``text``.

        Words after the first period of any run are removed. The rest are joined with single spaces.
        """
        sorted_runs = F.sort_array(
            F.collect_list(F.struct("start", "period", "length"))
        )
        runs_by_doc = self.find(docs).groupBy("doc_id").agg(sorted_runs.alias("runs"))
        joined = select_document_texts(docs).join(
            broadcast_if_small(runs_by_doc), "doc_id", "left"
        )
        joined = joined.withColumn("runs", F.coalesce("runs", F.array()))
        return joined.select(
            "doc_id", "runs", _collapse_runs("text", "runs").alias("text")
        )

    def tiles(self, docs: DataFrame) -> DataFrame:
        """Return each tile's ``shortest`` period, ``first`` word, ``boundaries`` and encoded ``words``."""
        return map_batches(
            select_document_texts(docs), self._tile_batches, _TILE_SCHEMA
        )

    def _solve(self, tiles: DataFrame) -> DataFrame:
        # Periodic tiles compress so well that size-based partitioning would create too few tasks.
        repartitioned = tiles.repartition(
            get_shuffle_partitions(tiles), "doc_id", "shortest", "first"
        )
        schema = "doc_id long, period long, start long, stop long"
        return map_batches(repartitioned, self._fragment_batches, schema)

    def _stitch(self, fragments: DataFrame) -> DataFrame:
        window = Window.partitionBy("doc_id", "period").orderBy("start", "stop")
        prev_max_stop = F.max("stop").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        run_start = F.when(
            prev_max_stop.isNull() | (prev_max_stop < F.col("start")), F.col("start")
        )
        tagged = fragments.withColumn("opening", run_start)
        tagged = tagged.withColumn("opening", F.max("opening").over(window))
        merged = tagged.groupBy("doc_id", "period", "opening").agg(
            F.max("stop").alias("stop")
        )
        length = F.col("stop") + F.col("period") - F.col("opening")
        is_run = length >= F.greatest(
            F.lit(self.min_words), self.min_repeats * F.col("period")
        )
        start = F.col("opening").alias("start")
        return merged.filter(is_run).select(
            "doc_id", start, length.alias("length"), "period"
        )

    def _octave(self, min_period: int) -> PeriodRange:
        max_period = 2 * min_period - 1
        return PeriodRange(
            min_period,
            max((self.min_repeats - 1) * min_period, self.min_words - max_period),
        )

    def _tile_batches(self, batches: Batches) -> Batches:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _CHUNK_BYTES):
                words, offsets = _dictionary_encode_words(batch["text"][chunk])
                doc_ids = batch["doc_id"][chunk].to_numpy()
                doc_starts = offsets[:-1]
                lengths = np.diff(offsets)
                for power in range(int(lengths.max() // self.min_repeats).bit_length()):
                    fits = lengths >= self.min_repeats << power
                    period_range = self._octave(1 << power)
                    yield from self._cut(
                        period_range,
                        words,
                        doc_ids[fits],
                        doc_starts[fits],
                        lengths[fits],
                    )

    def _cut(
        self,
        period_range: PeriodRange,
        words: np.ndarray,
        doc_ids: np.ndarray,
        doc_starts: np.ndarray,
        lengths: np.ndarray,
    ) -> Batches:
        """Yield one period range's tiles. ``doc_starts`` and ``lengths`` locate each text in ``words``."""
        doc_idx, boundaries = period_range.boundaries(words, doc_starts, lengths)
        first_idx, counts = find_runs(
            run_start_mask(doc_idx) | run_start_mask(boundaries // self.tile_words)
        )
        doc_idx = doc_idx[first_idx]
        starts = np.maximum(boundaries[first_idx] - period_range.spacing, 0)
        sizes = (
            np.minimum(
                boundaries[first_idx + counts - 1] + period_range.reach,
                lengths[doc_idx],
            )
            - starts
        )
        local_boundaries = pa.ListArray.from_arrays(
            lengths_to_offsets(counts), boundaries - np.repeat(starts, counts)
        )
        for chunk in slice_by_size(sizes, _WORDS_PER_CHUNK):
            content = words[
                ranges(doc_starts[doc_idx[chunk]] + starts[chunk], sizes[chunk])
            ]
            content = to_binary_array(
                content, lengths_to_offsets(sizes[chunk]) * _WORD_DTYPE.itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_idx[chunk]],
                    "shortest": np.full(len(content), period_range.shortest),
                    "first": starts[chunk],
                    "boundaries": local_boundaries[chunk],
                    "words": content.cast(pa.binary()),
                }
            )

    def _fragment_batches(self, batches: Batches) -> Batches:
        def find_fragments(
            doc_id: int,
            min_period: int,
            tile_start: int,
            boundaries: list[int],
            content: bytes,
        ) -> Iterator[tuple[int, ...]]:
            words = np.frombuffer(content, _WORD_DTYPE).tolist()
            for period, start, stop in self._octave(min_period).fragments(
                words, boundaries
            ):
                yield doc_id, period, tile_start + start, tile_start + stop

        for batch in batches:
            tiles = zip(*map(iter_values, batch.columns))
            fragments = [
                fragment for tile in tiles for fragment in find_fragments(*tile)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(fragments, _FRAGMENT_TYPE))


def _dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of dictionary-encoded words and each text's offset into it."""
    data, offsets = byte_view(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_boundary = run_start_mask(in_word)
    is_boundary[offsets[offsets < len(data)]] = True
    starts, lengths = find_runs(is_boundary)
    starts, lengths = starts[in_word[starts]], lengths[in_word[starts]]
    words = to_binary_array(
        data[in_word], lengths_to_offsets(lengths)
    ).dictionary_encode()
    return words.indices.to_numpy().astype(_WORD_DTYPE), np.searchsorted(
        starts, offsets
    )


def _collapse_runs(text: Column | str, runs: Column | str) -> Column:
    def collapse_text(content: bytes, doc_runs: list[dict]) -> bytes:
        words, kept_words, pos = content.split(), [], 0
        repeats = [
            (run["start"] + run["period"], run["start"] + run["length"])
            for run in doc_runs
        ]
        for start, stop in sorted(repeats):
            kept_words += words[pos:start]
            pos = max(pos, stop)
        return b" ".join(kept_words + words[pos:])

    def collapse_batch(texts: pa.Array, batch_runs: pa.Array) -> pa.Array:
        return pa.array(
            map(collapse_text, iter_values(texts), iter_values(batch_runs)), pa.binary()
        )

    return call_on_batches(collapse_batch, "binary", text, runs).cast("string")
