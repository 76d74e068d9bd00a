"""Incremental line-level deduplication for a corpus with document inserts and deletes.

Each update writes a new folder and never modifies earlier ones::

    documents/    distinct line keys per upserted document, or null (a tombstone) per deleted one
    references/   the change in each key's document count
    filters/      one cuckoo filter per shard, containing the currently common keys
    merged/       periodic compaction of those three tables, which supersedes all older folders
    index.json    the settings and the folders that make up this snapshot; written last

Reference counts are exact and determine when a key is added to or removed from its filter. A filter
therefore stores each key once, never gets a delete for a missing key, and can be rebuilt when full.
The filters rule out nearly all lines of a text; the rest are verified against the exact counts.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.arrays import (
    slice_by_bytes,
    byte_view,
    iter_values,
    find_runs,
    run_start_mask,
)
from cohortline.llm.corpus import (
    deduplicate_by_id,
    run_and_materialize,
    select_document_texts,
)
from cohortline.llm.cuckoo import CuckooFilter, ShardedFilter
from cohortline.llm.lines import iter_line_keys, remove_lines
from cohortline.llm.tasks import Batches, map_batches
from cohortline.operators.frames import get_shuffle_partitions, union_by_name
from cohortline.operators.keys import KeySet
from cohortline.operators.skew import lookup
from cohortline.sources.files import SharedPath
from cohortline.sources.scratch import (
    broadcast_if_small,
    materialize,
    new_output_folder,
    scratch_scope,
)

_TABLE_SCHEMAS = {
    "documents": "doc_id long, keys array<binary>, update int",
    "references": "key binary, change long",
    "filters": "shard long, filter binary",
}
_LINE_SCHEMA = "doc_id long, number int, key binary"
_LINE_TYPE = pa.struct({"doc_id": pa.int64(), "number": pa.int32(), "key": pa.binary()})
_KEYS_TYPE = pa.list_(pa.binary())
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class LineIndex:
    """Index of common lines: those that occur in at least ``min_documents`` indexed documents.

    ``LineIndex()`` is empty; ``insert`` and ``delete`` return a new snapshot. Lines shorter than
    ``min_length`` are never common, and a line counts once per document. ``shards`` defaults to the
    number of shuffle partitions. Filters totalling up to ``max_broadcast_bytes`` are broadcast;
    above that, keys are shuffled to their filter's shard, with the same result. A snapshot is
    compacted before it spans more than ``max_folders``, which bounds read amplification.

    A null or empty text counts as one empty line, and texts are never truncated. Rows with a null
    ``doc_id`` are dropped, and duplicate ids are resolved by keeping the maximum text. Columns
    other than ``doc_id`` and ``text`` are ignored. Empty input changes nothing and produces an
    empty result.
    """

    min_documents: int = 10
    min_length: int = 1
    shards: int | None = None
    max_broadcast_bytes: int = 2**25
    max_folders: int = 8
    folders: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.min_documents < 1:
            raise ValueError("a common line must be found in one document at least")

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> LineIndex:
        """Load the snapshot that an update wrote to ``folder``."""
        settings = json.loads(SharedPath(spark, f"{folder}/index.json").read_text())
        return cls(**{**settings, "folders": tuple(settings["folders"])})

    def insert(self, docs: DataFrame, folder: str | None = None) -> LineIndex:
        """Upsert documents by ``doc_id``. This is idempotent."""
        return self._updated(self._entries(docs), folder)

    def delete(self, docs: DataFrame, folder: str | None = None) -> LineIndex:
        """Delete documents by ``doc_id`` alone. Unknown ids are ignored."""
        return self._updated(_build_tombstones(docs), folder)

    def update(
        self, deleted: DataFrame, added: DataFrame, folder: str | None = None
    ) -> LineIndex:
        """Apply deletes followed by upserts as a single update."""
        tombstones = _build_tombstones(deleted).join(
            _build_tombstones(added), "doc_id", "anti"
        )
        return self._updated(union_by_name([self._entries(added), tombstones]), folder)

    def outdated_by(self, spark: SparkSession, other: LineIndex) -> DataFrame:
        """Return each ``doc_id`` in this snapshot with a line that is common in only one of the two.

        Only these documents get different ``cut`` results. Finding them does not read any text.
        """
        if (self.min_documents, self.min_length) != (
            other.min_documents,
            other.min_length,
        ):
            raise ValueError("the two states differ in what makes a line common")
        changed_keys = _read(
            spark, sorted({*self.folders} ^ {*other.folders}), "references"
        )
        changed_keys = broadcast_if_small(changed_keys.select("key").distinct())
        counts = union_by_name(
            index.reference_counts(spark, changed_keys) for index in (self, other)
        )
        snapshot_counts = (
            counts.filter(F.col("documents") >= self.min_documents)
            .groupBy("key")
            .count()
        )
        crossed_keys = broadcast_if_small(
            snapshot_counts.filter(F.col("count") == 1).select("key")
        )
        entries = _read(
            spark, () if crossed_keys.isEmpty() else self.folders, "documents"
        )
        references = entries.select("doc_id", "update", F.explode("keys").alias("key"))
        affected = (
            lookup(references, crossed_keys, "key")
            .select("doc_id", "update")
            .distinct()
        )
        affected = broadcast_if_small(affected)
        latest = (
            entries.join(affected, "doc_id", "semi").groupBy("doc_id").max("update")
        )
        latest = latest.toDF(*affected.columns)
        return latest.join(affected, affected.columns, "semi").select("doc_id")

    def reference_counts(
        self, spark: SparkSession, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``documents`` count per indexed line ``key``, optionally only for ``keys``."""
        deltas = _read(spark, self.folders, "references")
        if keys is not None:
            deltas = deltas.join(keys, "key", "semi")
        counts = deltas.groupBy("key").agg(F.sum("change").alias("documents"))
        return counts.filter(F.col("documents") > 0)

    def find(self, docs: DataFrame) -> DataFrame:
        """Return the common line ``numbers`` of each ``doc_id`` that has any, indexed or not."""
        return run_and_materialize(
            docs.sparkSession, lambda: self._find(select_document_texts(docs))
        )

    def cut(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``n_lines``, remaining ``text`` and ``dropped`` lines.

        ``restore_lines`` reverses this, so texts can be reprocessed after deletes make lines rare.
        """
        annotated = select_document_texts(docs).join(
            broadcast_if_small(self.find(docs)), "doc_id", "left"
        )
        cleaned = annotated.select(
            "doc_id", remove_lines("text", "numbers").alias("cut")
        )
        return cleaned.select("doc_id", "cut.*")

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove common lines from the documents, keeping all columns. Null texts stay null."""
        rows = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
        annotated = rows.join(broadcast_if_small(self.find(docs)), "doc_id", "left")
        text = F.when(
            F.isnotnull("row.text"), remove_lines("row.text", "numbers")["text"]
        )
        return annotated.select(
            F.col("row").withField("text", text).alias("row")
        ).select("row.*")

    def _entries(self, docs: DataFrame) -> DataFrame:
        def get_distinct_keys(text: bytes) -> list[bytes]:
            return sorted({key for _, key in iter_line_keys(text, self.min_length)})

        def extract_keys(batches: Batches) -> Batches:
            for batch in _split_batches(batches):
                keys = pa.array(
                    map(get_distinct_keys, iter_values(batch["text"])), _KEYS_TYPE
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "keys": keys})

        return map_batches(
            select_document_texts(docs), extract_keys, "doc_id long, keys array<binary>"
        )

    def _updated(self, entries: DataFrame, folder: str | None) -> LineIndex:
        spark = entries.sparkSession
        folder = folder or new_output_folder(spark)
        num_shards = self.shards or get_shuffle_partitions(entries)
        new_index = replace(self, shards=num_shards, folders=(*self.folders, folder))

        def write_and_reload(table_name: str, df: DataFrame) -> DataFrame:
            df.write.parquet(f"{folder}/{table_name}")
            return _read(spark, [folder], table_name)

        with scratch_scope():
            entries = write_and_reload(
                "documents", entries.withColumn("update", F.lit(len(self.folders)))
            )
            crossings = self._crossings(
                write_and_reload("references", self._count_changes(entries))
            )
            write_and_reload(
                "filters", new_index._changed_filters(self._filters(spark), crossings)
            )
        if len(new_index.folders) > self.max_folders:
            new_index = new_index._merged(spark, f"{folder}/merged")
        SharedPath(spark, f"{folder}/index.json").create_text(
            json.dumps(asdict(new_index))
        )
        return new_index

    def _merged(self, spark: SparkSession, folder: str) -> LineIndex:
        """Compact this snapshot into one folder, purging superseded and deleted documents."""
        active = _get_latest_entries(_read(spark, self.folders, "documents")).dropna()
        active.orderBy("doc_id").withColumn("update", F.lit(0)).write.parquet(
            f"{folder}/documents"
        )
        self.reference_counts(spark).toDF("key", "change").write.parquet(
            f"{folder}/references"
        )
        self._filters(spark).write.parquet(f"{folder}/filters")
        return replace(self, folders=(folder,))

    def _count_changes(self, entries: DataFrame) -> DataFrame:
        """Compute reference count deltas: the new entries minus the entries they replace."""
        signed_entries = [entries.withColumn("change", F.lit(1))]
        if self.folders:
            existing = _read(entries.sparkSession, self.folders, "documents")
            replaced = _get_latest_entries(
                KeySet(entries.select("doc_id")).narrow(existing, "doc_id")
            )
            signed_entries.append(replaced.withColumn("change", F.lit(-1)))
        references = union_by_name(signed_entries).select(
            F.explode("keys").alias("key"), "change"
        )
        deltas = references.groupBy("key").agg(F.sum("change").alias("change"))
        return deltas.filter(F.col("change") != 0)

    def _crossings(self, deltas: DataFrame) -> DataFrame:
        """Return the keys whose counts cross the threshold, with their new ``is_common`` flag."""
        old_count = F.lit(0)
        if self.folders:
            changed_keys = broadcast_if_small(deltas.select("key"))
            counts = self.reference_counts(deltas.sparkSession, changed_keys)
            deltas = deltas.join(counts, "key", "left")
            old_count = F.coalesce("documents", old_count)
        is_common = old_count + F.col("change") >= self.min_documents
        crossings = deltas.filter(is_common != (old_count >= self.min_documents))
        return crossings.select("key", is_common.alias("is_common"))

    def _changed_filters(self, filters: DataFrame, crossings: DataFrame) -> DataFrame:
        """Apply threshold crossings. Filters that overflow are rebuilt larger from the counts."""
        schema = _TABLE_SCHEMAS["filters"]
        updated = materialize(
            self._at_filters(filters, crossings, _update_shard_filter, schema)
        )
        full_shards = updated.filter(F.isnull("filter")).select("shard")
        if full_shards.isEmpty():
            return updated
        counts = self.reference_counts(filters.sparkSession)
        counts = counts.join(
            full_shards, self._shard_of_key() == F.col("shard"), "semi"
        )
        common_keys = counts.filter(F.col("documents") >= self.min_documents)
        common_keys = common_keys.select("key", F.lit(True).alias("is_common"))
        rebuilt = self._at_filters(
            filters.limit(0), common_keys, _update_shard_filter, schema
        )
        return union_by_name([updated.dropna(), rebuilt])

    def _find(self, texts: DataFrame) -> DataFrame:
        filters = self._filters(texts.sparkSession)
        (total_bytes,) = filters.agg(F.sum(F.length("filter"))).first()
        if (total_bytes or 0) <= self.max_broadcast_bytes:
            lines = materialize(self._suspect_lines(texts, filters))
            candidate_keys = lines.select("key").distinct()
        else:
            lines = materialize(map_batches(texts, self._line_batches, _LINE_SCHEMA))
            keys = lines.select("key").distinct()
            candidate_keys = self._at_filters(
                filters, keys, _probe_shard_filter, "key binary"
            )
        counts = self.reference_counts(
            texts.sparkSession, broadcast_if_small(candidate_keys)
        )
        common_keys = broadcast_if_small(
            counts.filter(F.col("documents") >= self.min_documents)
        )
        by_document = lookup(lines, common_keys, "key").groupBy("doc_id")
        return by_document.agg(F.sort_array(F.collect_list("number")).alias("numbers"))

    def _suspect_lines(self, texts: DataFrame, filters: DataFrame) -> DataFrame:
        """Find candidate common lines by probing the broadcast filters map-side."""
        num_shards = self.shards or 1
        shard_filters = [CuckooFilter()] * num_shards
        for shard, serialized in filters.collect():
            shard_filters[shard] = CuckooFilter(serialized)
        broadcast_filter = texts.sparkSession.sparkContext.broadcast(
            ShardedFilter(shard_filters)
        )

        def filter_candidates(batches: Batches) -> Batches:
            for lines in self._line_batches(batches):
                shard_hashes, hashes = _split_keys(lines["key"])
                yield lines.filter(
                    broadcast_filter.value.contains(shard_hashes % num_shards, hashes)
                )

        return map_batches(texts, filter_candidates, _LINE_SCHEMA)

    def _line_batches(self, batches: Batches) -> Batches:
        for batch in _split_batches(batches):
            texts = zip(batch["doc_id"].to_pylist(), iter_values(batch["text"]))
            lines = [
                (doc_id, *line)
                for doc_id, text in texts
                for line in iter_line_keys(text, self.min_length)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(lines, _LINE_TYPE))

    def _at_filters(
        self,
        filters: DataFrame,
        keys: DataFrame,
        func: Callable[..., Batches],
        schema: str,
    ) -> DataFrame:
        """Co-partition distinct keys and filters by shard, then run ``func(shard, filter, batches)``."""

        def process_shards(batches: Batches) -> Batches:
            for shard, slices in groupby(_split_by_shard(batches), itemgetter(0)):
                yield from func(shard, *_unpack_shard(map(itemgetter(1), slices)))

        rows = union_by_name([filters, keys.withColumn("shard", self._shard_of_key())])
        rows = rows.repartition("shard").sortWithinPartitions("shard", "key")
        return map_batches(rows, process_shards, schema)

    def _shard_of_key(self) -> Column:
        return (
            F.conv(F.hex(F.substring("key", 1, 4)), 16, 10).cast("long") % self.shards
        )

    def _filters(self, spark: SparkSession) -> DataFrame:
        return _read(spark, self.folders[-1:], "filters")


def _read(spark: SparkSession, folders: Sequence[str], table_name: str) -> DataFrame:
    return spark.read.schema(_TABLE_SCHEMAS[table_name]).parquet(
        *[f"{folder}/{table_name}" for folder in folders]
    )


def _build_tombstones(docs: DataFrame) -> DataFrame:
    ids = docs.select(F.col("doc_id").cast("long")).dropna().distinct()
    return ids.withColumn("keys", F.lit(None).cast("array<binary>"))


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("doc_id").agg(F.max_by("keys", "update").alias("keys"))


def _split_batches(batches: Batches) -> Batches:
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"], _CHUNK_BYTES)
    )


def _split_keys(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each key into a shard hash (first four bytes) and a filter hash (last eight)."""
    halves = byte_view(keys)[0].view(">u8").astype(np.uint64).reshape(-1, 2)
    return (halves[:, 0] >> np.uint64(32)).astype(np.int64), halves[:, 1]


def _split_by_shard(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for start, length in zip(*find_runs(run_start_mask(shards))):
            yield int(shards[start]), batch.slice(start, length)


def _unpack_shard(batches: Batches) -> tuple[CuckooFilter, Batches]:
    """Separate a shard's filter from its keys. The filter row, if any, sorts first (null key)."""
    first_batch = next(batches)
    if not first_batch["filter"][0].is_valid:
        return CuckooFilter(), chain([first_batch], batches)
    return CuckooFilter(first_batch["filter"][0].as_py()), chain(
        [first_batch[1:]], batches
    )


def _probe_shard_filter(_: int, held: CuckooFilter, batches: Batches) -> Batches:
    for batch in batches:
        yield batch.select(["key"]).filter(held.contains(_split_keys(batch["key"])[1]))


def _update_shard_filter(shard: int, held: CuckooFilter, batches: Batches) -> Batches:
    """Yield the shard's filter after applying key deletes and inserts, or null on overflow."""
    crossings = pa.concat_batches(list(batches))
    _, hashes = _split_keys(crossings["key"])
    is_insert = np.array(crossings["is_common"], bool)
    held.delete(hashes[~is_insert])
    if not len(held):
        serialized = bytes(CuckooFilter.holding(hashes[is_insert]))
    else:
        serialized = bytes(held) if held.insert(hashes[is_insert]) else None
    yield pa.record_batch(
        {"shard": [shard], "filter": pa.array([serialized], pa.binary())}
    )
