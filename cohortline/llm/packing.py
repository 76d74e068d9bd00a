"""Pack documents into training sequences, splitting only those that exceed the sequence length.

The planner sees only the histogram of piece lengths; see ``configurations``. Its plan has a slot
for every piece, and pieces of each length are numbered in parallel to look up their slots.
"""

from collections import Counter
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.llm.arrays import (
    to_binary_array,
    slice_by_bytes,
    lengths_to_offsets,
    ranges,
)
from cohortline.llm.configurations import Configuration, plan_sequences
from cohortline.llm.corpus import select_document_texts
from cohortline.llm.tasks import Batches, call_on_batches, map_batches
from cohortline.llm.token_ids import load_encoder
from cohortline.llm.wordwise import TEXT_CHUNK_BYTES, get_word_cache
from cohortline.operators.frames import get_shuffle_partitions
from cohortline.sources.scratch import materialize

TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents longer than ``capacity``.

    Each row has ``doc_id``, a zero-based ``piece``, ``start`` and ``length`` in tokens, and ``ids``
    as little-endian 32-bit integers. Only a document's first piece may be shorter than ``capacity``.
    A null or empty text yields the single piece ``[end_id]``. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the maximum text. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    job_id = uuid4()

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], TEXT_CHUNK_BYTES):
                token_ids = load_encoder(tokenizer_json).encode(
                    batch["text"][chunk], get_word_cache(job_id)
                )
                yield _build_piece_batch(
                    batch["doc_id"][chunk], token_ids, capacity, end_id
                )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_document_texts(docs), tokenize_batches, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, using as few sequences as possible.

    Pieces need ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns are
    preserved, but existing ``sequence_id`` and ``offset`` columns are overwritten. Sequences are
    numbered from 0 and have no gaps. Pieces of equal length fill their slots in an order determined
    by a hash of their ids and the number of shuffle partitions. Empty input produces no rows.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    counts = np.zeros(capacity + 1, np.int64)
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(
            f"{counts[0]} pieces do not have a length from 1 to {capacity}"
        )
    layout = _SlotLayout(plan_sequences(counts), counts)
    schema = "sequence_id long, offset long"
    slot = call_on_batches(layout.find, schema, F.col("row.length"), F.col("number"))
    return (
        _number_pieces_by_length(pieces)
        .select("row", slot.alias("slot"))
        .select("row.*", "slot.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


class _SlotLayout:
    """A plan's slots sorted by length, stored as one run per length and configuration."""

    def __init__(self, plan: Counter[Configuration], counts: np.ndarray):
        slot_runs, first_sequence = [], 0
        for configuration, num_sequences in sorted(plan.items(), reverse=True):
            offset = 0
            for length, copies in configuration:
                slot_runs.append(
                    (length, first_sequence, offset, copies, num_sequences)
                )
                offset += length * copies
            first_sequence += num_sequences
        table = np.array(sorted(slot_runs), np.int64).reshape(-1, 5).T
        _, self._first_sequences, self._offsets, self._copies, num_sequences = table
        self._slots_before_run = lengths_to_offsets(self._copies * num_sequences)
        self._slots_before_length = lengths_to_offsets(counts)

    def find(self, lengths: pa.Array, ranks: pa.Array) -> pa.StructArray:
        """Look up each slot's sequence and offset from its length and its rank within that length."""
        lengths = lengths.to_numpy()
        slots = self._slots_before_length[lengths] + ranks.to_numpy()
        run = np.searchsorted(self._slots_before_run, slots, "right") - 1
        sequence, copy = np.divmod(
            slots - self._slots_before_run[run], self._copies[run]
        )
        fields = [
            self._first_sequences[run] + sequence,
            self._offsets[run] + copy * lengths,
        ]
        return pa.StructArray.from_arrays(fields, names=["sequence_id", "offset"])


def _number_pieces_by_length(pieces: DataFrame) -> DataFrame:
    """Return each piece as a ``row`` struct with a zero-based ``number`` within its length.

    Lengths are heavily skewed, so pieces are numbered within salted partitions of known size.
    """
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(get_shuffle_partitions(pieces)))
    salted = pieces.select("length", salt.alias("salt"), F.struct("*").alias("row"))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    offsets = (
        salted.groupBy("length", "salt")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    salted_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("before") + F.row_number().over(salted_window) - 1
    return salted.join(offsets, ["length", "salt"]).select("row", rank.alias("number"))


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy()
    tokens = np.insert(
        token_ids.values.to_numpy().view(TOKEN_ID_DTYPE), offsets[1:], end_id
    )
    full_pieces, remainders = np.divmod(np.diff(offsets).astype(np.int64), capacity)
    doc_indices = np.repeat(np.arange(len(token_ids)), full_pieces + 1)
    piece_indices = ranges(np.zeros_like(full_pieces), full_pieces + 1)
    stops = remainders[doc_indices] + 1 + piece_indices * capacity
    lengths = np.minimum(stops, capacity)
    token_bytes = to_binary_array(
        tokens, lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": stops - lengths,
            "length": lengths,
            "ids": token_bytes.cast(pa.binary()),
        }
    )
