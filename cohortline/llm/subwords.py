"""Encode and decode a corpus with a SentencePiece model, using the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from functools import lru_cache, partial
from operator import eq
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortline.llm.arrays import (
    slice_by_bytes,
    byte_view,
    lengths_to_offsets,
    slice_by_size,
)
from cohortline.llm.corpus import to_utf8_bytes
from cohortline.llm.piece_models import BYTE, NORMAL, SPACE_MARKER, Piece, PieceModel
from cohortline.llm.tasks import call_on_batches
from cohortline.llm.wordwise import (
    TEXT_CHUNK_BYTES,
    WordCache,
    Words,
    encode_chunk,
    iter_text_chunks,
    get_word_cache,
    concat_token_lists,
)

_SPACE = ord(" ")
_TOKENS_PER_CALL = 2**16
_INVALID_UTF8 = b"\xff"


@dataclass(frozen=True)
class SubwordCodec:
    """Subword codec configured with a serialized model and a thread count per Python worker.

    All three operations return column expressions, so rows and other columns are unaffected. Null
    texts and null id lists are treated as empty, texts are never truncated, and empty input
    produces no rows.
    """

    model: bytes
    threads: int = 2

    @classmethod
    def from_file(cls, path: str, threads: int = 2) -> "SubwordCodec":
        """Load a model. It is serialized with the tasks, so executors do not need the file."""
        model = Path(path).read_bytes()
        PieceModel.parse(model)
        return cls(model, threads)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without BOS or EOS tokens."""
        return self._encoded(text, "ids array<int>", verify=False)["ids"]

    def encode_verified(self, text: Column | str) -> Column:
        """Encode text and return a struct of the token ``ids`` and two validation flags.

        ``has_parity`` is true if the ``sentencepiece`` library produces the same ids; for models
        that encode words independently, this is checked per word. ``round_trips`` is true if
        decoding the full list of ids reproduces the original text.
        """
        schema = "ids array<int>, has_parity boolean, round_trips boolean"
        return self._encoded(text, schema, verify=True)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, skipping control pieces, nulls and out-of-range ids."""
        filtered_ids = F.coalesce(
            F.filter(ids, lambda token_id: token_id >= 0), F.array()
        )
        return call_on_batches(
            self._decode_all, "string", filtered_ids.cast("array<int>")
        )

    def _encoded(self, text: Column | str, schema: str, verify: bool) -> Column:
        job_id = uuid4()

        def encode_batch(texts: pa.Array) -> pa.Array:
            cache = get_word_cache(job_id)
            chunks = (texts[rows] for rows in slice_by_bytes(texts, TEXT_CHUNK_BYTES))
            return pa.concat_arrays(
                [self._encode_part(chunk, verify, cache) for chunk in chunks]
            )

        return call_on_batches(encode_batch, schema, to_utf8_bytes(text))

    def _encode_part(
        self, texts: pa.Array, verify: bool, cache: WordCache
    ) -> pa.StructArray:
        _, by_word = _rebuild_tokenizer(self.model, self.threads)
        words = _split_space_prefixed_words(texts, by_word)
        encoded = cache.look_up(
            words.distinct, partial(self._encode_words, verify=verify)
        )
        ids, *checks = encoded.flatten()
        fields = {"ids": words.joined(ids)}
        if verify:
            fields["has_parity"] = words.all_hold(np.asarray(checks[0]))
            decoded = self._decode_all(fields["ids"])
            fields["round_trips"] = pc.equal(decoded.cast(texts.type), texts)
        return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))

    def _encode_words(self, words: pa.Array, verify: bool) -> pa.StructArray:
        tokenizer, _ = _rebuild_tokenizer(self.model, self.threads)
        checks: dict[str, list[bool]] = {"has_parity": []} if verify else {}

        def encode(prefixed_words: list[str]) -> list[list[int]]:
            unprefixed = [word[1:] for word in prefixed_words]
            ids = encode_chunk(tokenizer, unprefixed)
            if verify:
                expected = _load_processor(self.model).encode(
                    unprefixed, num_threads=self.threads
                )
                checks["has_parity"] += map(eq, ids, expected)
            return ids

        ids = concat_token_lists(map(encode, iter_text_chunks(words)))
        check_arrays = [pa.array(check, pa.bool_()) for check in checks.values()]
        return pa.StructArray.from_arrays([ids, *check_arrays], names=["ids", *checks])

    def _decode_all(self, ids: pa.Array) -> pa.Array:
        """Decode a batch by concatenating piece bytes, which is much faster than per-row decoding.

        Falls back to the tokenizer for any id list whose bytes are not valid UTF-8.
        """
        tokenizer, _ = _rebuild_tokenizer(self.model, self.threads)
        decode_table, prefix = _build_decode_table(self.model)
        texts = []
        for rows in slice_by_size(ids.value_lengths().to_numpy(), _TOKENS_PER_CALL):
            chunk = ids[rows]
            pieces = decode_table.take(
                chunk.flatten().to_numpy().clip(max=len(decode_table) - 1)
            )
            offsets = lengths_to_offsets(chunk.value_lengths().to_numpy())
            joined = pc.binary_join(pa.LargeListArray.from_arrays(offsets, pieces), b"")
            for i, raw_bytes in enumerate(joined.to_pylist()):
                try:
                    texts.append(
                        raw_bytes.decode()
                        .removeprefix(prefix)
                        .replace(SPACE_MARKER, " ")
                    )
                except UnicodeDecodeError:
                    texts.append(tokenizer.decode(chunk[i].as_py()))
        return pa.array(texts, pa.string())


@lru_cache(maxsize=1)
def _rebuild_tokenizer(model: bytes, threads: int) -> tuple[Tokenizer, bool]:
    # The tokenizers library sizes its thread pool from this variable on first use in a process.
    os.environ["RAYON_NUM_THREADS"] = str(threads)
    parsed = PieceModel.parse(model)
    return parsed.rebuild(), parsed.encodes_words_apart()


@lru_cache(maxsize=1)
def _load_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=1)
def _build_decode_table(model: bytes) -> tuple[pa.Array, str]:
    """Return the id-to-bytes lookup table and the dummy prefix prepended to each text.

    Control and unknown pieces map to invalid UTF-8, as does a final sentinel for out-of-range ids.
    """

    def to_bytes(piece: Piece) -> bytes:
        if piece.kind == BYTE:
            return bytes([int(piece.text.strip("<>"), 16)])
        return piece.text.encode() if piece.kind == NORMAL else _INVALID_UTF8

    parsed = PieceModel.parse(model)
    return (
        pa.array([*map(to_bytes, parsed.pieces), _INVALID_UTF8]),
        SPACE_MARKER * parsed.dummy_prefix,
    )


def _split_space_prefixed_words(texts: pa.Array, by_word: bool) -> Words:
    """Split texts into segments with a leading space that represents the model's dummy prefix.

    Splits only at single spaces, since consecutive spaces or markers can merge into one piece.
    """
    data, offsets = byte_view(texts)
    sizes = np.diff(offsets)
    data = np.insert(data, offsets[:-1][sizes > 0], _SPACE)
    spaces = np.flatnonzero(data[:-1] == _SPACE) if by_word else np.empty(0, int)
    marker = SPACE_MARKER.encode()
    in_run = np.isin(data[spaces - 1], [_SPACE, marker[-1]]) | (
        data[spaces + 1] == _SPACE
    )
    return Words(data, lengths_to_offsets(sizes + (sizes > 0)), spaces[~in_run])
