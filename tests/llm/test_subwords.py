"""Parity tests of the reimplemented tokenizer against ``sentencepiece`` on full texts."""

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from cohortline.llm import piece_models as kinds
from cohortline.llm.piece_models import PieceModel
from cohortline.llm.queries import encode_subwords
from cohortline.llm.subwords import SubwordCodec
from cohortline.llm.wordwise import WordCache, Words
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_parquet_rows,
)

FRAGMENTS = [
    " ",
    " ",
    "   ",
    "\n",
    "a",
    "b",
    "ab",
    "the",
    "é",
    "𝔘",
    "▁",
    "<s>",
    "<0x41>",
    "<unk>",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *[f"x{' ' * size}y{' ' * size}" for size in range(1, 50)],
    *[
        "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 12))
        for seed in range(1_500)
    ],
]


@pytest.fixture(scope="module")
def byte_pair_model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def build_tiny_unigram_model(squeeze_spaces=False, extra_kind=kinds.NORMAL):
    """Build a tiny unigram model protobuf with byte fallback and synthetic scores."""

    def encode_field(field_number, payload):
        return bytes([field_number * 8 + 2, len(payload)]) + payload

    def encode_piece(text, score, kind):
        return encode_field(
            1,
            encode_field(1, text.encode()) + struct.pack("<BfBB", 21, score, 24, kind),
        )

    pieces = [
        encode_piece("<unk>", 0, kinds.UNKNOWN),
        encode_piece("<s>", 0, kinds.CONTROL),
    ]
    pieces += [encode_piece(f"<0x{byte:02X}>", 0, kinds.BYTE) for byte in range(256)]
    scores = {
        "▁": -2.1,
        "a": -3.3,
        "b": -3.7,
        "ab": -4.05,
        "▁a": -4.52,
        "bab": -9.9,
        "▁the": -5.0,
    }
    pieces += [
        encode_piece(text, score, kinds.NORMAL) for text, score in scores.items()
    ]
    trainer = bytes([24, kinds.UNIGRAM, 0x98, 0x02, 1])
    normalizer = bytes([32, squeeze_spaces])
    return b"".join(
        [
            *pieces,
            encode_piece("é", -6, extra_kind),
            encode_field(2, trainer),
            encode_field(3, normalizer),
        ]
    )


def assert_parity(spark, model, texts):
    codec = SubwordCodec(model)
    processor = SentencePieceProcessor(model_proto=model)
    docs_df = make_documents_df(
        spark, [(None, text) for text in texts], "ids", "encoded"
    )
    encoded_df = docs_df.select("text", codec.encode_verified("text").alias("encoded"))
    rows = encoded_df.select(
        "text", "encoded.*", codec.decode("encoded.ids").alias("back")
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == processor.encode(row.text or ""), row.text
        assert row.back == processor.decode(row.ids), row.text
        assert row.has_parity and row.round_trips == (
            row.back == (row.text or "")
        ), row.text


def test_byte_pair_model(spark, byte_pair_model):
    assert_parity(spark, byte_pair_model, [*TEXTS, make_random_text("long", 50_000)])


def test_unigram_model(spark):
    assert_parity(spark, build_tiny_unigram_model(), TEXTS)


def test_unigram_model_with_whitespace_collapsing(spark):
    plain_texts = [text for text in TEXTS if "▁" not in (text or "")]
    assert_parity(spark, build_tiny_unigram_model(squeeze_spaces=True), plain_texts)


def test_unigram_model_with_character_map(spark):
    # Concatenating serialized protobuf messages merges them.
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True
    )
    model = normalizer.serialized_model_proto() + build_tiny_unigram_model(
        squeeze_spaces=True
    )
    assert_parity(
        spark,
        model,
        [*EDGE_CASE_TEXTS, "ａｂ\u3000the", "e\u0301 ﬁ ①", "a\u00a0\u00a0b\n"],
    )


def test_rejects_unsupported_model():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel.parse(build_tiny_unigram_model(extra_kind=kinds.USER_DEFINED))


def test_decode_skips_control_and_invalid_ids(spark, byte_pair_model):
    codec = SubwordCodec(byte_pair_model)
    padded_ids = F.concat(
        F.lit([1, -1, None]), codec.encode("text"), F.lit([2, 99_999])
    )
    null_ids = F.lit(None).cast("array<int>")
    decoded_df = make_documents_df(spark, [(1, "a 🙂")]).select(
        codec.decode(padded_ids), codec.decode(null_ids)
    )
    assert decoded_df.collect() == [("a 🙂", "")]
    assert make_documents_df(spark, []).select(codec.encode("text")).collect() == []


def test_round_trip_check_detects_misordered_ids(byte_pair_model, monkeypatch):
    original_join = Words.joined

    def join_reversed(words, token_lists):
        return pa.array(
            [ids[::-1] for ids in original_join(words, token_lists).to_pylist()],
            token_lists.type,
        )

    monkeypatch.setattr(Words, "joined", join_reversed)
    texts = pa.array([b"a b", b"a a", b""])
    encoded = SubwordCodec(byte_pair_model)._encode_part(texts, True, WordCache())
    assert encoded.field("round_trips").to_pylist() == [False, True, True]


def test_query_has_parity_and_round_trips(spark, small_dir, byte_pair_model):
    processor = SentencePieceProcessor(model_proto=byte_pair_model)
    texts = read_parquet_rows(small_dir, "documents", "doc_id", "text")
    expected = [(doc_id, processor.encode(text)) for doc_id, text in sorted(texts)]
    rows = sorted(encode_subwords(spark, small_dir).collect())
    assert rows == [(doc_id, len(ids), ids, True, True) for doc_id, ids in expected]


def test_word_cache_preserves_parity_across_batches(spark, byte_pair_model, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    assert_parity(spark, byte_pair_model, TEXTS[:300] * 2)
