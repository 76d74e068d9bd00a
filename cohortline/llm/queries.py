"""Predefined queries, each applying one operator to a full table in a data directory."""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.corpus import read_table
from cohortline.llm.language import LanguageIdentifier
from cohortline.llm.line_index import LineIndex
from cohortline.llm.near_duplicates import NearDuplicateDetector
from cohortline.llm.packing import assemble_sequences, tokenize_and_split, pack
from cohortline.llm.quality import QualityClassifier
from cohortline.llm.quantization import MAX_ERROR, ProductQuantizer
from cohortline.llm.repeats import RepeatedPassageDetector
from cohortline.llm.search import ExactSearch
from cohortline.llm.subwords import SubwordCodec
from cohortline.llm.toxicity import ToxicityClassifier
from cohortline.llm.warc import WarcArchive, resolve_revisits
from cohortline.operators.skew import lookup
from cohortline.sources.scratch import (
    broadcast_if_small,
    new_output_folder,
    create_temporary_folder,
)

MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 2048

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive, read it back and return each record's metadata."""
    archive = WarcArchive(new_output_folder(spark))
    archive.write(read_table(spark, data_dir, "pages"))
    records = archive.fetch(archive.index(spark))
    with_sizes = records.withColumn("payload_bytes", F.length("payload").cast("long"))
    resolved = resolve_revisits(
        with_sizes.drop("payload", "url"), "payload_bytes", "payload_digest"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    prediction = LanguageIdentifier.fit(docs.filter(~held_out)).identify("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 85% three-word shingle similarity and flag each group's first as kept."""
    detector = NearDuplicateDetector(shingle_words=3, threshold=0.85)
    groups = detector.groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def encode_subwords(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece IDs, with parity and round-trip checks."""
    codec = SubwordCodec.from_file(
        _resolve_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    docs = read_table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", codec.encode_verified("text").alias("encoded"))
    return encoded.select(
        "doc_id", F.size("encoded.ids").alias("n_tokens"), "encoded.*"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 50th vector's top 5 neighbours by inner product, after quantizing to 1/256 steps."""
    vectors = _read_quantized_embeddings(spark, data_dir)
    return ExactSearch(k=5).search(vectors.filter(F.col("vec_id") % 50 == 0), vectors)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 100 bytes or more, keeping the first, and return per-document stats."""
    return (
        RepeatedPassageDetector()
        .cut(read_table(spark, data_dir, "documents"))
        .select(
            "doc_id",
            "n_bytes",
            (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
            F.size("spans").cast("long").alias("n_spans"),
            F.sha2("kept", 256).alias("kept_sha256"),
        )
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the labels and score every document for toxicity.

    ``predicted`` uses the global threshold; ``flagged`` uses the per-language threshold.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, of=3)
    classifier = ToxicityClassifier.fit(docs, labels.filter(~held_out), threshold=0.7)
    return docs.select(
        "doc_id", "lang", classifier.score("text").alias("score")
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= classifier.threshold).cast("int").alias("predicted"),
        classifier.threshold_for("lang").alias("language_threshold"),
        (F.col("score") >= classifier.threshold_for("lang")).alias("flagged"),
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each document chunk."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed document chunks, with a checksum in place of their token IDs."""
    chunks = _tokenize_documents(docs, tokenizer_dir)
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_training_sequences(
    docs: DataFrame, manifest: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assemble the token IDs of each sequence in a manifest from ``build_packing_manifest``."""
    positions = manifest.select("doc_id", "piece", "sequence_id", "offset")
    return assemble_sequences(
        _tokenize_documents(docs, tokenizer_dir).join(positions, ["doc_id", "piece"])
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labels and score every document for quality."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    score = QualityClassifier.fit(docs, labels.filter(~held_out)).score("text")
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def drop_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in at least 10 documents and return per-document stats."""
    docs = read_table(spark, data_dir, "documents")
    index = LineIndex(min_documents=10).insert(docs, create_temporary_folder(spark))
    return index.cut(docs).select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each vector in 16 bytes and report squared error (1/256 steps) per vector and label.

    Rows with a null label are treated as one group.
    """
    quantizer = ProductQuantizer(parts=16, entries=64, rounds=2)
    result = quantizer.compress(
        _read_quantized_embeddings(spark, data_dir), carry=["label"]
    )
    # Wrap the label in a struct to make the join key null-safe.
    codes = result.codes.withColumn("label", F.struct("label"))
    total_error = F.least(
        F.sum(F.col("error").cast("decimal(38, 0)")), F.lit(MAX_ERROR)
    ).cast("long")
    label_errors = broadcast_if_small(
        codes.groupBy("label").agg(total_error.alias("label_error"))
    )
    codebooks_csv = ",".join(map(str, result.codebooks.ravel().tolist()))
    return lookup(codes, label_errors, "label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(codebooks_csv.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def _read_quantized_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read embeddings quantized to 1/256 steps, rounding down. Non-finite components become null."""

    def quantize(value: Column) -> Column:
        return F.when(F.abs(value) < float("inf"), F.floor(256 * value.cast("double")))

    vectors = read_table(spark, data_dir, "embeddings")
    return vectors.withColumn("embedding", F.transform("embedding", quantize))


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    return tokenize_and_split(docs, tokenizer_path, SEQUENCE_TOKENS, end_id=0)


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` among ``of`` equal folds. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
