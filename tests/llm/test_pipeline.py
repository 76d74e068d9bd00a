"""Tests that the pipeline applies its stages in order and leaves clean documents unchanged."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    read_parquet_rows,
)
from tests.support.compare import assert_rows_equal

CONFLICTING_COLUMNS = ("score", "label", "spans", "row", "component_id", "length")
CONFLICTING_COLUMNS += ("named", "found", "median", "identity")


def run_pipeline_on_rows(spark, source_dir, work_dir, transform_rows):
    """Run the pipeline on rows derived from the source documents and return each stage's output."""
    docs = pq.read_table(f"{source_dir}/documents.parquet")
    docs = pa.Table.from_pylist(transform_rows(docs.to_pylist()), docs.schema)
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.repeat("extra", len(docs)))
    pq.write_table(docs, work_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{source_dir}/labels.parquet"), work_dir / "labels.parquet"
    )
    packed = corpus_pipeline.run(
        spark, str(work_dir), str(work_dir / "stages")
    ).collect()
    tables = [
        pq.read_table(work_dir / "stages" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.column_names == docs.column_names for table in tables)
    return [
        {row["doc_id"]: row for row in table.to_pylist()} for table in tables
    ], packed


def test_each_stage_handles_injected_documents(spark, medium_dir, tmp_path):
    quality = dict(read_parquet_rows(medium_dir, "labels", "doc_id", "quality"))
    source_texts = dict(read_parquet_rows(medium_dir, "documents", "doc_id", "text"))
    clean_ids = sorted(doc_id for doc_id, label in quality.items() if label)
    # Reverse the words of clean documents so the synthetic ones repeat no source passage.
    reversed_docs = [
        source_texts[doc_id].split()[::-1]
        for doc_id in clean_ids
        if len(source_texts[doc_id]) > 4_000
    ]
    first, second = (" ".join(dict.fromkeys(words)) for words in reversed_docs[:2])
    injected = {
        9001: first,
        9002: first,
        9003: f"{first} again",
        9004: f"{second}\n{first[:600]}",
    }
    extra_docs = [
        *injected.items(),
        *enumerate(EDGE_CASE_TEXTS, start=9100),
        (None, second),
        (9001, first),
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in extra_docs]

    stages, packed = run_pipeline_on_rows(
        spark, medium_dir, tmp_path, lambda docs: docs + rows
    )
    quality_filtered, language_filtered, deduplicated, cleaned = stages
    assert (
        set(clean_ids) | set(injected)
        <= language_filtered.keys()
        <= quality_filtered.keys()
    )
    assert not any(
        doc_id in quality_filtered for doc_id, label in quality.items() if not label
    )
    assert not {9100, 9101, 9102, 9104} & language_filtered.keys()
    assert deduplicated.keys() & injected.keys() == {9001, 9004}
    assert (cleaned[9001]["text"], cleaned[9004]["text"]) == (first, f"{second}\n")
    assert all(row["n_chars"] == len(row["text"]) for row in cleaned.values())
    assert {row.doc_id for row in packed} == cleaned.keys() == deduplicated.keys()

    corpus_pipeline.write_sequences(spark, str(tmp_path / "stages"))
    sequences = pq.read_table(tmp_path / "stages" / "sequences").to_pydict()
    token_bytes = dict(zip(sequences["sequence_id"], sequences["ids"]))
    assert sum(map(len, token_bytes.values())) == 4 * sum(row.length for row in packed)
    for row in packed:
        assert (
            zlib.crc32(token_bytes[row.sequence_id][4 * row.offset :][: 4 * row.length])
            == row.ids_crc32
        )


def test_very_long_text_passes_through_all_stages_unchanged(spark, small_dir, tmp_path):
    quality = dict(read_parquet_rows(small_dir, "labels", "doc_id", "quality"))
    source_rows = read_parquet_rows(small_dir, "documents", "doc_id", "text", "lang")
    words = " ".join(
        text
        for doc_id, text, lang in source_rows
        if quality.get(doc_id) and lang == "en"
    ).split()
    # Build a synthetic document by randomly sampling words from the clean English documents.
    long_row = {
        "doc_id": -1,
        "text": " ".join(random.Random(0).choices(words, k=200_000)),
    }
    stages, packed = run_pipeline_on_rows(
        spark, small_dir, tmp_path, lambda docs: [*docs, long_row]
    )
    assert all(stage[-1]["text"] == long_row["text"] for stage in stages)
    assert sum(row.length for row in packed if row.doc_id == -1) > 200_000


def test_empty_corpus(spark, small_dir, tmp_path):
    assert run_pipeline_on_rows(spark, small_dir, tmp_path, lambda docs: []) == (
        [{}] * 4,
        [],
    )


def test_drops_texts_in_unknown_languages(spark, small_dir):
    known_docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    unknown_docs = make_documents_df(
        spark, [(-1, "日本語の文章です"), (-2, "Это русский текст"), (-3, "12 34")]
    )
    docs = known_docs.unionByName(unknown_docs, allowMissingColumns=True)
    assert_rows_equal(
        corpus_pipeline.drop_unidentified_language(spark, docs, small_dir), known_docs
    )


def test_drops_unknown_languages_in_known_script_regardless_of_label(spark, small_dir):
    known_docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    # Synthetic languages in Latin script: one text is mislabelled and the other is unlabelled.
    unknown_docs = make_documents_df(
        spark,
        [
            (-1, make_random_text(1, 300, ("zhu", "qi", "ww", "by"))),
            (-2, make_random_text(2, 300)),
        ],
    )
    unknown_docs = unknown_docs.withColumn("lang", F.when(F.col("doc_id") == -1, "en"))
    docs = known_docs.unionByName(unknown_docs, allowMissingColumns=True)
    assert_rows_equal(
        corpus_pipeline.drop_unidentified_language(spark, docs, small_dir), known_docs
    )
