"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve their input columns. The last builds the packing manifest, which the script then uses
to write the token id sequences.

Every stage processes texts of any length without truncation, returns no rows for empty input, and
tolerates extra columns with any name.

    spark-submit --py-files cohortline.zip corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.corpus import read_table
from cohortline.llm.language_filter import filter_by_language
from cohortline.llm.near_duplicates import NearDuplicateDetector
from cohortline.llm.quality import QualityClassifier
from cohortline.llm.queries import (
    MIN_QUALITY,
    build_packing_manifest,
    build_training_sequences,
)
from cohortline.llm.repeats import RepeatedPassageDetector
from cohortline.session import build_session
from cohortline.sources.scratch import new_output_folder, scratch_scope

MIN_LANGUAGE_SCORE = 0.5

# Upper bound for the shortest texts. Longer texts get a stricter, per-language limit.
MAX_BITS_PER_BYTE = 12


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``; keep all if it is empty.

    Null text is scored as an empty string, and duplicate rows are scored independently.
    """
    classifier = QualityClassifier.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(classifier.score("text") >= MIN_QUALITY)


def drop_unidentified_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the ``lang`` column.

    Null texts and texts with no letters are dropped. If no row has a language label, all other rows
    are kept. Duplicate rows are kept or dropped together. Ties are broken by language name.
    """
    return filter_by_language(docs, MIN_LANGUAGE_SCORE, MAX_BITS_PER_BYTE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles.

    Null texts and texts with no words are kept. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    return NearDuplicateDetector(shingle_words=5, threshold=0.8).keep_first(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 100 bytes or more, and recompute ``n_chars``.

    A document whose content is entirely removed is kept with empty text; null text stays null.
    """
    deduped_df = RepeatedPassageDetector(min_bytes=100).remove(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the sequence and offset of each document chunk. Null text is treated as empty."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("language", drop_unidentified_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written to ``output_dir/<stage>`` and read back. ``output_dir`` defaults
    to a new directory under the session's shared directory.
    """
    output_dir = output_dir or new_output_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def write_sequences(spark: SparkSession, output_dir: str) -> None:
    """Write the token id sequences for a completed run to ``output_dir/sequences``."""
    docs, manifest_df = (
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in STAGES[-2:]
    )
    build_training_sequences(docs, manifest_df).write.parquet(f"{output_dir}/sequences")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    session = build_session()
    run(session, arguments.data_dir, arguments.output_dir)
    write_sequences(session, arguments.output_dir)
