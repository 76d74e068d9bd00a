"""Helpers for reading corpus tables and materializing the results of multi-step jobs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.sources.scratch import scratch_scope, create_temporary_folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null id.

    Among duplicates, keep the row with the maximum ``content_col`` value. If the ids are already
    unique, the check reads only the id column and the content is not shuffled.
    """
    valid_df = df.filter(F.col(id_col).isNotNull())
    if valid_df.groupBy(id_col).count().filter(F.col("count") > 1).isEmpty():
        return valid_df
    max_row = F.max_by(F.struct("*"), F.struct(content_col, F.to_json(F.struct("*"))))
    return valid_df.groupBy(id_col).agg(max_row.alias("row")).select("row.*")


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` as long and ``text`` as binary, deduplicated by id."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text"))
    )


def run_and_materialize(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run a multi-step job and persist only its result to the shared folder.

    Shuffle files are deleted after each step, and intermediate tables when the job ends. Peak disk
    usage therefore depends on the largest step rather than the sum of all steps.
    """
    output_path = f"{create_temporary_folder(spark)}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope():
            result = job()
            result.write.parquet(output_path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(result.schema).parquet(output_path)
