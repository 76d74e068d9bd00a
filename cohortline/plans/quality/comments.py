"""Quarantine of records voided by site comments, and detection of unlisted error comments."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import first_matching_label
from cohortline.functions.records import is_placeholder
from cohortline.operators.frames import union_by_name
from cohortline.parallel import run_concurrently
from cohortline.plans.samples.vials import get_valid_aliquots
from cohortline.sources.schemas import INPUT_TABLES, TableSchema
from cohortline.sources.store import Store
from cohortline.sources.study import Study
from cohortline.vocabulary import (
    ALIQUOT_ERROR_COMMENTS,
    DOSE_ERROR_COMMENTS,
    SPECIMEN_ERROR_COMMENTS,
)

VALID = "valid"
MAX_EDITS = 10
FREQUENT_PERCENT = 1


def quarantine_reasons() -> dict[str, Column]:
    """Return each table's quarantine reason: the matched error comment, "placeholder" or null."""

    def match_error(
        comment: Column, errors: Sequence[str], ignore_case: bool
    ) -> Column:
        if ignore_case:
            return first_matching_label(
                {error: F.lower(comment) == error.lower() for error in errors}
            )
        return first_matching_label({error: comment == error for error in errors})

    return {
        "submitted_doses": F.coalesce(
            match_error(F.col("dose_comment"), DOSE_ERROR_COMMENTS, ignore_case=True),
            F.when(is_placeholder(), "placeholder"),
        ),
        "biospecimens": match_error(
            F.col("specimen_comment"), SPECIMEN_ERROR_COMMENTS, ignore_case=False
        ),
        "aliquots": match_error(
            F.col("aliquot_comment"), ALIQUOT_ERROR_COMMENTS, ignore_case=True
        ),
    }


def split_void_records(study: Study, store: Store) -> DataFrame:
    """Write each table as ``valid_<name>`` and ``quarantined_<name>``, and count the outcomes."""
    reasons = quarantine_reasons()
    jobs = [
        partial(_split_table, study, store, name, reasons[name]) for name in reasons
    ]
    outcomes = union_by_name(run_concurrently(store.spark, jobs))
    return outcomes.groupBy("table_name", "outcome").agg(
        F.count("*").alias("row_count")
    )


def _split_table(study: Study, store: Store, name: str, reason: Column) -> DataFrame:
    """Write a table's valid and quarantined rows separately and return each row's outcome."""
    df = study.table(name).withColumn("outcome", reason)
    columns = INPUT_TABLES[name].columns
    valid = store.publish(
        TableSchema(f"valid_{name}", columns), df.filter(reason.isNull())
    )
    quarantined = store.publish(
        TableSchema(f"quarantined_{name}", {**columns, "outcome": "string"}),
        df.filter(reason.isNotNull()),
    )
    outcomes = union_by_name([valid.withColumn("outcome", F.lit(VALID)), quarantined])
    return outcomes.select(F.lit(name).alias("table_name"), "outcome")


def nearest_error_comment(
    comment_col: str, errors: Sequence[str], max_edits: int
) -> Column:
    """Return the nearest error comment and its edit distance, or null if over ``max_edits``.

    Matching is case-insensitive. The threshold lets Spark skip the Levenshtein computation for
    strings of very different lengths.
    """
    candidates = [
        F.struct(
            F.levenshtein(F.lower(comment_col), F.lit(error.lower()), max_edits).alias(
                "edit_distance"
            ),
            F.lit(index).alias("place"),
            F.lit(error).alias("error_comment"),
        )
        for index, error in enumerate(errors)
    ]
    return F.array_min(
        F.filter(F.array(*candidates), lambda x: x["edit_distance"] >= 0)
    )


def find_near_misses(study: Study, max_edits: int = MAX_EDITS) -> DataFrame:
    """Return distinct vial comments that are 1 to ``max_edits`` edits from an error comment."""
    comments = (
        study.aliquots.dropna(subset="aliquot_comment")
        .groupBy("aliquot_comment")
        .count()
    )
    nearest = nearest_error_comment(
        "aliquot_comment", ALIQUOT_ERROR_COMMENTS, max_edits
    )
    # Unpack with a generator to block predicate pushdown, which would compute a distance per vial.
    with_distance = comments.select("*", F.inline(F.array(nearest)))
    return with_distance.filter(F.col("edit_distance") > 0).select(
        "aliquot_comment",
        "error_comment",
        "edit_distance",
        F.col("count").alias("vials"),
    )


def find_frequent_comments(
    study: Study, min_percent: float = FREQUENT_PERCENT
) -> DataFrame:
    """Return comments that make up at least ``min_percent`` of all comments on valid vials."""
    comments = get_valid_aliquots(study).select(
        F.trim(F.lower("aliquot_comment")).alias("comment_text")
    )
    counts = (
        comments.filter(F.col("comment_text") != "")
        .groupBy("comment_text")
        .agg(F.count("*").alias("vials"))
    )
    return counts.filter(
        F.col("vials") * 100 >= counts.agg(F.sum("vials")).scalar() * min_percent
    )


def quarantine_void_records(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Split doses, specimens and vials into valid and quarantined rows, and count each outcome."""
    return split_void_records(Study.read(spark, data_dir), Store(spark, store_dir))


def near_miss_void_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vial comments that fuzzy-match an error comment but are missed by the error filter."""
    return find_near_misses(Study.read(spark, data_dir))


def frequent_vial_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequent vial comments missing from the error list, as candidates for adding to it."""
    return find_frequent_comments(Study.read(spark, data_dir))
