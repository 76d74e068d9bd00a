"""Detect free-text comments that void a record but are missing from the error lists.

Two independent signals are learned from the listed comments. Wording: word frequencies in void
comments, relative to their background frequencies in all other comments. Receipts: the rate at
which vials of void records reach the central store, relative to the rate for other records.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline import vocabulary
from cohortline.functions.columns import first_matching_label, fill_null
from cohortline.functions.records import is_void_aliquot, is_void_dose, is_void_specimen
from cohortline.models.classifier import logistic
from cohortline.operators.frames import union_by_name
from cohortline.operators.groups import Groups
from cohortline.operators.ordered import row_number
from cohortline.operators.skew import run_per_key
from cohortline.plans.samples.vials import with_receipts_by_specimen
from cohortline.sources.scratch import materialize
from cohortline.sources.study import Study

KNOWN_ERROR_COMMENTS = tuple(
    dict.fromkeys(
        vocabulary.DOSE_ERROR_COMMENTS
        + vocabulary.SPECIMEN_ERROR_COMMENTS
        + vocabulary.ALIQUOT_ERROR_COMMENTS
    )
)

# The assumed fraction of unlisted comments that void a record.
PRIOR_PROBABILITY = 0.02

# The assumed fraction of a void comment's words that come from the background distribution.
_BACKGROUND_WORD_WEIGHT = 0.5

# A comment's own use of a word is not evidence that the word is common, so discount most of it.
_SELF_COUNT_DISCOUNT = 0.9


def count_comments(study: Study) -> DataFrame:
    """Count records, expected arrivals and actual arrivals per table and comment.

    A specimen counts as arrived once any of its vials does, since they are shipped together.
    """
    vials = with_receipts_by_specimen(study.aliquots, study)
    vials = vials.withColumn("arrived", F.isnotnull("received_at"))
    specimen_arrivals = vials.groupBy("specimen_id").agg(
        F.bool_or("arrived").alias("arrived")
    )
    specimens = study.biospecimens.join(specimen_arrivals, "specimen_id", "left")
    doses = study.submitted_doses.withColumn("arrived", F.lit(None).cast("boolean"))

    def count_by_comment(
        table: str, df: DataFrame, comment_col: str, is_listed: Column
    ) -> DataFrame:
        return df.groupBy(
            F.lit(table).alias("table_name"), F.col(comment_col).alias("comment")
        ).agg(
            F.bool_or(is_listed).alias("is_listed"),
            F.count("*").alias("records"),
            F.count("arrived").alias("expected"),
            F.count_if("arrived").alias("arrived"),
        )

    return union_by_name(
        [
            count_by_comment("submitted_doses", doses, "dose_comment", is_void_dose()),
            count_by_comment(
                "biospecimens", specimens, "specimen_comment", is_void_specimen()
            ),
            count_by_comment("aliquots", vials, "aliquot_comment", is_void_aliquot()),
        ]
    )


def score_wording(comments: DataFrame, examples: list[str]) -> DataFrame:
    """Compute each distinct comment's log-likelihood ratio of example vs. background wording."""
    words = (
        comments.select("comment")
        .distinct()
        .select("comment", _explode_tokens("comment"))
    )
    example_texts = comments.sparkSession.range(1).select(
        F.explode(F.lit(examples)).alias("text")
    )
    example_freqs = _compute_word_frequencies(
        example_texts.select(_explode_tokens("text")), "own_share"
    )
    background_freqs = _compute_word_frequencies(
        words, "usual_share", discount=_SELF_COUNT_DISCOUNT
    )
    # Safe to broadcast: at most one row per distinct word in the examples.
    word_freqs = F.broadcast(background_freqs.join(example_freqs, "word"))
    lift = fill_null(F.col("own_share") / F.col("usual_share"), 0.0)
    log_ratio = F.log(_BACKGROUND_WORD_WEIGHT + (1 - _BACKGROUND_WORD_WEIGHT) * lift)
    joined = words.join(word_freqs, "word", "left")
    return joined.groupBy("comment").agg(F.sum(log_ratio).alias("wording_evidence"))


def score_receipts(comments: DataFrame) -> DataFrame:
    """Add the log-likelihood ratio (void vs. valid) of each comment's arrival counts."""

    def smoothed_arrival_rate(condition: Column) -> Column:
        arrived, expected = (
            F.sum(F.when(condition, F.col(name))) for name in ("arrived", "expected")
        )
        return (arrived + 1) / (expected + 2)

    rates = comments.groupBy("table_name").agg(
        smoothed_arrival_rate(F.col("is_listed")).alias("void_rate"),
        smoothed_arrival_rate(~F.col("is_listed")).alias("valid_rate"),
    )
    void_rate = F.col("void_rate")
    valid_rate = F.col("valid_rate")
    missing = F.col("expected") - F.col("arrived")
    log_ratio = F.col("arrived") * F.log(void_rate / valid_rate) + missing * F.log(
        (1 - void_rate) / (1 - valid_rate)
    )
    # Safe to broadcast: one row per table.
    joined = comments.join(F.broadcast(rates), "table_name")
    return joined.withColumn(
        "receipt_evidence", F.when(F.col("expected") > 0, log_ratio)
    )


def rank_candidates(
    comments: DataFrame, examples: Sequence[str] = KNOWN_ERROR_COMMENTS
) -> DataFrame:
    """Rank unlisted comments from ``count_comments`` by the probability that they void a record.

    ``score`` is the higher of the wording and receipt probabilities, and sets the review ``rank``
    within each table. Add comments confirmed by a review to ``examples`` to train on their wording.
    """
    is_candidate = ~F.col("is_listed") & (F.trim("comment") != "")
    wording_scores = score_wording(comments.filter(is_candidate), list(examples))
    wording_prob = _posterior_probability("wording_evidence")
    receipt_prob = _posterior_probability("receipt_evidence")
    basis = first_matching_label(
        {
            "both": (wording_prob > 0.5) & (receipt_prob > 0.5),
            "wording": wording_prob > 0.5,
            "receipts": receipt_prob > 0.5,
        }
    )
    candidates = (
        score_receipts(comments)
        .filter(is_candidate)
        .join(wording_scores, "comment", "left")
    )
    scored = candidates.select(
        "table_name",
        "comment",
        "records",
        F.try_divide("arrived", "expected").alias("arrival_share"),
        wording_prob.alias("wording_score"),
        receipt_prob.alias("receipt_score"),
        basis.isNotNull().alias("suggested"),
        basis.alias("basis"),
        # A site may void a vial that it has already shipped, so either signal is sufficient.
        fill_null(F.greatest(wording_prob, receipt_prob), PRIOR_PROBABILITY).alias(
            "score"
        ),
    )

    def add_rank(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.sort(df, [F.desc("score"), "comment"]).add(rank=row_number()).rows

    return run_per_key("table_name", [materialize(scored)], add_rank)


def _explode_tokens(text_col: str) -> Column:
    """Explode text into lowercase, stemmed tokens, normalizing negative contractions to "not"."""
    normalized = F.regexp_replace(
        F.lower(text_col), r"\bcan(not|['’]t)\b|n['’]t\b", " not"
    )
    stemmed = F.regexp_replace(
        normalized, r"(?<=\p{L}{3})(enly|ly|ing|ed|['’]?s|e)\b", ""
    )
    return F.explode(F.regexp_extract_all(stemmed, F.lit(r"\p{L}+"), 0)).alias("word")


def _compute_word_frequencies(
    words: DataFrame, output_col: str, discount: float = 0.0
) -> DataFrame:
    counts = words.groupBy("word").count()
    frequency = (F.col("count") - discount) / counts.agg(F.sum("count")).scalar()
    return counts.select("word", frequency.alias(output_col))


def _posterior_probability(evidence_col: str) -> Column:
    return logistic(
        F.col(evidence_col) + math.log(PRIOR_PROBABILITY / (1 - PRIOR_PROBABILITY))
    )


def suggest_void_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest free-text comments that likely void a record, as additions to the error lists."""
    return rank_candidates(materialize(count_comments(Study.read(spark, data_dir))))
