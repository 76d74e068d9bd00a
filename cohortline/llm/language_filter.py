"""Filter a corpus to texts that compress about as well as typical texts in one of its languages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.llm.corpus import to_utf8_bytes
from cohortline.llm.language import LanguageIdentifier, has_letter
from cohortline.sources.scratch import broadcast_if_small, materialize

_RAW_BITS_PER_BYTE = 8

# Total training sample size across both folds.
_SAMPLE_BYTES = 2**27

# Tolerance above the long-text threshold, in length-scaled median absolute deviations.
_DEVIATIONS = 10


def filter_by_language(
    docs: DataFrame, min_score: float, max_bits_per_byte: float
) -> DataFrame:
    """Keep rows whose ``text`` is in any language found in ``lang``, preserving all columns.

    The corpus is split into two folds, each scored by models trained on the other. A text must save
    at least half the median bits per byte saved for its predicted language, minus a tolerance that
    shrinks with the square root of its length. ``max_bits_per_byte`` is a hard cap at any length.
    Null texts and texts without letters are dropped. If no row is labeled, all others are kept.

    Only predictions are materialized; rejected rows are anti-joined out by ``doc_id`` and text hash.
    """
    # Uppercase letters and trailing punctuation compress poorly but say little about the language.
    normalized = F.regexp_replace(
        F.lower("text"), r"\p{Punct}(?<=\p{L}.)\p{Punct}*", ""
    )
    fold = (F.crc32(to_utf8_bytes("text")) % 2).cast("string")
    training_docs = docs.select(
        F.concat(fold, "lang").alias("lang"), normalized.alias("text")
    )
    model = LanguageIdentifier.fit(training_docs, max_total_bytes=_SAMPLE_BYTES)
    candidates = docs.filter(has_letter("text"))
    if not model.trees:
        return candidates

    pred_0, pred_1 = (
        _get_identifier_for_fold(model, k).identify(F.when(fold == k, normalized))
        for k in "01"
    )
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    scored = candidates.select(
        join_key.alias("identity"),
        F.col("lang").cast("string").alias("named"),
        F.sqrt(F.octet_length("text")).alias("root_length"),
        F.when(fold == "0", pred_0).otherwise(pred_1).alias("found"),
    )
    scored = materialize(scored.select("identity", "named", "root_length", "found.*"))
    threshold = F.least(_length_adjusted_threshold(), F.lit(max_bits_per_byte))
    is_identified = (F.col("score") >= min_score) & (
        F.col("bits_per_byte") <= threshold
    )
    with_stats = scored.join(
        broadcast_if_small(_compute_cost_stats(scored)), "lang", "left"
    )
    rejected = broadcast_if_small(
        with_stats.filter(~is_identified).select("identity").distinct()
    )
    rows = candidates.select(join_key.alias("identity"), F.struct("*").alias("row"))
    return rows.join(rejected, "identity", "left_anti").select("row.*")


def _get_identifier_for_fold(
    model: LanguageIdentifier, fold: str
) -> LanguageIdentifier:
    """Return the out-of-fold models, falling back to in-fold for languages the other fold lacks."""
    in_fold_first = sorted(model.trees, key=lambda name: (name[1:], name[0] != fold))
    return LanguageIdentifier(
        {name[1:]: model.trees[name] for name in in_fold_first}, model.order
    )


def _compute_cost_stats(scored: DataFrame) -> DataFrame:
    """Compute bits-per-byte ``median`` and ``deviation`` per ``lang`` over correct predictions.

    ``deviation`` is the median absolute deviation, scaled to a one-byte text. Duplicates count
    once, and rounding keeps the median aggregation buffers small.
    """
    correct = scored.filter(F.col("named") == F.col("lang"))
    correct = correct.select("lang", "bits_per_byte", "root_length").distinct()
    medians = correct.groupBy("lang").agg(
        F.median(F.round("bits_per_byte", 2)).alias("median")
    )
    deviation = F.abs(F.col("bits_per_byte") - F.col("median")) * F.col("root_length")
    by_language = correct.join(broadcast_if_small(medians), "lang").groupBy(
        "lang", "median"
    )
    return by_language.agg(F.median(F.round(deviation, 1)).alias("deviation"))


def _length_adjusted_threshold() -> Column:
    base_threshold = F.greatest("median", (F.col("median") + _RAW_BITS_PER_BYTE) / 2)
    return base_threshold + _DEVIATIONS * F.try_divide("deviation", "root_length")
