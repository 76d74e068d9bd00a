"""Predict the probability that a listed vial never reaches the central store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import first_matching_label, fill_null
from cohortline.functions.records import is_void_aliquot
from cohortline.functions.text import (
    PARTICIPANT_ID_LENGTH,
    equals_ignoring_case,
    extract_site_code,
)
from cohortline.models.classifier import is_held_out, predict_probability
from cohortline.plans.samples.vials import with_specimens_and_receipts
from cohortline.sources.study import Study
from cohortline.vocabulary import SPECIMEN_ERROR_COMMENTS

# After this many weeks a vial is no longer likely to be in transit.
TRANSIT_WEEKS = 10


def score_vials(study: Study) -> DataFrame:
    """Return each vial with its missing flag and a loss probability predicted from its listing."""
    predictors = _predictors(study)
    # Ignore case: a differently cased comment doesn't void a specimen, but its vials don't arrive.
    is_withdrawn = equals_ignoring_case("specimen_comment", *SPECIMEN_ERROR_COMMENTS)
    specimens = study.biospecimens.select(
        "specimen_id", "specimen_type", is_withdrawn.alias("specimen_withdrawn")
    )
    aliquots = study.aliquots.withColumn("is_void", is_void_aliquot())
    vials = with_specimens_and_receipts(aliquots, specimens, study).select(
        "aliquot_id",
        F.isnull("received_at").alias("is_missing"),
        is_held_out("aliquot_id", place=PARTICIPANT_ID_LENGTH).alias("held_out"),
        *[predictor.alias(name) for name, predictor in predictors.items()],
    )
    return predict_probability(vials, list(predictors), label="is_missing")


def _predictors(study: Study) -> dict[str, Column]:
    age_days = F.datediff(study.aliquots.agg(F.max("loaded_at")).scalar(), "loaded_at")
    volume = F.col("aliquot_volume")
    volume_bins = {
        "none": volume <= 0,
        "short": volume < 0.25,
        "usual": volume < 10,
        "odd": volume >= 10,
    }
    return {
        "site": extract_site_code("aliquot_id"),
        "material": F.lower(F.trim("specimen_type")),
        "withdrawn": F.col("is_void") | fill_null("specimen_withdrawn", False),
        "fill": first_matching_label(volume_bins),
        "weeks_listed": F.least(F.floor(age_days / 7), F.lit(TRANSIT_WEEKS)),
    }


def vial_loss_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of which listed vials fail to reach the central store, and score every vial."""
    return score_vials(Study.read(spark, data_dir))
