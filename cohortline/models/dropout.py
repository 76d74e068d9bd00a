"""Predict the probability that a reported visit is the participant's last."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import first_matching_label
from cohortline.functions.numbers import days_between
from cohortline.functions.text import extract_primary_cohort, extract_site_code
from cohortline.models.classifier import is_held_out, predict_probability
from cohortline.operators.groups import Groups
from cohortline.operators.ordered import following, previous
from cohortline.plans.per_participant import run_per_participant
from cohortline.sources.study import Study
from cohortline.vocabulary import NO_COHORT

# Visits more recent than this are left unlabelled, since another visit may still follow.
DROPOUT_WINDOW = timedelta(days=270)

# Higher visit numbers are too rare to estimate separate effects for.
VISIT_INDEX_CAP = 15


def build_visit_features(study: Study, people: Groups) -> DataFrame:
    """Return one row per reported visit, with point-in-time features and the next visit number."""
    cohort = F.nullif(
        F.lower(F.trim(extract_primary_cohort(F.nullif("cohort", F.lit(NO_COHORT))))),
        F.lit(""),
    )
    visits = study.accrual_visits.groupBy("participant_id", "visit_number").agg(
        F.min("loaded_at").alias("first_loaded"),
        F.min("study_day").alias("study_day"),
        F.min(cohort).alias("cohort"),
    )
    history = people.sort(visits, ["visit_number"]).add(
        earlier_day=previous("study_day"),
        earlier_cohort=previous("cohort"),
        next_visit=following("visit_number"),
    )
    return history.rows


def score_visits(study: Study) -> DataFrame:
    """Return each reported visit with its dropout label, if known, and predicted probability."""
    latest_load = study.accrual_visits.agg(F.max("loaded_at")).scalar()
    is_label_known = latest_load - F.col("first_loaded") >= F.lit(DROPOUT_WINDOW)
    gap = days_between("earlier_day", "study_day")
    predictors = {
        "site": extract_site_code("participant_id"),
        "cohort": F.coalesce("cohort", "earlier_cohort"),
        "visit": F.least("visit_number", F.lit(VISIT_INDEX_CAP)),
        "pace": first_matching_label(
            {"weekly": gap < 15, "usual": gap < 150, "slow": gap >= 150}
        ),
    }
    visits = run_per_participant(
        study, build_visit_features, ["accrual_visits"]
    ).select(
        "participant_id",
        "visit_number",
        F.when(is_label_known, F.isnull("next_visit")).alias("was_last"),
        is_held_out("participant_id").alias("held_out"),
        *[predictor.alias(name) for name, predictor in predictors.items()],
    )
    return predict_probability(visits, list(predictors), label="was_last")


def dropout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of dropout after each visit, so that sites can follow up in time."""
    return score_visits(Study.read(spark, data_dir))
