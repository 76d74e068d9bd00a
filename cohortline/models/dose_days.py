"""Imputation of the study day for shots reported without one.

Every shot has several reference days (``clues``): the participant's other shots, the visits around
its report, and the calendar. For each status and reference, the model estimates the median and
spread of the shot's offset from the reference day. The prediction is the inverse-variance weighted
average of the resulting estimates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import fill_null
from cohortline.models.classifier import is_held_out
from cohortline.operators.groups import Groups
from cohortline.plans.per_participant import run_per_participant
from cohortline.plans.vaccination.shots import accrual_shots
from cohortline.sources.scratch import materialize
from cohortline.sources.study import Study
from cohortline.vocabulary import ADMINISTERED_DOSE_STATUSES

# An offset's spread is at least this many days, and is inflated further for small samples.
_MIN_SPREAD_DAYS = 3.0
_DEFAULT_SPREAD_DAYS = 300.0


def build_shot_features(study: Study, people: Groups) -> DataFrame:
    """Return one row per participant and dose status, with its ``known_day`` and ``clues``."""
    shots_df = (
        accrual_shots(study)
        .groupBy("participant_id", "dose_status")
        .agg(
            F.min("study_day").alias("known_day"),
            F.min("visit_number").alias("visit_number"),
        )
    )
    status = F.col("dose_status")
    day_aggs = {
        f"day_{i}": F.min(F.when(status == other, F.col("known_day")))
        for i, other in enumerate(ADMINISTERED_DOSE_STATUSES)
    }
    shots_df = people.lookup(
        people.totals(shots_df, **day_aggs), study.accrual_participants, "left"
    )
    shots_df = shots_df.join(
        _get_reporting_visits(study), ["participant_id", "visit_number"], "left"
    )

    is_first_visit = F.col("visit_number") <= 1
    reference_days = {
        "first visit": F.lit(0),
        "calendar": -F.unix_date("anchor_date"),
        "reporting visit": F.when(~is_first_visit, F.col("visit_day")),
        "between visits": F.col("visit_day") / 2 + F.col("day_of_visit_before") / 2,
        **{
            other: F.when(status != other, F.col(name))
            for other, name in zip(ADMINISTERED_DOSE_STATUSES, day_aggs)
        },
    }
    # Shots reported at the first visit predate the study, so their offsets differ from later ones.
    shot_kind = F.concat_ws(
        "/", F.when(status.isin(*ADMINISTERED_DOSE_STATUSES), status), is_first_visit
    )
    return shots_df.select(
        "participant_id",
        "dose_status",
        "known_day",
        is_held_out("participant_id").alias("held_out"),
        shot_kind.alias("kind"),
        _as_map(reference_days).alias("clues"),
    )


def predict_dose_days(study: Study) -> DataFrame:
    """Predict the study day of every reported shot without using its own day as a feature."""
    shots_df = materialize(
        run_per_participant(study, build_shot_features, ["accrual_doses"])
    )
    features_df = shots_df.select("*", F.explode("clues").alias("clue", "clue_day"))
    features_df = features_df.filter(F.col("clue_day").isNotNull())
    # Safe to broadcast: one row per (kind, clue), both of which come from fixed lists.
    offsets_df = F.broadcast(_fit_day_offsets(features_df.filter(~F.col("held_out"))))
    estimate = F.col("clue_day") + F.col("distance")
    prediction = F.sum(estimate * F.col("trust")) / F.sum("trust")
    return (
        features_df.join(offsets_df, ["kind", "clue"], "left")
        .groupBy("participant_id", "dose_status", "known_day", "held_out")
        .agg(fill_null(prediction, 0.0).alias("predicted_day"))
    )


def _get_reporting_visits(study: Study) -> DataFrame:
    """Return the study day of each visit number and of the preceding number, per participant."""
    visit_number = F.col("visit_number").cast("bigint")
    day = F.col("study_day")
    current_and_next = F.posexplode(F.array(visit_number, visit_number + 1)).alias(
        "is_next", "visit_number"
    )
    return (
        study.accrual_visits.select("participant_id", day, current_and_next)
        .groupBy("participant_id", "visit_number")
        .agg(
            F.min(F.when(F.col("is_next") == 0, day)).alias("visit_day"),
            F.min(F.when(F.col("is_next") == 1, day)).alias("day_of_visit_before"),
        )
    )


def _fit_day_offsets(features_df: DataFrame) -> DataFrame:
    """Estimate the median day offset and its weight for each ``kind`` and ``clue``.

    Uses quartiles rather than mean and variance because a few reported days are off by a year.
    """
    offset = F.col("known_day").try_cast("int") - F.col("clue_day")
    quartiles = F.percentile_approx(offset, [0.25, 0.5, 0.75])
    spread = (
        quartiles[2]
        - quartiles[0]
        + _MIN_SPREAD_DAYS
        + _DEFAULT_SPREAD_DAYS / F.count("*")
    )
    return (
        features_df.filter(offset.isNotNull())
        .groupBy("kind", "clue")
        .agg(quartiles[1].alias("distance"), (1 / spread**2).alias("trust"))
    )


def _as_map(reference_days: dict[str, Column]) -> Column:
    days = [day.try_cast("int").cast("double") for day in reference_days.values()]
    return F.map_from_arrays(F.array(*map(F.lit, reference_days)), F.array(*days))


def impute_dose_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the day of every reported shot, as an alternative to the placeholder day."""
    return predict_dose_days(Study.read(spark, data_dir))
