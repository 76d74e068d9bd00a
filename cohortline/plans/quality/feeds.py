"""Reconciliation of visits and doses between the submitted and accrual feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import first_matching_label
from cohortline.functions.numbers import days_between
from cohortline.operators.asof import join_asof
from cohortline.operators.frames import union_by_name
from cohortline.operators.groups import Groups
from cohortline.plans.master_data.offsets import compute_offsets
from cohortline.plans.per_participant import VISIT_TABLES, run_per_participant
from cohortline.plans.timeline.visits import number_visits, pair_feeds
from cohortline.plans.vaccination.shots import accrual_shots, submitted_shots
from cohortline.sources.study import Study
from cohortline.vocabulary import ACCRUAL

MAX_DRIFT_DAYS = 6


def find_visit_drift(study: Study, people: Groups) -> DataFrame:
    """Return visit pairs over ``MAX_DRIFT_DAYS`` apart, with the nearest accrual visit in range."""
    visits = number_visits(study, people).filter(F.col("study_day").isNotNull())
    drifted_pairs = (
        pair_feeds(visits, "visit_id", "study_day")
        .select(
            "participant_id",
            "visit_index",
            "submitted.*",
            days_between("submitted.study_day", "accrual.study_day").alias(
                "drift_days"
            ),
        )
        .filter(~F.col("drift_days").between(-MAX_DRIFT_DAYS, MAX_DRIFT_DAYS))
    )
    accrual_days = (
        visits.filter(F.col("feed") == ACCRUAL)
        .groupBy("participant_id", "study_day")
        .agg(F.min("visit_index").alias("visit_index"))
    )

    def build_candidate(direction: str) -> Column:
        distance = F.abs(
            F.col("study_day").cast("bigint") - F.col(direction)["study_day"]
        )
        candidate = F.struct(distance.alias("distance"), f"{direction}.visit_index")
        return F.when(distance <= MAX_DRIFT_DAYS, candidate)

    return join_asof(drifted_pairs, accrual_days, people, on="study_day").select(
        "participant_id",
        "visit_index",
        "visit_id",
        F.col("study_day").alias("submitted_day"),
        "drift_days",
        F.least(build_candidate("before"), build_candidate("after"))[
            "visit_index"
        ].alias("better_index"),
    )


def compare_dose_feeds(study: Study) -> DataFrame:
    """Return each feed's earliest day and the comparison result per participant and dose status."""
    columns = ("participant_id", "dose_status", "vaccine_type")
    dose_records = union_by_name(
        [
            submitted_shots(study).select(
                *columns, "raw_day", F.lit(True).alias("is_submitted")
            ),
            accrual_shots(study).select(
                *columns, "study_day", F.lit(False).alias("is_submitted")
            ),
        ]
    )
    doses = dose_records.groupBy("participant_id", "dose_status").agg(
        F.bool_and("is_submitted").alias("submitted_only"),
        F.bool_and(~F.col("is_submitted")).alias("accrual_only"),
        (F.min("vaccine_type") != F.max("vaccine_type")).alias("types_differ"),
        F.min("raw_day").alias("raw_day"),
        F.min("study_day").alias("accrual_day"),
    )
    submitted_day = days_between("offset_value", "raw_day")
    accrual_day = F.col("accrual_day")
    verdict_conditions = {
        "submitted_only": F.col("submitted_only"),
        "accrual_only": F.col("accrual_only"),
        "type_conflict": F.col("types_differ"),
        "undated": submitted_day.isNull() | accrual_day.isNull(),
        "day_conflict": submitted_day != accrual_day,
    }
    return doses.join(compute_offsets(study), "participant_id", "left").select(
        "participant_id",
        "dose_status",
        submitted_day.alias("submitted_day"),
        "accrual_day",
        first_matching_label(verdict_conditions, default="agree").alias("verdict"),
    )


def feed_visit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visits paired by order in the timeline whose feed dates differ by over six days."""
    return run_per_participant(
        Study.read(spark, data_dir), find_visit_drift, VISIT_TABLES
    )


def dose_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each participant's doses between the submitted and accrual feeds."""
    return compare_dose_feeds(Study.read(spark, data_dir))
