"""Build the main output table: one row per participant and visit, from the preferred feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import first_matching_label
from cohortline.functions.text import extract_primary_cohort
from cohortline.operators.groups import Groups
from cohortline.plans.per_participant import run_per_participant
from cohortline.plans.timeline.events import EVENT_TABLES, visits_with_dose_state
from cohortline.plans.timeline.visits import (
    from_preferred_feed,
    is_submitted,
    pair_feeds,
)
from cohortline.sources.schemas import TIMELINE
from cohortline.sources.store import Store
from cohortline.sources.study import Study
from cohortline.vocabulary import (
    ACCRUAL_DATA_STATUS,
    NOT_APPLICABLE,
    SUBMITTED_DATA_STATUS,
)

_STATE_COLUMNS = ("study_day", "dose_status", "vaccine_type", "days_since_dose")


def resolve_cohorts(paired_visits: DataFrame, people: Groups) -> DataFrame:
    """Add ``cohort`` to paired visits.

    If all of a participant's pairs have an accrual cohort, each is reduced to its primary cohort.
    Otherwise their cohorts are left unsplit, and nulls fall back to the submitted visit's cohort.
    """
    accrual_cohort = F.col("accrual.repaired_cohort")
    paired_visits = people.totals(
        paired_visits, fully_reported=F.bool_and(accrual_cohort.isNotNull())
    )
    fallback_cohort = F.coalesce(accrual_cohort, "submitted.repaired_cohort")
    cohort = F.when(
        F.col("fully_reported"), extract_primary_cohort(accrual_cohort)
    ).otherwise(fallback_cohort)
    return paired_visits.withColumn("cohort", cohort).drop("fully_reported")


def build_timeline_rows(study: Study, people: Groups) -> DataFrame:
    """Build the timeline for a set of participants. Visits not yet submitted have a null id."""
    visits = visits_with_dose_state(study, people)
    paired_visits = pair_feeds(
        visits, "visit_id", "visit_number", "repaired_cohort", *_STATE_COLUMNS
    )
    data_status = first_matching_label(
        {SUBMITTED_DATA_STATUS: is_submitted()}, ACCRUAL_DATA_STATUS
    )
    return resolve_cohorts(paired_visits, people).select(
        "participant_id",
        "visit_index",
        "cohort",
        F.col("accrual.visit_number").alias("accrual_visit_number"),
        "submitted.visit_id",
        *[from_preferred_feed(name).alias(name) for name in _STATE_COLUMNS],
        data_status.alias("data_status"),
    )


def build_timeline(study: Study) -> DataFrame:
    """Return every participant's indexed visits with cohort, dose state and provenance."""
    return run_per_participant(study, build_timeline_rows, EVENT_TABLES).fillna(
        {"visit_id": NOT_APPLICABLE}
    )


def visit_vaccination_timeline(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the visit timeline, store it, and return the stored table."""
    return Store(spark, store_dir).publish(
        TIMELINE, build_timeline(Study.read(spark, data_dir))
    )
