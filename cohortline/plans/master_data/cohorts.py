"""Repair and sanitization of the cohort and classification columns of submitted visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import is_distinct_from, fill_null
from cohortline.functions.records import has_cohort
from cohortline.functions.text import sanitize_text
from cohortline.operators.changes import is_change, update_columns
from cohortline.operators.groups import Groups
from cohortline.plans.per_participant import run_per_participant
from cohortline.sources.schemas import SUBMITTED_VISITS
from cohortline.sources.store import Store
from cohortline.sources.study import Study
from cohortline.vocabulary import NO_COHORT


def apply_accrual_cohorts(study: Study, people: Groups) -> DataFrame:
    """Apply each participant's latest accrual cohort to submitted visits and tag the change type.

    The classification is updated only where the cohort changes. ``is_reported`` indicates whether
    the accrual feed has a cohort for the participant.
    """
    latest = F.max(F.struct("visit_number", "cohort", "site_cohort")).alias("reported")
    cohorts = (
        study.accrual_visits.filter(has_cohort()).groupBy("participant_id").agg(latest)
    )
    visits = people.lookup(study.submitted_visits, cohorts, "left")
    visits = visits.withColumn("is_reported", F.isnotnull("reported"))
    updates = {
        "cohort": F.col("reported.cohort"),
        "classification": fill_null("reported.site_cohort", NO_COHORT),
    }
    is_outdated = F.col("is_reported") & is_distinct_from("cohort", "reported.cohort")
    return update_columns(visits, updates, where=is_outdated).drop("reported")


def repair_cohorts(study: Study) -> DataFrame:
    """Overwrite outdated cohorts in submitted visits and tag rows with their change type."""
    return run_per_participant(study, apply_accrual_cohorts, ["submitted_visits"])


def sanitize_visits(study: Study) -> DataFrame:
    """Apply the optional text clean-up to submitted visits and tag rows with their change type."""
    updates = {name: sanitize_text(name) for name in ("cohort", "classification")}
    return update_columns(study.submitted_visits, updates)


def sync_cohorts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the visits with repaired cohorts and return them with a ``changed`` flag."""
    table = Store(spark, store_dir).table(SUBMITTED_VISITS)
    version = table.replace(repair_cohorts(Study.read(spark, data_dir)))
    return table.written_rows(version).select(
        "visit_id",
        "participant_id",
        "cohort",
        "classification",
        is_change().alias("changed"),
    )


def sanitize_visit_updates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the visits with sanitized text and return them with a ``changed`` flag."""
    table = Store(spark, store_dir).table(SUBMITTED_VISITS)
    version = table.replace(sanitize_visits(Study.read(spark, data_dir)))
    return table.written_rows(version).select(
        "visit_id", "cohort", "classification", is_change().alias("changed")
    )
