"""Anchor dates: the Sunday before a participant's first visit. Accrual dates take precedence."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.operators.changes import OLD_VALUES, is_change, update_columns
from cohortline.sources.schemas import PARTICIPANTS
from cohortline.sources.store import Store
from cohortline.sources.study import Study


def get_accrual_anchors(study: Study) -> DataFrame:
    """Return the accrual master list with ``anchor_date`` renamed to ``accrual_anchor``."""
    return study.accrual_participants.withColumnRenamed("anchor_date", "accrual_anchor")


def preferred_anchor() -> Column:
    """Return the accrual anchor date, falling back to the submitted one."""
    return F.coalesce("accrual_anchor", "anchor_date")


def repair_anchors(study: Study) -> DataFrame:
    """Update the master list with non-null accrual anchors and tag rows with their change type.

    ``is_reported`` indicates whether the accrual feed has an anchor date for the participant.
    """
    joined = study.participants.join(
        get_accrual_anchors(study), "participant_id", "left"
    )
    joined = joined.withColumn("is_reported", F.isnotnull("accrual_anchor"))
    return update_columns(joined, {"anchor_date": preferred_anchor()}).drop(
        "accrual_anchor"
    )


def get_known_anchors(study: Study) -> DataFrame:
    """Return the anchor date of each participant who has one in either master list."""
    joined = study.participants.join(
        get_accrual_anchors(study), "participant_id", "full"
    )
    return joined.select(
        "participant_id", preferred_anchor().alias("anchor_date")
    ).dropna()


def sync_anchor_dates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the master list with repaired anchors and return the old and new dates."""
    table = Store(spark, store_dir).table(PARTICIPANTS)
    version = table.replace(repair_anchors(Study.read(spark, data_dir)))
    return table.written_rows(version).select(
        "participant_id",
        "anchor_date",
        F.col(OLD_VALUES)["anchor_date"].alias("old_anchor_date"),
        is_change().alias("changed"),
    )
