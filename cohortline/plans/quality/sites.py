"""Completeness and timeliness metrics for each site's submitted visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.text import extract_site_code
from cohortline.operators.groups import Groups
from cohortline.plans.master_data.anchors import get_accrual_anchors, preferred_anchor
from cohortline.plans.master_data.offsets import compute_offsets
from cohortline.plans.per_participant import run_per_participant
from cohortline.plans.samples.vials import get_valid_specimens
from cohortline.sources.study import Study

LATE_AFTER_DAYS = 90


def compute_visit_lags(study: Study, people: Groups) -> DataFrame:
    """Return each submitted visit with the days between its visit date and load date, if known."""
    participant_details = (
        compute_offsets(study)
        .join(
            study.participants.withColumn("is_listed", F.lit(True)),
            "participant_id",
            "left",
        )
        .join(get_accrual_anchors(study), "participant_id", "left")
    )
    study_day = F.col("raw_day").cast("bigint") - F.col("offset_value")
    lag_days = F.datediff("loaded_at", preferred_anchor()) - study_day
    return people.lookup(study.submitted_visits, participant_details, "left").select(
        "visit_id", "visit_number", "raw_day", "is_listed", lag_days.alias("lag_days")
    )


def score_sites(study: Study) -> DataFrame:
    """Return the visit count, data quality issue counts and mean load lag for each site."""
    specimen_counts = (
        get_valid_specimens(study)
        .groupBy("visit_id")
        .agg(F.count("*").alias("specimens"))
    )
    return (
        run_per_participant(study, compute_visit_lags, ["submitted_visits"])
        .join(specimen_counts, "visit_id", "left")
        .groupBy(extract_site_code("visit_id").alias("site"))
        .agg(
            F.count("*").alias("visits"),
            F.count_if(F.isnull("raw_day")).alias("undated"),
            F.count_if(F.isnull("visit_number")).alias("unnumbered"),
            F.count_if(F.isnull("is_listed")).alias("unlisted"),
            F.count_if(F.isnull("specimens")).alias("without_specimen"),
            F.count_if(F.col("lag_days") > LATE_AFTER_DAYS).alias("late"),
            F.avg("lag_days").alias("mean_lag_days"),
        )
    )


def site_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each site on the completeness and timeliness of its submitted visits."""
    return score_sites(Study.read(spark, data_dir))
