"""Enrolment and vaccination coverage per site and calendar week."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.functions.dates import DAYS_PER_WEEK, week_number, week_start
from cohortline.functions.records import is_booster
from cohortline.functions.text import extract_site_code
from cohortline.operators.intervals import count_covering_intervals, explode_steps
from cohortline.plans.master_data.anchors import get_known_anchors
from cohortline.plans.vaccination.shots import accrual_shots
from cohortline.sources.study import Study


def count_enrolment(study: Study) -> DataFrame:
    """Count weekly enrolment per site with running totals, filling gaps between weeks with zero."""
    weekly_counts = (
        get_known_anchors(study)
        .groupBy(
            extract_site_code("participant_id").alias("site"),
            week_number("anchor_date").alias("busy"),
        )
        .count()
    )
    gap_end = F.lead("busy").over(Window.partitionBy("site").orderBy("busy")) - 1
    weeks = (
        weekly_counts.withColumn("quiet_until", F.coalesce(gap_end, "busy"))
        .withColumn("week", F.explode(F.sequence("busy", "quiet_until")))
        .withColumn(
            "enrolled",
            F.when(F.col("week") == F.col("busy"), F.col("count")).otherwise(0),
        )
    )
    week_window = Window.partitionBy("site").orderBy("week")
    return weeks.select(
        "site",
        week_start("week").alias("week_start"),
        "enrolled",
        F.sum("enrolled").over(week_window).alias("cumulative"),
        F.sum("enrolled").over(week_window.rowsBetween(-3, 0)).alias("last_four_weeks"),
    )


def count_coverage(study: Study) -> DataFrame:
    """Count participants under follow-up, vaccinated and boosted, per site and week.

    Status is sampled every seventh study day. Each state spans one contiguous interval of weeks, so
    counts are derived from interval endpoints instead of exploding to participant-week rows.
    """
    last_days = study.accrual_visits.groupBy("participant_id").agg(
        F.max("study_day").alias("last_day")
    )
    first_shots = (
        accrual_shots(study)
        .groupBy("participant_id")
        .agg(
            F.min("study_day").alias("shot_day"),
            F.min(F.when(is_booster(), F.col("study_day"))).alias("booster_day"),
        )
    )
    participants = (
        study.accrual_participants.join(last_days, "participant_id")
        .join(first_shots, "participant_id", "left")
        .withColumn("site", extract_site_code("participant_id"))
    )
    first_week = week_number("anchor_date")
    last_week = first_week + F.floor(F.col("last_day") / DAYS_PER_WEEK)

    def first_observed_week(day: Column) -> Column:
        week_offset = F.greatest(F.ceil(day / DAYS_PER_WEEK), F.lit(0))
        return F.when(day <= F.col("last_day"), first_week + week_offset)

    intervals = {
        "followed": (first_week, last_week),
        "vaccinated": (first_observed_week(F.col("shot_day")), last_week),
        "boosted": (first_observed_week(F.col("booster_day")), last_week),
    }
    counts = count_covering_intervals(participants, "site", intervals).filter(
        F.col("followed") > 0
    )
    weeks = counts.withColumn("week", explode_steps())
    return weeks.select("site", week_start("week").alias("week_start"), *intervals)


def enrolment_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly and cumulative enrolment per site, including weeks with no enrolment."""
    return count_enrolment(Study.read(spark, data_dir))


def weekly_vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts of vaccinated and boosted participants under follow-up, per site and week."""
    return count_coverage(Study.read(spark, data_dir))
