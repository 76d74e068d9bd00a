"""Time at risk of a first infection, and the derived incidence rates and survival curves."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.functions.columns import fill_null
from cohortline.functions.records import is_positive_test
from cohortline.functions.text import extract_site_code
from cohortline.operators.frames import union_by_name
from cohortline.plans.timeline.records import get_dated_tests
from cohortline.plans.vaccination.shots import submitted_shots
from cohortline.sources.study import Study

# Exposure is the number of prior shot days; the last level means that many or more.
SHOT_COUNTS = (0, 1, 2, 3)
DAYS_PER_100_YEARS = 36_525


def build_follow_up(study: Study) -> DataFrame:
    """Return one row per participant with at least one day at risk.

    Follow-up runs from study day 1 through ``end_day``: the first positive test in that period,
    which sets ``infected``, or otherwise the last dated visit. ``shot_days`` lists the distinct
    study days of the participant's submitted shots. A single aggregation reduces all three tables
    to sets of days, whose size is bounded by the number of calendar days.
    """
    positive_tests = get_dated_tests(study).filter(is_positive_test())
    event_days = union_by_name(
        [
            study.submitted_visits.select(
                "participant_id", F.col("raw_day").alias("visit")
            ),
            submitted_shots(study).select(
                "participant_id", F.col("raw_day").alias("shot")
            ),
            positive_tests.select(
                "participant_id", F.floor("raw_day").alias("positive")
            ),
        ]
    )
    histories = (
        event_days.filter(F.col("participant_id").isNotNull())
        .groupBy("participant_id")
        .agg(
            F.min("visit").cast("bigint").alias("first_visit"),
            F.max("visit").alias("last_visit"),
            F.sort_array(F.collect_set("shot")).alias("shots"),
            F.collect_set("positive").alias("positives"),
        )
    )
    first_visit = F.col("first_visit")
    last_visit = F.col("last_visit")
    infection_day = F.array_min(
        F.filter("positives", lambda day: (day > first_visit) & (day <= last_visit))
    )
    return histories.filter(last_visit > first_visit).select(
        "participant_id",
        extract_site_code("participant_id").alias("site"),
        (F.coalesce(infection_day, last_visit) - first_visit).alias("end_day"),
        infection_day.isNotNull().alias("infected"),
        F.transform("shots", lambda day: day - first_visit).alias("shot_days"),
    )


def exposure_interval(shot_count: int) -> tuple[Column, Column]:
    """Return the inclusive follow-up interval with ``shot_count`` prior shot days; may be empty."""
    end_day = F.col("end_day")
    first, last = F.lit(1).cast("bigint"), end_day
    if shot_count > SHOT_COUNTS[0]:
        first = F.greatest(
            first, F.coalesce(F.get("shot_days", shot_count - 1), end_day) + 1
        )
    if shot_count < SHOT_COUNTS[-1]:
        last = F.least(last, F.get("shot_days", shot_count))
    return first, last


def compute_incidence(study: Study) -> DataFrame:
    """Compute first infections per person-time, by site and number of shots received."""

    def build_period(shot_count: int) -> Column:
        first, last = exposure_interval(shot_count)
        return F.struct(
            F.lit(shot_count).alias("shot_count"),
            (last - first + 1).alias("days"),
            (F.col("infected") & (last == F.col("end_day"))).alias("ends_in_infection"),
        )

    periods = build_follow_up(study).select(
        "site", F.inline(F.array(*map(build_period, SHOT_COUNTS)))
    )
    person_days = F.sum("days")
    infections = F.count_if("ends_in_infection")
    return (
        periods.filter(F.col("days") > 0)
        .groupBy("site", "shot_count")
        .agg(
            F.count("*").alias("people"),
            person_days.alias("person_days"),
            infections.alias("infections"),
            (infections * DAYS_PER_100_YEARS / person_days).alias("rate_per_100_years"),
        )
    )


def estimate_survival(study: Study) -> DataFrame:
    """Estimate Kaplan-Meier infection-free survival, with and without a shot before day 0."""
    exit_counts = (
        build_follow_up(study)
        .groupBy(
            fill_null(F.get("shot_days", 0) < 0, False).alias("vaccinated"),
            F.col("end_day").try_cast("int").alias("study_day"),
        )
        .agg(F.count("*").alias("leaving"), F.count_if("infected").alias("infections"))
    )
    window = Window.partitionBy("vaccinated")
    at_risk = F.sum("leaving").over(window.orderBy(F.desc_nulls_first("study_day")))
    conditional_survival = 1 - F.col("infections") / F.col("at_risk")
    survival = F.product(conditional_survival).over(
        window.orderBy(F.asc_nulls_last("study_day"))
    )
    return exit_counts.withColumn("at_risk", at_risk).select(
        "vaccinated",
        "study_day",
        "at_risk",
        "infections",
        (F.col("leaving") - F.col("infections")).alias("censored"),
        survival.alias("survival"),
    )


def incidence_by_dose_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-infection rates per 100 person-years, by site and number of shots received."""
    return compute_incidence(Study.read(spark, data_dir))


def time_to_infection_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return infection-free survival over time, by vaccination status before the first visit."""
    return estimate_survival(Study.read(spark, data_dir))
