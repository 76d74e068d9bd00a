"""Visit-to-visit metrics: follow-up gaps, retention and dose status transitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.functions.columns import fill_null
from cohortline.functions.numbers import days_between
from cohortline.operators.groups import Groups
from cohortline.operators.ordered import group_sum, previous
from cohortline.operators.skew import run_per_key
from cohortline.plans.per_participant import VISIT_TABLES, run_per_participant
from cohortline.plans.timeline.build import resolve_cohorts, build_timeline_rows
from cohortline.plans.timeline.events import EVENT_TABLES
from cohortline.plans.timeline.visits import is_submitted, number_visits, pair_feeds
from cohortline.sources.scratch import materialize
from cohortline.sources.study import Study
from cohortline.vocabulary import NONE, UNKNOWN_DAY

MIN_INTERVALS = 3
GAP_FACTOR = 2


def compute_visit_intervals(study: Study) -> DataFrame:
    """Return one row per participant and submitted visit day, with days since the previous visit.

    Same-day visits are deduplicated first, so the date range bounds each window partition.
    """
    visit_days = (
        study.submitted_visits.select("participant_id", "raw_day").dropna().distinct()
    )
    day_window = Window.partitionBy("participant_id").orderBy("raw_day")
    return visit_days.select(
        "participant_id",
        days_between(F.first("raw_day").over(day_window), "raw_day").alias("study_day"),
        days_between(F.lag("raw_day").over(day_window), "raw_day").alias("gap_days"),
    )


def find_follow_up_gaps(study: Study) -> DataFrame:
    """Return visit intervals longer than ``GAP_FACTOR`` times the participant's median.

    Participants with fewer than ``MIN_INTERVALS`` intervals are excluded.
    """
    participant_window = Window.partitionBy("participant_id")
    intervals = compute_visit_intervals(study).withColumns(
        {
            "usual_days": F.median("gap_days").over(participant_window),
            "intervals": F.count("gap_days").over(participant_window),
        }
    )
    is_long_gap = F.col("gap_days") > GAP_FACTOR * F.col("usual_days")
    return intervals.filter(is_long_gap & (F.col("intervals") >= MIN_INTERVALS)).select(
        "participant_id",
        (F.col("study_day") - F.col("gap_days")).alias("from_day"),
        F.col("study_day").alias("to_day"),
        "gap_days",
        "usual_days",
    )


def compute_retention(study: Study) -> DataFrame:
    """Compute participant counts and retention rates by first-visit cohort and visit index."""
    visit_counts = (
        run_per_participant(study, _visits_with_first_cohort, VISIT_TABLES)
        .groupBy("cohort", "visit_index")
        .agg(
            F.count("*").alias("reached"), F.count_if("is_submitted").alias("submitted")
        )
    )
    # Cohorts can still be skewed: each has one row per visit of its most active participant.
    return run_per_key("cohort", [materialize(visit_counts)], _with_retention)


def _with_retention(counts: DataFrame, cohorts: Groups) -> DataFrame:
    reached = F.col("reached")
    ordered_counts = cohorts.sort(counts, ["visit_index"]).add(
        enrolled=group_sum(F.when(F.col("visit_index") == 1, reached)),
        reached_before=previous(reached),
    )
    return ordered_counts.rows.select(
        *counts.columns,
        (reached / F.col("enrolled")).alias("retention"),
        (reached / F.col("reached_before")).alias("step_retention"),
    )


def _visits_with_first_cohort(study: Study, people: Groups) -> DataFrame:
    paired_visits = pair_feeds(
        number_visits(study, people), "visit_number", "repaired_cohort"
    )
    paired_visits = resolve_cohorts(paired_visits, people)
    first_cohort = F.max(F.when(F.col("visit_index") == 1, F.col("cohort")))
    return people.totals(paired_visits, first_cohort=first_cohort).select(
        fill_null("first_cohort", NONE).alias("cohort"),
        "visit_index",
        is_submitted().alias("is_submitted"),
    )


def count_transitions(study: Study) -> DataFrame:
    """Return the count, share and median days of each visit-to-visit dose status transition."""
    counts = (
        run_per_participant(study, _build_transitions, EVENT_TABLES)
        .groupBy("from_status", "to_status")
        .agg(F.count("*").alias("transitions"), F.median("days").alias("median_days"))
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_status")
    )
    return counts.select(
        "from_status", "to_status", "transitions", share.alias("share"), "median_days"
    )


def _build_transitions(study: Study, people: Groups) -> DataFrame:
    status = fill_null("dose_status", NONE)
    day = F.nullif("study_day", F.lit(UNKNOWN_DAY))
    visits = people.sort(build_timeline_rows(study, people), ["visit_index"])
    lagged = visits.add(
        before=previous(F.struct(status.alias("status"), day.alias("day")))
    ).rows
    return lagged.filter(F.col("before").isNotNull()).select(
        F.col("before.status").alias("from_status"),
        status.alias("to_status"),
        days_between("before.day", day).alias("days"),
    )


def follow_up_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps far above a participant's median, which suggest missed or unsubmitted visits."""
    return find_follow_up_gaps(Study.read(spark, data_dir))


def visit_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report participant retention and submitted visit counts per cohort and visit index."""
    return compute_retention(Study.read(spark, data_dir))


def dose_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vaccination status transitions between consecutive timeline visits."""
    return count_transitions(Study.read(spark, data_dir))
