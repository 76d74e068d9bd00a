"""Match infection tests to each participant's submitted visits and merged doses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import fill_null
from cohortline.functions.records import classify_test
from cohortline.operators.groups import Groups
from cohortline.operators.ordered import (
    WindowCalculation,
    SortedGroups,
    following,
    previous,
)
from cohortline.plans.per_participant import DOSE_TABLES, run_per_participant
from cohortline.plans.timeline.doses import DOSE_MATCH_COLUMNS
from cohortline.plans.timeline.events import (
    dose_state,
    order_events,
    visit_index,
    with_last_dose,
)
from cohortline.plans.timeline.records import (
    DOSE,
    TEST,
    VISIT,
    dose_records,
    feed_records,
    gather,
    infection_test_records,
    is_kind,
)
from cohortline.plans.timeline.visits import index_visits
from cohortline.sources.study import Study
from cohortline.vocabulary import (
    NO_TEST,
    NOT_APPLICABLE,
    SUBMITTED,
    UNKNOWN_DAY,
    UNVACCINATED,
)

INFECTION_TEST_TABLES = ("submitted_visits", "test_reports")


def assign_tests(study: Study, people: Groups) -> DataFrame:
    """Return each dated test with its result label and assigned submitted visit."""
    records = index_visits(gather(_get_visit_and_test_records(study), people), people)
    day = F.coalesce("study_day", F.when(is_kind(VISIT), UNKNOWN_DAY))
    history = people.sort(records, [day.asc_nulls_last(), is_kind(TEST), "visit_index"])
    tests = _with_assigned_visit(history, F.col("visit_index")).filter(is_kind(TEST))
    return tests.select(
        "participant_id",
        F.col("assigned").alias("visit_index"),
        F.col("study_day").alias("test_day"),
        "test_status",
        classify_test().alias("test_result"),
    )


def match_tests_to_prior_doses(study: Study, people: Groups) -> DataFrame:
    """Return submitted visits and their assigned tests, with the dose preceding each test.

    Days are always counted from the last dose on or before the test. That dose's status is used
    only if there is no later dose; mid-course, the study reports the assigned visit's status.
    """
    records = gather(
        _get_visit_and_test_records(study) + dose_records(study),
        people,
        DOSE_MATCH_COLUMNS,
    )
    history = with_last_dose(order_events(records, people))
    dose = F.when(is_kind(DOSE), F.struct("study_day", "dose_status"))
    visit = F.struct(
        visit_index().alias("visit_index"),
        dose_state()["dose_status"].alias("dose_status"),
    )
    assigned_events = _with_assigned_visit(
        history, visit, dose_before=previous(dose), dose_after=following(dose)
    )
    previous_dose = (
        F.when(F.isnull("dose_before") | F.isnull("study_day"), UNVACCINATED)
        .when(F.isnull("dose_after"), F.col("dose_before.dose_status"))
        .otherwise(F.col("assigned.dose_status"))
    )
    # The accrual history has no visits here. Filtering on feed lets Spark prune it before the sort.
    return assigned_events.filter((F.col("feed") == SUBMITTED) & ~is_kind(DOSE)).select(
        "participant_id",
        "assigned.visit_index",
        "event_kind",
        "visit_id",
        F.col("study_day").alias("test_day"),
        "test_status",
        previous_dose.alias("previous_dose"),
        (F.col("study_day") - fill_null("dose_before.study_day", 0)).alias(
            "days_since_dose"
        ),
    )


def summarize_tests_by_visit(study: Study, people: Groups) -> DataFrame:
    """Return each submitted visit's latest test result and the dose preceding its latest test.

    These can come from different tests, as a null result does not overwrite an earlier one.
    """
    sort_key = F.struct("test_day", "test_status")
    dose = F.struct("days_since_dose", "previous_dose")
    result = classify_test()
    visits = (
        match_tests_to_prior_doses(study, people)
        .groupBy("participant_id", "visit_index")
        .agg(
            F.max("visit_id").alias("visit_id"),
            F.max_by(result, F.when(result.isNotNull(), sort_key)).alias("test_result"),
            F.max_by(dose, F.when(is_kind(TEST), sort_key)).alias("last_test"),
        )
    )
    is_untested = F.col("last_test").isNull()
    previous_dose = F.when(is_untested, NOT_APPLICABLE).otherwise(
        F.col("last_test.previous_dose")
    )
    return visits.select(
        "participant_id",
        "visit_index",
        "visit_id",
        fill_null("test_result", NO_TEST).alias("test_result"),
        "last_test.days_since_dose",
        previous_dose.alias("previous_dose"),
    )


def _get_visit_and_test_records(study: Study) -> list[DataFrame]:
    return [*feed_records(study, SUBMITTED), infection_test_records(study)]


def _with_assigned_visit(
    history: SortedGroups, visit_value: Column, **extra_window_cols: WindowCalculation
) -> DataFrame:
    """Add ``assigned``: ``visit_value`` from the current, next or last visit, in that priority.

    Participants without a visit are dropped. ``extra_window_cols`` are computed in the same pass.
    """
    visit = F.when(is_kind(VISIT), visit_value)
    history = history.add(
        visit_before=previous(visit), visit_after=following(visit), **extra_window_cols
    )
    assigned_visit = F.coalesce(visit, "visit_after", "visit_before")
    return history.rows.withColumn("assigned", assigned_visit).filter(
        F.col("assigned").isNotNull()
    )


def build_test_timeline(study: Study) -> DataFrame:
    """Return one row per submitted visit, with its latest test and the dose before that test."""
    return run_per_participant(
        study, summarize_tests_by_visit, INFECTION_TEST_TABLES + DOSE_TABLES
    )


def assign_tests_to_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each dated test and assign it to the participant's next submitted visit."""
    return run_per_participant(
        Study.read(spark, data_dir), assign_tests, INFECTION_TEST_TABLES
    )


def dose_before_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dose preceding each infection test and the days since that dose."""
    study = Study.read(spark, data_dir)
    events = run_per_participant(
        study, match_tests_to_prior_doses, INFECTION_TEST_TABLES + DOSE_TABLES
    )
    return events.filter(is_kind(TEST)).drop("event_kind", "visit_id", "test_status")


def visit_test_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submitted visit's latest test result, its prior dose and the days between."""
    return build_test_timeline(Study.read(spark, data_dir))
