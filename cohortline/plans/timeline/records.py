"""Normalize the source tables into one set of participant records aligned by study day.

The timeline reads up to seven tables but only combines rows of the same participant. The tables
are therefore unioned instead of joined: every row is shuffled once, and all later steps are
windows and aggregations that reuse that partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.columns import ColumnOrName, as_column
from cohortline.functions.numbers import parse_number
from cohortline.functions.records import is_placeholder, is_void_dose, has_cohort
from cohortline.functions.text import extract_participant_id
from cohortline.operators.frames import union_by_name
from cohortline.operators.groups import Groups
from cohortline.sources.study import Study
from cohortline.vocabulary import ACCRUAL, SUBMITTED

# Values of ``event_kind``. A listing is a participant's row in a feed's master list.
LISTING = "listing"
VISIT = "visit"
DOSE = "dose"
TEST = "test"


def is_kind(event_kind: str, feed: str | None = None) -> Column:
    """Check whether a record matches ``event_kind`` and, if given, ``feed``."""
    matches_kind = F.col("event_kind") == event_kind
    return matches_kind & (F.col("feed") == feed) if feed else matches_kind


def get_valid_doses(study: Study) -> DataFrame:
    """Return the submitted doses, excluding voided rows and placeholders."""
    return study.submitted_doses.filter(~is_void_dose() & ~is_placeholder())


def get_dated_tests(study: Study) -> DataFrame:
    """Return test reports with a participant id and a parseable ``raw_day`` (not truncated).

    The visit id is used only to extract the participant id; the visit itself need not exist.
    """
    tests = study.test_reports.select(
        extract_participant_id("visit_id").alias("participant_id"),
        parse_number("raw_day_text").alias("raw_day"),
        "test_status",
        "breakthrough",
    )
    return tests.dropna(subset=["participant_id", "raw_day"])


def listing_records(study: Study, feed: str) -> DataFrame:
    """Return a feed's participant master list as listing records."""
    participants = (
        study.participants if feed == SUBMITTED else study.accrual_participants
    )
    return _to_records(participants, feed, LISTING, F.lit(None), "anchor_date")


def visit_records(study: Study, feed: str) -> DataFrame:
    """Return a feed's visit records, including duplicates."""
    if feed == SUBMITTED:
        extra_cols = ("visit_id", "visit_number", "cohort")
        return _to_records(study.submitted_visits, feed, VISIT, "raw_day", *extra_cols)
    extra_cols = ("visit_number", "cohort", "serum_plan_text", "pbmc_plan_text")
    return _to_records(study.accrual_visits, feed, VISIT, "study_day", *extra_cols)


def feed_records(study: Study, *feeds: str) -> list[DataFrame]:
    """Return the visit and listing records for the given feeds."""
    return [
        get_records(study, feed)
        for feed in feeds
        for get_records in (visit_records, listing_records)
    ]


def dose_records(study: Study) -> list[DataFrame]:
    """Return records for the valid submitted doses and all accrual doses."""
    extra_cols = ("dose_status", "vaccine_type")
    return [
        _to_records(get_valid_doses(study), SUBMITTED, DOSE, "raw_day", *extra_cols),
        _to_records(
            study.accrual_doses,
            ACCRUAL,
            DOSE,
            parse_number("study_day_text"),
            *extra_cols,
        ),
    ]


def infection_test_records(study: Study) -> DataFrame:
    """Return the dated tests as records of the submitted feed."""
    return _to_records(
        get_dated_tests(study), SUBMITTED, TEST, "raw_day", "test_status"
    )


def gather(
    record_dfs: list[DataFrame],
    people: Groups,
    presort_cols: Sequence[str] = (),
    **extra_aggs: Column
) -> DataFrame:
    """Union the records, group them by participant and add ``study_day``.

    Visits are kept only if the participant is in that feed's master list; listing rows are dropped.
    Offsets and cohorts are recomputed with the master-data repair rules, so stale stored values
    are harmless: ``repaired_cohort`` is the corrected cohort of a submitted visit.
    ``extra_aggs`` are additional per-participant aggregates, added to every record.
    Pass the next aggregation's grouping columns as ``presort_cols`` to avoid an extra sort.
    """
    is_submitted_visit = is_kind(VISIT, SUBMITTED)
    cohort_report = F.when(
        is_kind(VISIT, ACCRUAL) & has_cohort(), F.struct("visit_number", "cohort")
    )
    records = people.totals(
        people.arrange(
            union_by_name(record_dfs).filter(F.col("participant_id").isNotNull()),
            presort_cols,
        ),
        offset_value=F.min(F.when(is_submitted_visit, F.col("day"))),
        latest_report=F.max(cohort_report),
        in_submitted_list=F.bool_or(is_kind(LISTING, SUBMITTED)),
        in_accrual_list=F.bool_or(is_kind(LISTING, ACCRUAL)),
        has_submitted_visit=F.bool_or(is_submitted_visit),
        has_submitted_dose=F.bool_or(is_kind(DOSE, SUBMITTED)),
        **extra_aggs,
    )

    def select_by_feed(submitted_value: Column, accrual_col: str) -> Column:
        return F.when(F.col("feed") == SUBMITTED, submitted_value).otherwise(
            F.col(accrual_col)
        )

    in_master_list = select_by_feed(F.col("in_submitted_list"), "in_accrual_list")
    repaired_cols = {
        "study_day": select_by_feed(F.col("day") - F.col("offset_value"), "day"),
        "repaired_cohort": select_by_feed(
            F.coalesce("latest_report.cohort", "cohort"), "cohort"
        ),
    }
    cols_to_drop = (
        "day",
        "offset_value",
        "latest_report",
        "in_submitted_list",
        "in_accrual_list",
    )
    valid_records = records.filter(
        ~is_kind(LISTING) & (in_master_list | ~is_kind(VISIT))
    )
    return valid_records.withColumns(repaired_cols).drop("anchor_date", *cols_to_drop)


def _to_records(
    df: DataFrame, feed: str, event_kind: str, day: ColumnOrName, *extra_cols: str
) -> DataFrame:
    """Project a source table to the common record schema, plus ``extra_cols``.

    ``day`` is a raw day in the submitted feed and a study day in the accrual feed.
    """
    return df.select(
        "participant_id",
        F.lit(feed).alias("feed"),
        F.lit(event_kind).alias("event_kind"),
        as_column(day).cast("double").alias("day"),
        *extra_cols,
    )
