"""Index the visits of each feed and pair the two feeds by visit index."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import first_matching_label
from cohortline.functions.numbers import truncate_day
from cohortline.operators.frames import union_by_name
from cohortline.operators.groups import Groups
from cohortline.operators.ordered import running_sum
from cohortline.plans.per_participant import VISIT_TABLES, run_per_participant
from cohortline.plans.timeline.records import VISIT, feed_records, gather, is_kind
from cohortline.sources.study import Study
from cohortline.vocabulary import ACCRUAL, SUBMITTED

SAME_DAY_ORDER = ("visit_number", "visit_id", "cohort")


def index_visits(records: DataFrame, people: Groups) -> DataFrame:
    """Add ``visit_index``, a running visit count per participant and feed by day, nulls last."""
    sort_order = [F.asc_nulls_last(name) for name in ("study_day", *SAME_DAY_ORDER)]
    history = people.sort(records, sort_order, within=["feed"])
    indexed_records = history.add(
        visit_index=running_sum(is_kind(VISIT).cast("int"))
    ).rows
    return indexed_records.withColumn("visit_index", F.col("visit_index").cast("int"))


def number_visits(
    study: Study,
    people: Groups,
    by_number: Mapping[str, Column] | None = None,
    **facts: Column,
) -> DataFrame:
    """Return the visits of both feeds, indexed separately for each feed.

    ``facts`` are per-participant aggregates passed to ``gather``. ``by_number`` holds additional
    aggregates computed per participant and visit number.
    """
    group_cols = ["visit_number"] if by_number else []
    visits = gather(
        feed_records(study, SUBMITTED, ACCRUAL), people, group_cols, **facts
    )
    if by_number:
        visits = people.totals(visits, group_cols, **by_number)
    return index_visits(
        visits.withColumn("study_day", truncate_day("study_day")), people
    )


def pair_feeds(visits: DataFrame, *columns: str) -> DataFrame:
    """Pivot to one row per participant and visit index, with a struct of ``columns`` per feed.

    The structs are named ``submitted`` and ``accrual``, and are null if the feed has no such visit.
    Visits are paired by index, not date, so a visit missing from one feed shifts all later pairs.
    """
    feed_structs = [
        F.first(
            F.when(F.col("feed") == feed, F.struct(*columns)), ignorenulls=True
        ).alias(feed)
        for feed in (SUBMITTED, ACCRUAL)
    ]
    return visits.groupBy("participant_id", "visit_index").agg(*feed_structs)


def is_submitted() -> Column:
    """Check whether a pair has a submitted visit with a non-null visit number."""
    return F.col("submitted.visit_number").isNotNull()


def from_preferred_feed(column: str) -> Column:
    """Return the submitted value (even if null) when ``is_submitted``, else the accrual value."""
    return F.when(is_submitted(), F.col(SUBMITTED)[column]).otherwise(
        F.col(ACCRUAL)[column]
    )


def compute_feed_coverage(study: Study) -> DataFrame:
    """Return visit counts and feed coverage per participant in any master list or visit table."""
    tables = (
        "participants",
        "submitted_visits",
        "accrual_participants",
        "accrual_visits",
    )
    participant_sources = union_by_name(
        study.table(name).select("participant_id", F.lit(name).alias("source"))
        for name in tables
    )
    row_counts = {name: F.count_if(F.col("source") == name) for name in tables}
    in_submitted = (row_counts["participants"] > 0) & (
        row_counts["submitted_visits"] > 0
    )
    in_accrual = (row_counts["accrual_participants"] > 0) & (
        row_counts["accrual_visits"] > 0
    )
    coverage = {
        "both": in_submitted & in_accrual,
        SUBMITTED: in_submitted,
        ACCRUAL: in_accrual,
    }
    return (
        participant_sources.dropna()
        .groupBy("participant_id")
        .agg(
            row_counts["submitted_visits"].alias("submitted_rows"),
            row_counts["accrual_visits"].alias("accrual_rows"),
            first_matching_label(coverage, default="none").alias("coverage"),
        )
    )


def numbered_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both feeds' visits, indexed per participant, with days since the first visit."""
    visits = run_per_participant(
        Study.read(spark, data_dir), number_visits, VISIT_TABLES
    )
    return visits.select(
        "participant_id",
        "feed",
        "visit_index",
        "visit_id",
        "visit_number",
        "study_day",
        "cohort",
    )


def align_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each participant's nth submitted visit with their nth accrual visit."""
    columns = ("visit_number", "study_day", "cohort")

    def pair_visits(study: Study, people: Groups) -> DataFrame:
        return pair_feeds(number_visits(study, people), "visit_id", *columns)

    paired_visits = run_per_participant(
        Study.read(spark, data_dir), pair_visits, VISIT_TABLES
    )
    feed_cols = [
        F.col(feed)[name].alias(f"{feed}_{name}")
        for feed in (SUBMITTED, ACCRUAL)
        for name in columns
    ]
    return paired_visits.select(
        "participant_id", "visit_index", "submitted.visit_id", *feed_cols
    )


def participant_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all participants in either feed and which feeds, if any, supply their timeline."""
    return compute_feed_coverage(Study.read(spark, data_dir))
