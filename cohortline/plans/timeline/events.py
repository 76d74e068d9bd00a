"""Build each participant's ordered visit and dose history, and the dose state at each visit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import fill_null
from cohortline.functions.numbers import truncate_day
from cohortline.functions.records import is_placeholder, is_shot
from cohortline.operators.groups import Groups
from cohortline.operators.ordered import SortedGroups, group_sum, previous, running_sum
from cohortline.plans.per_participant import (
    DOSE_TABLES,
    VISIT_TABLES,
    run_per_participant,
)
from cohortline.plans.timeline.doses import (
    DOSE_MATCH_COLUMNS,
    count_list_entries,
    get_dose_list_row_limit,
)
from cohortline.plans.timeline.records import (
    DOSE,
    TEST,
    VISIT,
    dose_records,
    feed_records,
    gather,
    is_kind,
)
from cohortline.plans.timeline.visits import SAME_DAY_ORDER
from cohortline.sources.study import Study
from cohortline.vocabulary import (
    ACCRUAL,
    NO_VACCINATION_DATA,
    NOT_APPLICABLE,
    SUBMITTED,
    UNKNOWN_DAY,
    UNVACCINATED,
)

EVENT_TABLES = (*VISIT_TABLES, *DOSE_TABLES)


def assign_to_histories(records: DataFrame, people: Groups) -> DataFrame:
    """Convert ``gather`` output to per-feed history events, each occupying ``copies`` positions.

    The accrual history uses its own doses and the submitted history uses the merged dose list, so
    an accrual dose can appear in both. Undated visits and doses get the ``UNKNOWN_DAY`` sentinel.
    """
    is_list_entry = F.col("for_list")
    default_copies = F.when(is_kind(TEST), 0).when(~is_kind(DOSE, SUBMITTED), 1)
    day = F.when(is_list_entry, truncate_day("study_day")).otherwise(F.col("study_day"))
    events = (
        count_list_entries(records, people)
        .withColumn("for_list", F.explode(F.lit([False, True])))
        .withColumn(
            "copies", F.when(is_list_entry, F.col("entries")).otherwise(default_copies)
        )
    )
    event_cols = {
        "feed": F.when(is_list_entry, SUBMITTED).otherwise(F.col("feed")),
        "study_day": F.coalesce(day, F.when(~is_kind(TEST), UNKNOWN_DAY)),
        "is_undated": F.isnull("study_day"),
        "shown_status": F.when(
            ~is_kind(TEST), fill_null("dose_status", NOT_APPLICABLE)
        ),
    }
    cols_to_drop = (
        "for_list",
        "entries",
        "dose_source",
        "serum_plan_text",
        "pbmc_plan_text",
    )
    return (
        events.filter(F.col("copies").isNotNull())
        .withColumns(event_cols)
        .drop(*cols_to_drop)
    )


def order_events(records: DataFrame, people: Groups) -> SortedGroups:
    """Sort ``gather`` output into histories, adding each event's ``position`` and visit counts.

    Within a day, events sort by status descending, with visits sorting as "N/A". A visit therefore
    follows a same-day "Unvaccinated" record but precedes a same-day shot. Tests sort last within
    their day. An event with multiple copies gets the position of its last copy.
    """
    sort_order = [
        F.asc_nulls_last("study_day"),
        F.desc_nulls_last("shown_status"),
        F.desc("event_kind"),
        *map(
            F.asc_nulls_last,
            ("vaccine_type", "dose_status", "is_undated", *SAME_DAY_ORDER),
        ),
    ]
    visit_flag = is_kind(VISIT).cast("int")
    undated_visit_flag = visit_flag * F.col("is_undated").cast("int")
    return people.sort(
        assign_to_histories(records, people), sort_order, within=["feed"]
    ).add(
        position=running_sum("copies"),
        visits_so_far=running_sum(visit_flag),
        undated_so_far=running_sum(undated_visit_flag),
        visit_count=group_sum(visit_flag),
        undated_count=group_sum(undated_visit_flag),
    )


def visit_index() -> Column:
    """Derive a visit's index from its history. Undated visits sort first but are indexed last."""
    dated_count = F.col("visit_count") - F.col("undated_count")
    dated_index = F.col("visits_so_far") - F.col("undated_so_far")
    undated_index = dated_count + F.col("undated_so_far")
    return F.when(F.col("is_undated"), undated_index).otherwise(dated_index).cast("int")


def with_last_dose(history: SortedGroups) -> SortedGroups:
    """Add ``last_dose``, the most recent preceding dose that is not a placeholder."""
    dose = F.struct("position", "study_day", "shown_status", "vaccine_type")
    return history.add(
        last_dose=previous(F.when(is_kind(DOSE) & ~is_placeholder(), dose))
    )


def dose_state() -> dict[str, Column]:
    """Return a visit's dose state columns, derived from ``last_dose``.

    The study limits the lookback window to as many positions as the participant has visits. If no
    dose is found and the window reaches the start of the history, the status is
    ``NO_VACCINATION_DATA``. If it stops short, the status is ``NOT_APPLICABLE`` and the days are 0.
    """
    last_dose = F.col("last_dose")
    in_lookback = F.col("position") - last_dose["position"] <= F.col("visit_count")
    covers_full_history = F.col("position") <= F.col("visit_count")
    is_vaccinated = in_lookback & (last_dose["shown_status"] != UNVACCINATED)
    is_resolved = fill_null(in_lookback, False) | covers_full_history
    days_since_dose = truncate_day(F.col("study_day") - last_dose["study_day"])
    return {
        "dose_status": F.when(in_lookback, last_dose["shown_status"])
        .when(covers_full_history, NO_VACCINATION_DATA)
        .otherwise(NOT_APPLICABLE),
        "vaccine_type": F.when(is_vaccinated, last_dose["vaccine_type"]).when(
            is_resolved, NOT_APPLICABLE
        ),
        "days_since_dose": F.when(is_vaccinated, days_since_dose).when(~is_resolved, 0),
    }


def visits_with_dose_state(study: Study, people: Groups) -> DataFrame:
    """Return the indexed visits of both feeds with their dose state and repaired cohort."""
    history = with_last_dose(_both_histories(study, people))
    return history.rows.filter(is_kind(VISIT)).select(
        "participant_id",
        "feed",
        visit_index().alias("visit_index"),
        truncate_day("study_day").alias("study_day"),
        *[column.alias(name) for name, column in dose_state().items()],
        "visit_id",
        "visit_number",
        "repaired_cohort",
    )


def find_hidden_shots(study: Study, people: Groups) -> DataFrame:
    """Return visits that show no dose because the preceding shot is outside the lookback window."""
    history = with_last_dose(_both_histories(study, people)).rows
    dose_distance = F.col("position") - F.col("last_dose.position")
    outside_lookback = history.filter(
        is_kind(VISIT) & (dose_distance > F.col("visit_count"))
    ).select(
        "participant_id",
        "feed",
        visit_index().alias("visit_index"),
        F.col("last_dose.shown_status").alias("dose_status"),
        "last_dose.vaccine_type",
        truncate_day(F.col("study_day") - F.col("last_dose.study_day")).alias(
            "days_since_dose"
        ),
        dose_distance.alias("steps_back"),
        F.col("visit_count").alias("steps_allowed"),
    )
    return outside_lookback.filter(is_shot())


def list_events(study: Study, people: Groups) -> DataFrame:
    """Return one row per position for each history that contains at least one visit."""
    history = _both_histories(study, people).rows
    position = F.col("position") - F.col("copies") + F.col("copy_number")
    return people.repeat(history.filter(F.col("visit_count") > 0), "copies").select(
        "participant_id",
        "feed",
        position.cast("int").alias("event_position"),
        "event_kind",
        "study_day",
        F.when(is_kind(VISIT), visit_index()).alias("visit_index"),
        F.col("shown_status").alias("dose_status"),
        "vaccine_type",
    )


def _both_histories(study: Study, people: Groups) -> SortedGroups:
    record_dfs = feed_records(study, SUBMITTED, ACCRUAL) + dose_records(study)
    return order_events(gather(record_dfs, people, DOSE_MATCH_COLUMNS), people)


def build_event_order(study: Study) -> DataFrame:
    """Return every participant's visits and doses with their positions in each feed's history."""
    row_limit = get_dose_list_row_limit(study.submitted_doses.sparkSession)
    return run_per_participant(study, list_events, EVENT_TABLES, row_limit)


def participant_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave each participant's visits and doses into one ordered history per feed."""
    return build_event_order(Study.read(spark, data_dir))


def visit_dose_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent prior dose and the days since it for each visit in each feed."""
    visits = run_per_participant(
        Study.read(spark, data_dir), visits_with_dose_state, EVENT_TABLES
    )
    return visits.drop("visit_id", "visit_number", "repaired_cohort")


def shots_hidden_by_look_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits whose preceding shot is outside the lookback window, along with that shot."""
    return run_per_participant(
        Study.read(spark, data_dir), find_hidden_shots, EVENT_TABLES
    )
