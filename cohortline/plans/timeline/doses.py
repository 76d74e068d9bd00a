"""Merge the vaccination records of both feeds into one dose list per participant.

The feeds are matched many-to-many on status and vaccine, so m submitted and n accrual reports of
a dose produce m * n list entries. These duplicates matter because each takes up one position in
the timeline's bounded lookback window. They are stored as a count instead of being materialized
as rows, which keeps the cost linear in the number of reports.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import fill_null
from cohortline.functions.numbers import truncate_day
from cohortline.operators.groups import Groups
from cohortline.operators.skew import get_heavy_row_limit
from cohortline.plans.per_participant import DOSE_TABLES, run_per_participant
from cohortline.plans.timeline.records import (
    DOSE,
    dose_records,
    gather,
    is_kind,
    visit_records,
)
from cohortline.sources.study import Study
from cohortline.vocabulary import ACCRUAL, SUBMITTED, UNKNOWN_DAY

DOSE_LIST_TABLES = ("submitted_visits", *DOSE_TABLES)

# Key columns used to match reports of the same dose.
DOSE_MATCH_COLUMNS = ("dose_status", "vaccine_type")

# This many reports can expand to about four million list entries.
_MAX_DOSE_REPORTS_PER_TASK = 4_000


def count_list_entries(records: DataFrame, people: Groups) -> DataFrame:
    """Add ``entries`` (a record's number of dose list entries, null if none) and ``dose_source``.

    Only participants with a submitted visit and a submitted dose have a dose list. An entry uses
    the submitted day, falling back to the accrual day. A dated submitted report therefore counts
    all its matches, while an accrual report counts only matches with undated submitted reports.
    """
    is_submitted_dose = is_kind(DOSE, SUBMITTED)
    is_accrual_dose = is_kind(DOSE, ACCRUAL)
    is_dated = F.col("study_day").isNotNull()
    records_with_counts = people.totals(
        records,
        within=DOSE_MATCH_COLUMNS,
        submitted_reports=F.count_if(is_submitted_dose),
        undated_reports=F.count_if(is_submitted_dose & ~is_dated),
        accrual_reports=F.count_if(is_accrual_dose),
    )
    is_matched = (F.col("submitted_reports") > 0) & (F.col("accrual_reports") > 0)
    entry_count = (
        F.when(~is_matched, 1)
        .when(is_accrual_dose, F.col("undated_reports"))
        .when(is_dated, F.col("accrual_reports"))
    )
    has_dose_list = F.col("has_submitted_visit") & F.col("has_submitted_dose")
    return records_with_counts.select(
        *records.columns,
        F.when(is_kind(DOSE) & has_dose_list & (entry_count > 0), entry_count).alias(
            "entries"
        ),
        F.when(is_matched, "both").otherwise(F.col("feed")).alias("dose_source"),
    )


def merge_dose_feeds(study: Study, people: Groups) -> DataFrame:
    """Return the merged dose list with truncated days and a duplicate count in ``entries``."""
    records = gather(
        [visit_records(study, SUBMITTED), *dose_records(study)],
        people,
        DOSE_MATCH_COLUMNS,
    )
    doses = count_list_entries(records, people).filter(F.col("entries").isNotNull())
    return doses.select(
        "participant_id",
        "dose_status",
        "vaccine_type",
        fill_null(truncate_day("study_day"), UNKNOWN_DAY).alias("study_day"),
        "dose_source",
        "entries",
    )


def expand_dose_entries(study: Study, people: Groups) -> DataFrame:
    """Explode the dose list into one row per entry."""
    return people.repeat(merge_dose_feeds(study, people), "entries").drop(
        "entries", "copy_number"
    )


def get_dose_list_row_limit(spark: SparkSession) -> int:
    """Return the skew threshold for plans that explode the dose list, which grows quadratically."""
    return min(get_heavy_row_limit(spark), _MAX_DOSE_REPORTS_PER_TASK)


def build_dose_list(study: Study) -> DataFrame:
    """Return every participant's reconciled doses, one row per entry."""
    row_limit = get_dose_list_row_limit(study.submitted_doses.sparkSession)
    return run_per_participant(study, expand_dose_entries, DOSE_LIST_TABLES, row_limit)


def reconcile_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both feeds into one dose list per participant, preferring the submitted day."""
    return build_dose_list(Study.read(spark, data_dir))
