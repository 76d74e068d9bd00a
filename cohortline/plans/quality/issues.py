"""Data-quality issues that prevent the refresh from fully using a participant's data.

Each table contributes boolean flags per participant. A single aggregation combines them, and every
issue is a predicate on the flags, so the report needs no join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import explode_matching_labels
from cohortline.functions.numbers import is_numeric, is_invalid_number
from cohortline.functions.text import extract_participant_id
from cohortline.operators.frames import union_by_name
from cohortline.plans.samples.planned import has_unparseable_plan
from cohortline.sources.schemas import DATA_ISSUES
from cohortline.sources.store import Store
from cohortline.sources.study import Study


def find_issues(study: Study) -> DataFrame:
    """Return one row per participant and issue."""
    issue_conditions = {
        "missing_anchor": _lacks_anchor(),
        "bad_number": F.col("has_bad_number"),
        "null_test_status": F.col("has_test_without_status"),
        "test_without_visit": F.col("has_dated_test") & ~_in_submitted_feed(),
        "doses_without_visits": (
            F.col("has_accrual_dose") & _in_submitted_feed() & ~_in_accrual_feed()
        ),
        "duplicate_accrual_visit": F.col("repeats_a_visit_number"),
    }
    flags = _aggregate_flags(_build_feed_flags(study) + _build_value_flags(study))
    return flags.select(
        "participant_id", explode_matching_labels(issue_conditions).alias("issue")
    )


def find_missing_anchors(study: Study) -> DataFrame:
    """Return timeline participants whose event dates fall back to the default anchor."""
    return (
        _aggregate_flags(_build_feed_flags(study))
        .filter(_lacks_anchor())
        .select("participant_id")
    )


def _build_feed_flags(study: Study) -> list[DataFrame]:
    present = F.lit(True)
    has_date = F.col("anchor_date").isNotNull()
    return [
        _select_flags(
            study.participants, in_submitted_list=present, has_submitted_anchor=has_date
        ),
        _select_flags(
            study.accrual_participants,
            in_accrual_list=present,
            has_accrual_anchor=has_date,
        ),
        _select_flags(study.submitted_visits, has_submitted_visit=present),
        _select_flags(study.accrual_visits, has_accrual_visit=present),
    ]


def _build_value_flags(study: Study) -> list[DataFrame]:
    reported_visits = study.accrual_visits.groupBy(
        "participant_id", "visit_number"
    ).agg(
        F.count("*").alias("reports"),
        F.bool_or(has_unparseable_plan()).alias("unreadable"),
    )
    tests = study.test_reports.withColumn(
        "participant_id", extract_participant_id("visit_id")
    )
    return [
        _select_flags(
            reported_visits,
            repeats_a_visit_number=F.col("reports") > 1,
            has_bad_number=F.col("unreadable"),
        ),
        _select_flags(
            study.accrual_doses,
            has_accrual_dose=F.lit(True),
            has_bad_number=is_invalid_number("study_day_text"),
        ),
        _select_flags(
            tests,
            has_dated_test=is_numeric("raw_day_text"),
            has_test_without_status=is_numeric("raw_day_text")
            & F.col("test_status").isNull(),
            has_bad_number=is_invalid_number("raw_day_text"),
        ),
    ]


def _select_flags(rows: DataFrame, **flags: Column) -> DataFrame:
    return rows.select(
        "participant_id", *[flag.alias(name) for name, flag in flags.items()]
    )


def _aggregate_flags(dfs: list[DataFrame]) -> DataFrame:
    """Return one row per participant, with each flag true if it is true on any of their rows.

    The flags are packed into a single bitmask to keep the aggregated and shuffled rows small.
    """
    flag_names = dict.fromkeys(name for df in dfs for name in df.columns[1:])
    bits = {name: 1 << index for index, name in enumerate(flag_names)}

    def pack_flags(df: DataFrame) -> DataFrame:
        bitmask = sum(
            F.when(F.col(name), bits[name]).otherwise(0) for name in df.columns[1:]
        )
        return _select_flags(df, held=bitmask)

    packed = union_by_name(map(pack_flags, dfs)).filter(
        F.col("participant_id").isNotNull()
    )
    participant_masks = packed.groupBy("participant_id").agg(
        F.bit_or("held").alias("held")
    )
    flags = {name: F.col("held").bitwiseAND(bit) != 0 for name, bit in bits.items()}
    return _select_flags(participant_masks, **flags)


def _in_submitted_feed() -> Column:
    return F.col("in_submitted_list") & F.col("has_submitted_visit")


def _in_accrual_feed() -> Column:
    return F.col("in_accrual_list") & F.col("has_accrual_visit")


def _lacks_anchor() -> Column:
    has_submitted_anchor = _in_submitted_feed() & F.col("has_submitted_anchor")
    has_anchor = F.col("has_accrual_anchor") | has_submitted_anchor
    return (_in_submitted_feed() | _in_accrual_feed()) & ~has_anchor


def data_issue_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write and return the issues that keep the refresh from fully using a participant's data."""
    return Store(spark, store_dir).publish(
        DATA_ISSUES, find_issues(Study.read(spark, data_dir))
    )
