"""Case-control matching of infected and uninfected participants by site and enrolment date.

Participants with the same site and anchor date are interchangeable. Matching therefore runs on
daily counts, whose size is bounded by the date range, and is then joined to individuals by rank.
"""

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.records import is_negative_test, is_positive_test
from cohortline.functions.text import extract_participant_id, extract_site_code
from cohortline.operators.copies import repeat_rows
from cohortline.operators.groups import Groups
from cohortline.operators.ordered import row_number
from cohortline.operators.skew import run_per_key
from cohortline.parallel import register_pickle_by_value
from cohortline.plans.master_data.anchors import get_known_anchors
from cohortline.sources.scratch import materialize
from cohortline.sources.study import Study

MAX_DAYS_APART = 28

_BLOCK_COLUMNS = {
    "site": "string",
    "case_day": "int",
    "control_day": "int",
    "cases_before": "bigint",
    "controls_before": "bigint",
    "pairs": "bigint",
}

register_pickle_by_value(__name__)


def find_candidates(study: Study) -> DataFrame:
    """Return participants with an anchor date and a test result. Any positive test marks a case."""
    tested = (
        study.test_reports.where(is_positive_test() | is_negative_test())
        .groupBy(extract_participant_id("visit_id").alias("participant_id"))
        .agg(F.bool_or(is_positive_test()).alias("is_case"))
    )
    return tested.join(get_known_anchors(study), "participant_id").select(
        "participant_id",
        extract_site_code("participant_id").alias("site"),
        F.unix_date("anchor_date").alias("day"),
        "is_case",
    )


def match_daily_counts(site_counts: pd.DataFrame) -> pd.DataFrame:
    """Return the number of matched pairs per case day and control day for one site.

    Cases and controls both prefer the closest date, so greedy nearest-first matching is stable.
    """
    totals = Counter(
        dict(zip(zip(site_counts.is_case, site_counts.day), site_counts["count"]))
    )
    case_days = sorted(day for is_case, day in totals if is_case)
    matched: Counter = Counter()
    blocks = []
    for offset in sorted(range(-MAX_DAYS_APART, MAX_DAYS_APART + 1), key=abs):
        for day in case_days:
            case_key = (True, day)
            control_key = (False, day + offset)
            n_pairs = min(
                totals[case_key] - matched[case_key],
                totals[control_key] - matched[control_key],
            )
            if n_pairs:
                site = site_counts.site.iloc[0]
                blocks.append(
                    (
                        site,
                        day,
                        day + offset,
                        matched[case_key],
                        matched[control_key],
                        n_pairs,
                    )
                )
                matched.update({case_key: n_pairs, control_key: n_pairs})
    return pd.DataFrame(blocks, columns=list(_BLOCK_COLUMNS))


def match_controls(study: Study) -> DataFrame:
    """Return one row per case, with a control if one is available within ``MAX_DAYS_APART``."""

    def add_rank(df: DataFrame, strata: Groups) -> DataFrame:
        return strata.sort(df, ["participant_id"]).add(rank=row_number()).rows

    stratum_key = F.concat_ws("/", "is_case", "day", "site")
    candidates = materialize(find_candidates(study).withColumn("cell", stratum_key))
    ranked = run_per_key("cell", [candidates], add_rank)

    block_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _BLOCK_COLUMNS.items()
    )
    daily_counts = candidates.groupBy("site", "day", "is_case").count()
    blocks = daily_counts.groupBy("site").applyInPandas(
        match_daily_counts, block_schema
    )
    pairs = repeat_rows(blocks, "pairs").withColumns(
        {
            "case_rank": F.col("cases_before") + F.col("copy_number"),
            "control_rank": F.col("controls_before") + F.col("copy_number"),
        }
    )

    def select_role(role: str) -> DataFrame:
        renames = {
            "participant_id": f"{role}_id",
            "day": f"{role}_day",
            "rank": f"{role}_rank",
        }
        participants = ranked.where(F.col("is_case") == (role == "case")).select(
            "site", *renames
        )
        return participants.withColumnsRenamed(renames)

    controls = pairs.join(
        select_role("control"), ["site", "control_day", "control_rank"]
    )
    matches = select_role("case").join(
        controls, ["site", "case_day", "case_rank"], "left"
    )
    days_apart = F.abs(F.col("control_day") - F.col("case_day"))
    return matches.select(
        "case_id", "site", "control_id", days_apart.alias("days_apart")
    )


def matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each infected participant to an uninfected control for a case-control study."""
    return match_controls(Study.read(spark, data_dir))
