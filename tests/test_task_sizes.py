"""Tests that per-participant task counts scale with input rows, not the shuffle partition count."""

import pytest
from pyspark.sql import functions as F

from cohortline import Study, queries
from cohortline.operators.skew import HEAVY_ROWS_SETTING, TASK_ROWS_SETTING, run_per_key
from cohortline.plans.per_participant import find_heavy_participants
from cohortline.sources.staging import load_delivery, read_staged_study
from tests.support.task_sizes import assert_participant_partitions_scale

QUERIES = [
    "feed_visit_drift",
    "visit_test_timeline",
    "dose_state_transitions",
    "visit_vaccination_timeline",
    "research_data_release",
    "sample_availability_cube",
    "upsert_visit_timeline",
    "resume_stopped_refresh",
    "study_refresh_run",
    "dose_before_test",
    "participant_event_order",
    "timeline_change_log",
    "shots_hidden_by_look_back",
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_partitions_scale_with_row_count(spark, study_dir, configure, name):
    assert_participant_partitions_scale(
        spark, getattr(queries, name), study_dir, configure
    )


@pytest.mark.parametrize("count", [20_000, 80_000])
def test_partition_size_stays_bounded_as_table_grows(spark, configure, count):
    configure(TASK_ROWS_SETTING, 1_000)
    configure(HEAVY_ROWS_SETTING, 2_000)
    input_df = spark.range(count).select(F.expr("id DIV 4").alias("key"))
    totals_df = run_per_key(
        "key", [input_df], lambda df, groups: groups.totals(df, size=F.count("*"))
    )
    sizes = dict(
        totals_df.groupBy(F.spark_partition_id()).agg(F.sum("size") / 4).collect()
    ).values()
    assert sum(sizes) == count and max(sizes) < 1_500


def test_staged_study_derives_task_count_from_row_counts(
    spark, store, study_dir, configure
):
    study = Study.read(
        spark, study_dir(submitted_doses=[(f"p{n}",) for n in range(100)])
    )
    load_delivery({"submitted_doses": study.submitted_doses}, store, 1)
    configure(TASK_ROWS_SETTING, 5)
    heavy_keys = find_heavy_participants(read_staged_study(store), ["submitted_doses"])
    assert heavy_keys.keys is None and 20 <= heavy_keys.ordinary_tasks < 28
