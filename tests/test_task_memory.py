"""Tests that plans limit the number and size of sorts, since each sort buffers a task's rows."""

import re

import pytest

from cohortline import Study, queries
from cohortline.operators.groups import Groups
from cohortline.operators.skew import (
    HEAVY_ROWS_SETTING,
    TASK_ROWS_SETTING,
    find_heavy_keys,
)
from cohortline.plans.samples.collection import build_visit_schedule
from cohortline.plans.timeline.build import build_timeline
from tests.support.compare import assert_rows_equal
from tests.support.plans import count_operators
from tests.support.tables import LATE
from tests.support.work import capture_job_metrics


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def test_visit_test_timeline_matches_doses_without_extra_sort(spark, messy_dir):
    assert count_operators(queries.visit_test_timeline(spark, messy_dir))["Sort"] == 3


def test_transitions_sort_histories_three_times_and_counts_once(spark, messy_dir):
    assert (
        count_operators(queries.dose_state_transitions(spark, messy_dir))["Sort"]
        == 3 + 1
    )


def test_timeline_sorts_by_dose_by_day_and_by_visit(spark, messy_dir):
    assert count_operators(build_timeline(Study.read(spark, messy_dir)))["Sort"] == 3


def test_release_join_partitions_scale_with_visit_count(spark, study_dir, configure):
    participant_ids = [f"11_{i:06}" for i in range(30)]
    visits = [(f"{pid} : B01", pid, 1, 0) for pid in participant_ids]
    input_dir = study_dir(
        participants=list(zip(participant_ids)), submitted_visits=visits
    )
    configure("spark.sql.shuffle.partitions", 1)
    configure(TASK_ROWS_SETTING, 10)
    configure(HEAVY_ROWS_SETTING, 200)
    with capture_job_metrics(spark) as metrics:
        release_rows = queries.research_data_release(spark, input_dir).collect()
    assert sorted(row.participant_id for row in release_rows) == participant_ids
    shuffles = " ".join(
        shuffle["simpleString"] for shuffle in metrics.nodes("Exchange")
    )
    for key_pattern in (r"participant_id#\d+, visit_index#\d+", r"subject_code#\d+"):
        assert set(
            re.findall(rf"hashpartitioning\({key_pattern}, (\d+)\)", shuffles)
        ) == {"3"}


def test_schedule_finds_max_planned_quantities_without_extra_sort(spark, messy_dir):
    schedule_df = build_visit_schedule(
        Study.read(spark, messy_dir), Groups("participant_id")
    )
    assert count_operators(schedule_df)["Sort"] == 3


def test_dose_before_test_does_not_sort_accrual_history(spark, study_dir):
    participant_id = "11_000001"
    input_dir = study_dir(
        participants=[(participant_id,)],
        submitted_visits=[(f"{participant_id} : B01", participant_id, 1, 0)],
        test_reports=[(f"{participant_id} : B01", "Positive", None, "5")],
        accrual_doses=[
            (participant_id, 1, "Dose 1 of 2", "Pfizer", str(day)) for day in range(50)
        ],
    )
    with capture_job_metrics(spark) as metrics:
        assert len(queries.dose_before_test(spark, input_dir).collect()) == 1
    (day_sort,) = [
        sort for sort in metrics.nodes("Sort") if "study_day" in sort["simpleString"]
    ]
    assert metrics.rows_reaching(day_sort) == 2


def test_event_order_sorts_by_dose_and_by_day(spark, messy_dir):
    assert (
        count_operators(queries.participant_event_order(spark, messy_dir))["Sort"] == 2
    )


@pytest.mark.parametrize("count", [2_000, 8_000])
def test_heavy_key_task_count_scales_beyond_shuffle_partitions(spark, configure, count):
    configure("spark.sql.shuffle.partitions", 2)
    configure(TASK_ROWS_SETTING, 500)
    heavy_keys = find_heavy_keys(spark.range(count).selectExpr("id % 2"), row_limit=200)
    assert heavy_keys.tasks == count // 500


def test_change_log_does_not_compare_stored_rows_with_themselves(spark, study_dir):
    participant_ids = [f"p{i}" for i in range(200)]
    input_dir = study_dir(
        participants=list(zip(participant_ids)),
        submitted_visits=[(f"{pid} : B01", pid, 1, 0, "A") for pid in participant_ids],
        accrual_visits=[("p7", 1, 0, "B", None, None, None, LATE)],
    )
    change_log_df = queries.timeline_change_log(spark, input_dir)
    with capture_job_metrics(spark) as metrics:
        assert_rows_equal(change_log_df, [("p7", 1, "cohort", "A", "B")])
    sorts = [node for node in metrics.nodes("Sort") if node["nodeName"] == "Sort"]
    assert sum(map(metrics.rows_reaching, sorts)) < 1.1 * len(participant_ids)


def test_hidden_shots_query_uses_two_sorts(spark, messy_dir):
    assert (
        count_operators(queries.shots_hidden_by_look_back(spark, messy_dir))["Sort"]
        == 2
    )
