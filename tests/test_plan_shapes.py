"""Tests that physical plans stay scalable when no table is small enough to broadcast."""

import pytest
from pyspark.sql import functions as F

from cohortline import Study, queries
from cohortline.plans.quality.issues import find_issues
from cohortline.plans.refresh.rehearsals import FIRST_RUN_CUTOFF
from cohortline.plans.samples.collection import build_sample_collection
from cohortline.plans.samples.totals import aggregate_vials_by_specimen
from cohortline.plans.timeline.build import build_timeline
from tests.support.compare import assert_rows_equal
from tests.support.plans import count_operators, physical_plan


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def study(spark, messy_dir):
    return Study.read(spark, messy_dir)


def test_timeline_scans_each_table_once_and_shuffles_once(study):
    counts = count_operators(build_timeline(study))
    assert (counts["Scan"], counts["Exchange"], counts["SortMergeJoin"]) == (6, 1, 0)


@pytest.mark.parametrize(
    "name",
    [
        "assign_tests_to_visits",
        "numbered_visits",
        "participant_event_order",
        "participant_universe",
        "reconcile_doses",
        "visit_test_timeline",
    ],
)
def test_per_participant_queries_shuffle_once(spark, messy_dir, name):
    assert count_operators(getattr(queries, name)(spark, messy_dir))["Exchange"] == 1


def test_sample_collection_scans_each_table_once(study):
    assert count_operators(build_sample_collection(study))["Scan"] == 7


def test_vial_aggregation_adds_no_shuffle_after_join(study):
    assert count_operators(aggregate_vials_by_specimen(study))["Exchange"] == 3


def test_issue_report_has_no_joins(study):
    assert "Join" not in physical_plan(find_issues(study))


def test_scans_use_predicate_pushdown_and_column_pruning(study):
    plan = physical_plan(build_timeline(study.loaded_before(FIRST_RUN_CUTOFF)))
    assert plan.count("LessThan(loaded_at,2022-07-01") == 4
    assert "serum_plan_text" not in plan and "classification" not in plan


def test_top_serum_series_applies_group_limit_before_shuffle(spark, messy_dir):
    assert (
        count_operators(queries.top_serum_series(spark, messy_dir))["WindowGroupLimit"]
        == 2
    )


def test_results_are_independent_of_row_order_partitioning_and_index_date(study):
    def read_perturbed_table(table_name):
        df = study.table(table_name)
        if "raw_day" in df.columns:
            df = df.withColumn("raw_day", F.col("raw_day") + 123)
        return df.repartition(5).sortWithinPartitions(F.xxhash64(*df.columns))

    for build in (build_timeline, build_sample_collection):
        assert_rows_equal(build(Study(read_perturbed_table)), build(study))
