"""Tests that partition counts for the sample totals joins scale with table size."""

import re

import pytest

from cohortline import Study
from cohortline.operators.skew import TASK_ROWS_SETTING
from cohortline.plans.samples.collection import build_sample_collection
from cohortline.plans.samples.totals import build_sample_totals
from cohortline.sources.staging import load_delivery, read_staged_study
from tests.support.compare import assert_rows_equal
from tests.support.plans import count_operators, physical_plan
from tests.support.work import capture_job_metrics

_JOIN_TASKS = re.compile(r", (\d+)\), REPARTITION_BY_NUM")


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 1)


def visits_with_two_vials(count: int) -> dict[str, list[tuple]]:
    vials = [
        (f"s{n}_0{serial}", f"s{n}", 0.5) for n in range(count) for serial in (1, 2)
    ]
    return {
        "submitted_visits": [(f"v{n}", f"p{n}") for n in range(count)],
        "biospecimens": [(f"s{n}", f"v{n}", f"p{n}", "Serum") for n in range(count)],
        "aliquots": vials,
        "vial_receipts": [(label, "SERUM", 0.5, "In") for label, *_ in vials],
    }


@pytest.mark.parametrize("count", [20, 60])
def test_join_partition_counts_scale_with_table_size(
    spark, study_dir, configure, count
):
    configure(TASK_ROWS_SETTING, 10)
    totals_df = build_sample_totals(
        Study.read(spark, study_dir(**visits_with_two_vials(count)))
    )
    partition_counts = sorted(map(int, _JOIN_TASKS.findall(physical_plan(totals_df))))
    assert partition_counts == [count // 10] * 2 + [2 * count // 10] * 4
    assert count_operators(totals_df)["Sort"] == 0
    assert_rows_equal(
        totals_df.select("visit_id", "serum_received"),
        [(f"v{n}", 1.0) for n in range(count)],
    )


def test_partition_count_does_not_affect_results(spark, messy_dir, configure):
    study = Study.read(spark, messy_dir)
    baseline_df = build_sample_collection(study)
    configure(TASK_ROWS_SETTING, study.biospecimens.count() // 2)
    repartitioned_df = build_sample_collection(study)
    assert count_operators(repartitioned_df)["ShuffledHashJoin"] == 3
    assert_rows_equal(repartitioned_df, baseline_df)


def test_staged_study_computes_partition_count_without_scan(
    spark, store, study_dir, configure
):
    study = Study.read(spark, study_dir(**visits_with_two_vials(20)))
    load_delivery({"aliquots": study.aliquots}, store, 1)
    configure(TASK_ROWS_SETTING, 10)
    with capture_job_metrics(spark) as metrics:
        assert read_staged_study(store).tasks_for("aliquots", "biospecimens") == 4
    assert not metrics.nodes("Scan")
