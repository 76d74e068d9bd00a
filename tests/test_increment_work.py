"""Tests that incremental refresh avoids redundant work on tables sorted by load time."""

from cohortline import Study
from cohortline.operators.skew import TASK_ROWS_SETTING
from cohortline.plans.refresh.incremental import RESULT_TABLES, refresh_incrementally
from tests.support.compare import assert_matches_reference_sql, assert_rows_equal
from tests.support.tables import LATE
from tests.support.work import capture_job_metrics, find_plan_nodes, reads_column


def test_large_vial_join_scans_receipts_once_without_extra_key_limits(
    spark, store, study_dir, configure
):
    participants = ("busy", "quiet")
    vials = [
        (f"{pid} {n}", f"{pid} serum", 1.0) for pid in participants for n in range(5)
    ]
    receipts = [(label, "SERUM", 0.5, "In") for label, *_ in vials]
    input_dir = study_dir(
        participants=list(zip(participants)),
        submitted_visits=[(f"{pid} visit", pid, 1, 0) for pid in participants],
        biospecimens=[
            (f"{pid} serum", f"{pid} visit", pid, "Serum") for pid in participants
        ],
        aliquots=vials,
        vial_receipts=[(*receipts[0], LATE), *receipts[1:]],
    )
    study = Study.read(spark, input_dir)
    refresh_incrementally(study.loaded_before(LATE), store)
    configure(TASK_ROWS_SETTING, 4)
    with capture_job_metrics(spark) as metrics:
        rebuilt_df = refresh_incrementally(study, store)

    assert_rows_equal(rebuilt_df, [("busy",)])
    for schema in RESULT_TABLES:
        assert_matches_reference_sql(store.table(schema).read(), schema.name, input_dir)
    assert metrics.rows_read("received_volume") == len(receipts)
    key_limit_nodes = [
        node
        for node in metrics.nodes("TakeOrderedAndProject")
        if any(
            reads_column(scan, "_wanted_key")
            for scan in find_plan_nodes(node, "Scan parquet")
        )
    ]
    assert len(key_limit_nodes) <= len(RESULT_TABLES)
