"""Tests for the cost of copying a store during erasure."""

from cohortline import Study
from cohortline.plans.refresh.erasure import erase_participants
from cohortline.sources.schemas import ALIQUOTS
from cohortline.sources.store import Store
from tests.support.compare import assert_rows_equal
from tests.support.work import capture_job_metrics


def test_copies_retained_rows_by_partition_without_shuffle(spark, store, study_dir):
    retained_rows = [(f"11_000002_{i}",) for i in range(1_000)]
    data_dir = study_dir(
        participants=[("11_000001",)], aliquots=[("11_000001_1",), *retained_rows]
    )
    study = Study.read(spark, data_dir)
    target_store = Store(spark)
    store.table(ALIQUOTS).replace(study.aliquots)
    with capture_job_metrics(spark) as metrics:
        erase_participants(store, study.participants, target_store)

    assert metrics.rows_shuffled() < 100
    aliquots_table = target_store.table(ALIQUOTS)
    assert_rows_equal(aliquots_table.read().select("aliquot_id"), retained_rows)
    # An upsert only matches an existing row if it is in the correct partition.
    assert aliquots_table.upsert(study.aliquots).inserted == 1
