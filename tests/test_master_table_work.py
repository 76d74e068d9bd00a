"""Tests for the shuffle volume of master table repairs during a refresh."""

import pytest

from cohortline import Study
from cohortline.plans.refresh.master_tables import store_changes, merge_stored_repairs
from cohortline.sources.schemas import SUBMITTED_VISITS, VISIT_OFFSETS
from tests.support.work import capture_job_metrics

VISITS, TEXT_BYTES = 100, 5_000


@pytest.fixture
def wordy_study(spark, study_dir, configure):
    """Return a study whose visit row size is dominated by the classification column."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    visits = [(f"v{n}", f"p{n}", 1, n, "A", "x" * TEXT_BYTES) for n in range(VISITS)]
    input_dir = study_dir(
        submitted_visits=visits, accrual_visits=[("p0", 1, 0, "B", "b")]
    )
    return Study.read(spark, input_dir)


def test_offset_repair_does_not_shuffle_visit_text(spark, store, wordy_study):
    store_changes(merge_stored_repairs(wordy_study, store), store, SUBMITTED_VISITS, {})
    with capture_job_metrics(spark) as metrics:
        version = store_changes(
            merge_stored_repairs(wordy_study, store), store, VISIT_OFFSETS, {}
        )
    assert version.inserted == VISITS
    assert metrics.bytes_shuffled() < 0.2 * VISITS * TEXT_BYTES


def test_cohort_repair_does_not_shuffle_duplicates_of_unchanged_visits(
    spark, store, wordy_study
):
    def repair_cohorts():
        return store_changes(
            merge_stored_repairs(wordy_study, store), store, SUBMITTED_VISITS, {}
        )

    assert repair_cohorts().updated == 1
    with capture_job_metrics(spark) as metrics:
        assert repair_cohorts().updated == 0
    # Each text value is shuffled twice: once to merge with the stored data, once by participant.
    assert metrics.bytes_shuffled() < 2.5 * VISITS * TEXT_BYTES
