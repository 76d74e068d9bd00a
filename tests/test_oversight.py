"""Tests for the stored results audit and the ledger of data quality findings per site."""

from datetime import date
from pathlib import Path

import pytest

from cohortline import Study
from cohortline.cli import main
from cohortline.plans.quality.ledger import (
    SITE_LISTS,
    record_findings,
    read_unresolved_findings,
)
from cohortline.plans.refresh.audit import audit_results
from cohortline.plans.refresh.incremental import RESULT_TABLES, RESULT_BUILDERS
from cohortline.plans.refresh.rehearsals import SimulatedCrash
from cohortline.sources.schemas import SAMPLE_COLLECTION, TIMELINE
from cohortline.sources.store import Store
from tests.support.compare import assert_rows_equal
from tests.support.work import capture_job_metrics


def list_store_files(store):
    return set(Path(store.location).rglob("*"))


def test_up_to_date_store_has_no_findings(spark, messy_dir, store):
    study = Study.read(spark, messy_dir)
    for schema in RESULT_TABLES:
        store.publish(schema, RESULT_BUILDERS[schema.name](study))
    assert audit_results(study, store).isEmpty()


def test_audit_reports_differences_without_modifying_store(
    spark, study_dir, store, tmp_path
):
    def write_study(*visits):
        participants = [
            (pid, date(2021, 1, 3)) for pid in ("moved", "left", "came", "half")
        ]
        return study_dir(
            participants=participants, submitted_visits=[("m1", "moved", 1, 0), *visits]
        )

    old_visits = [("m2", "moved", 2, 10, "A"), ("l1", "left", 1, 0)]
    old_dirs = write_study(*old_visits, ("h1", "half", 1, 0)), write_study(*old_visits)
    for schema, input_dir in zip(RESULT_TABLES, old_dirs):
        store.publish(
            schema, RESULT_BUILDERS[schema.name](Study.read(spark, input_dir))
        )
    new_dir = write_study(
        ("m2", "moved", 2, 11, None), ("c1", "came", 1, 0), ("h1", "half", 1, 0)
    )

    files_before = list_store_files(store)
    output_dir = str(tmp_path / "findings")
    main(
        ["audit", "--input", new_dir, "--store", store.location, "--output", output_dir]
    )
    assert list_store_files(store) == files_before
    assert_rows_equal(
        spark.read.parquet(output_dir),
        [
            (TIMELINE.name, "moved", 2, "outdated", "cohort,study_day", False),
            (SAMPLE_COLLECTION.name, "moved", 2, "outdated", "event_date", False),
            (SAMPLE_COLLECTION.name, "half", 1, "missing", None, True),
            *[
                (schema.name, "left", 1, "orphaned", None, False)
                for schema in RESULT_TABLES
            ],
            *[
                (schema.name, "came", 1, "missing", None, False)
                for schema in RESULT_TABLES
            ],
        ],
    )


def test_findings_are_opened_resolved_and_reopened(spark, study_dir, store):
    def make_study_with_unknown_labels(*labels):
        return Study.read(spark, study_dir(vial_receipts=zip(labels)))

    def crash_on_site_lists(schema, _):
        if schema is SITE_LISTS:
            raise SimulatedCrash

    def get_unresolved_ids(site):
        return {
            row.record_id for row in read_unresolved_findings(store, site).collect()
        }

    record_findings(
        make_study_with_unknown_labels("11_stays", "11_goes", "12_returns"), store, 1
    )
    record_findings(make_study_with_unknown_labels("11_stays"), store, 2)
    assert (get_unresolved_ids("11"), get_unresolved_ids("12")) == ({"11_stays"}, set())

    third_run_study = make_study_with_unknown_labels(
        "11_stays", "12_returns", " 1_new", ""
    )
    with pytest.raises(SimulatedCrash):
        record_findings(
            third_run_study, Store(spark, store.location, crash_on_site_lists), 3
        )
    assert_rows_equal(
        record_findings(third_run_study, store, 3).drop("check_name", "issue"),
        [
            ("11_stays", "11", 1, 3, "open"),
            ("11_goes", "11", 1, 1, "resolved"),
            ("12_returns", "12", 1, 3, "open"),
            (" 1_new", " 1", 3, 3, "new"),
            ("", "", 3, 3, "new"),
        ],
    )
    with capture_job_metrics(spark) as metrics:
        assert [get_unresolved_ids(site) for site in ("12", " 1", "")] == [
            {"12_returns"},
            {" 1_new"},
            {""},
        ]
    assert metrics.files_read() == 3

    files_before = list_store_files(store)
    record_findings(third_run_study, store, 3)
    with pytest.raises(ValueError, match="run 2 cannot follow run 3"):
        record_findings(third_run_study, store, 2)
    assert list_store_files(store) == files_before
