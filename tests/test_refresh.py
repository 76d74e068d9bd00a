"""Tests for the refresh job: idempotency, failure handling, restarts and incremental runs."""

from datetime import date, datetime
from pathlib import Path

import pytest

from cohortline import Study, queries
from cohortline.plans.master_data.repair import REPAIRS, store_repairs
from cohortline.plans.refresh.incremental import RESULT_TABLES, refresh_incrementally
from cohortline.plans.refresh.job import (
    REFRESHED_TABLES,
    RUN_SUMMARY,
    RefreshError,
    refresh,
    run_refresh,
)
from cohortline.plans.refresh.rehearsals import FIRST_RUN_CUTOFF, SimulatedCrash
from cohortline.plans.refresh.release import SUBJECT_CODES, release_schema
from cohortline.sources.schemas import (
    DATA_ISSUES,
    INPUT_TABLES,
    SAMPLE_COLLECTION,
    TIMELINE,
)
from cohortline.sources.store import Store
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_rows_equal,
    select,
)
from tests.support.messy import generate_messy_tables
from tests.support.tables import EARLY, LATE
from tests.support.work import capture_job_metrics


def make_failing_store(store, table_name, error):
    def inject_failure(schema, _):
        if schema.name == table_name:
            raise error

    return Store(store.spark, store.location, inject_failure)


def assert_results_are_current(store, data_dir):
    for schema in (TIMELINE, SAMPLE_COLLECTION, DATA_ISSUES):
        assert_matches_reference_sql(store.table(schema).read(), schema.name, data_dir)


def test_repairs_preserve_all_rows_and_are_idempotent(spark, messy_dir, store):
    study = Study.read(spark, messy_dir)
    assert not store_repairs(study, store).isEmpty()
    repaired_tables = {name: store.table(INPUT_TABLES[name]).read() for name in REPAIRS}
    repaired_columns = ("cohort", "classification")
    assert_rows_equal(
        repaired_tables["submitted_visits"].drop(*repaired_columns),
        study.submitted_visits.drop(*repaired_columns),
    )
    assert store_repairs(study.with_tables(**repaired_tables), store).isEmpty()


def test_refresh_resumes_after_crash_at_each_stage_and_rerun_is_noop(
    spark, messy_dir, store
):
    study = Study.read(spark, messy_dir)
    refresh(study.loaded_before(FIRST_RUN_CUTOFF), store)
    initial_samples = store.table(SAMPLE_COLLECTION).read().collect()

    for table_name in ("submitted_visits", "sample_collection"):
        with pytest.raises(SimulatedCrash):
            refresh(
                study,
                make_failing_store(store, table_name, SimulatedCrash),
                resume=True,
            )
        assert_rows_equal(store.table(SAMPLE_COLLECTION).read(), initial_samples)
    timeline_version = store.table(TIMELINE).latest()
    with pytest.raises(SimulatedCrash):
        refresh(
            study, make_failing_store(store, "run_summary", SimulatedCrash), resume=True
        )

    summary = {
        row.table_name: row for row in refresh(study, store, resume=True).collect()
    }
    assert store.table(TIMELINE).latest() == timeline_version
    assert summary[TIMELINE.name].inserted == timeline_version.inserted > 0
    assert_results_are_current(store, messy_dir)

    third_run_df = run_refresh(spark, messy_dir, store.location)
    assert_rows_equal(
        third_run_df.select("run_number", "inserted", "updated"), [(3, 0, 0)] * 5
    )
    for table in map(store.table, REFRESHED_TABLES):
        assert not list(
            Path(table.data_folder(table.latest().written)).rglob("*.parquet")
        )


def test_failure_is_recorded_and_rerun_without_resume_uses_newer_input(
    spark, messy_dir, store
):
    study = Study.read(spark, messy_dir)
    failing_store = make_failing_store(store, TIMELINE.name, OSError("no space left"))
    with pytest.raises(RefreshError, match=f"{TIMELINE.name}: OSError: no space left"):
        refresh(study.loaded_before(FIRST_RUN_CUTOFF), failing_store)
    errors_df = (
        store.table(RUN_SUMMARY).read().select("run_number", "table_name", "error_text")
    )
    assert_rows_equal(
        errors_df.dropna(), [(1, TIMELINE.name, "OSError: no space left")]
    )

    refresh(study, store)
    assert_results_are_current(store, messy_dir)


def test_each_failed_table_is_reported_with_its_own_error(spark, messy_dir):
    report = {
        row[:2]: row for row in queries.refresh_error_report(spark, messy_dir).collect()
    }
    baseline_rows = select(messy_dir, "FROM study_refresh_run", "study_refresh_run")
    counts = {row[:2]: row[2:] for row in baseline_rows}
    assert len(report) == 15
    for schema in REFRESHED_TABLES:
        first = counts[1, schema.name]
        second = counts[2, schema.name]
        later_runs = [
            ("stored", *second, None, True),
            ("stored", 0, 0, second[2], None, False),
        ]
        if schema in RESULT_TABLES:
            error = f"OSError: refused: {schema.name}"
            later_runs = [
                ("failed", 0, 0, first[2], error, True),
                ("stored", *second, None, False),
            ]
        outcomes = [report[run_number, schema.name][2:] for run_number in (1, 2, 3)]
        assert outcomes == [("stored", *first, None, False), *later_runs]


def test_result_tables_are_skipped_when_master_data_fails(spark, messy_dir, store):
    with pytest.raises(RefreshError):
        refresh(
            Study.read(spark, messy_dir),
            make_failing_store(store, "participants", OSError()),
        )
    status_counts_df = store.table(RUN_SUMMARY).read().groupBy("status").count()
    assert_rows_equal(status_counts_df, [("stored", 2), ("failed", 1), ("skipped", 2)])


def test_refresh_tolerates_extreme_values(spark, study_dir, store):
    oversized_number = "9" * 400
    data_dir = study_dir(
        participants=[("p",)],
        accrual_participants=[("p",)],
        submitted_visits=[("v1", "p", 1, -(2**31)), ("v2", "p", 2, 2**31 - 1)],
        accrual_visits=[("p", 2**31 - 1, 0, None, None, oversized_number, "many")],
        submitted_doses=[("p", "Dose 3", None, 2**31 - 1)],
        accrual_doses=[("p", 1, "Dose 3", None, f"-{oversized_number}")],
    )
    run_refresh(spark, data_dir, store.location)
    assert store.table(TIMELINE).read().count() == 2
    assert_rows_equal(
        store.table(DATA_ISSUES).read(), [("p", "bad_number"), ("p", "missing_anchor")]
    )


def test_source_corrections_propagate_to_store(spark, study_dir, store):
    first_visit = ("v1", "p", 1, 10)
    initial_dir = study_dir(
        participants=[("p", date(2021, 1, 3))],
        submitted_visits=[first_visit, ("v2", "p", 2, 20)],
    )
    corrected_dir = study_dir(
        participants=[("p", date(2021, 2, 7))],
        submitted_visits=[first_visit, ("v2", "p", 2, 25, None, None, LATE)],
    )
    run_refresh(spark, initial_dir, store.location)
    run_refresh(spark, corrected_dir, store.location)
    assert_rows_equal(
        store.table(SAMPLE_COLLECTION).read().select("visit_index", "event_date"),
        [(1, date(2021, 2, 7)), (2, date(2021, 2, 22))],
    )


def test_corrections_apply_when_load_timestamp_is_unchanged(spark, study_dir, store):
    def refresh_with(*visits):
        accrual_visits = [("p", 1, 0, "A", "site")]
        tables = {
            "participants": [("p", date(2021, 1, 3))],
            "accrual_visits": accrual_visits,
        }
        summary_df = run_refresh(
            spark, study_dir(submitted_visits=visits, **tables), store.location
        )
        return {row.table_name: row.updated for row in summary_df.collect()}

    first = ("v1", "p", 1, 10, "A", "x")
    stale = ("v4", "p", 4, 500, "old", "x")
    refresh_with(
        first, ("v2", "p", 2, 385, "A", "typo"), ("v3", "p", 3, 20, "A"), stale
    )
    update_counts = refresh_with(
        first, ("v2", "p", 3, 20, "A", None), ("v3", "p", 2, 20, "A"), stale
    )

    assert [update_counts[schema.name] for schema in REFRESHED_TABLES] == [
        0,
        0,
        2,
        1,
        1,
    ]
    timeline_df = (
        store.table(TIMELINE).read().select("visit_index", "visit_id", "study_day")
    )
    assert_rows_equal(
        timeline_df, [(1, "v1", 0), (2, "v3", 10), (3, "v2", 10), (4, "v4", 490)]
    )
    samples_df = store.table(SAMPLE_COLLECTION).read().filter("visit_index = 3")
    assert_rows_equal(samples_df.select("event_date"), [(date(2021, 1, 13),)])
    table = store.table(INPUT_TABLES["submitted_visits"])
    written_df = table.written_rows(table.latest()).select(
        "visit_number", "classification"
    )
    assert_rows_equal(written_df, [(3, None), (2, None)])


def test_incremental_refresh_rebuilds_only_participants_with_new_rows(
    spark, study_dir, store
):
    data_dir = study_dir(
        participants=[("late",), ("quiet",)],
        submitted_visits=[
            ("second", "late", 2, 30),
            ("first", "late", 1, 10, None, None, LATE),
            ("only", "quiet", 1, 5),
        ],
    )
    study = Study.read(spark, data_dir)
    table = store.table(TIMELINE)
    refresh_incrementally(study.loaded_before(datetime(2022, 1, 1)), store)

    assert_rows_equal(refresh_incrementally(study, store), [("late",)])
    latest_version = table.latest()
    assert_rows_equal(
        table.written_rows(latest_version).select("participant_id"), [("late",)] * 2
    )
    assert_rows_equal(
        table.read().select("visit_id", "visit_index", "study_day"),
        [("first", 1, 0), ("second", 2, 20), ("only", 1, 0)],
    )

    assert refresh_incrementally(study, store).isEmpty()
    assert table.latest() == latest_version


def test_incremental_refresh_detects_backdated_rows_and_recovers_from_crash(
    spark, study_dir, store
):
    initial = {
        "participants": [("a",), ("quiet",), ("donor",)],
        "submitted_visits": [
            ("v", "a", 1, 5, None, None, LATE),
            ("w", "quiet", 1, 5),
            ("x", "donor", 1, 5),
            ("y", "unlisted", 1, 5),
        ],
        "biospecimens": [("s", "x", "someone else", "Serum")],
        "aliquots": [("vial", "s", 2.0)],
    }
    added = {
        "participants": [("unlisted",)],
        "submitted_visits": [("z", "a", 2, 1, None, None, LATE)],
        "vial_receipts": [("vial", "SERUM", 1.5, "In", EARLY)],
    }
    updated_dir = study_dir(
        **{name: initial.get(name, []) + added.get(name, []) for name in INPUT_TABLES}
    )
    refresh_incrementally(Study.read(spark, study_dir(**initial)), store)
    study = Study.read(spark, updated_dir)
    with pytest.raises(SimulatedCrash):
        refresh_incrementally(
            study, make_failing_store(store, TIMELINE.name, SimulatedCrash)
        )

    rebuilt_df = refresh_incrementally(study, store, [TIMELINE])
    assert_rows_equal(rebuilt_df, [("a",), ("unlisted",), ("donor",)])
    for schema in RESULT_TABLES:
        assert_matches_reference_sql(
            store.table(schema).read(), schema.name, updated_dir
        )


def test_incremental_refresh_backfills_missing_result_table(spark, small_dir, store):
    study = Study.read(spark, small_dir)
    refresh_incrementally(study, store, [TIMELINE])
    refresh_incrementally(study, store)
    for schema in RESULT_TABLES:
        assert_matches_reference_sql(store.table(schema).read(), schema.name, small_dir)
    assert refresh_incrementally(study, store).isEmpty()


def test_full_and_incremental_refresh_revert_repair_when_source_is_cleared(
    spark, study_dir, store
):
    def write_study(anchor_date, cohort):
        return study_dir(
            participants=[("p", date(2021, 1, 3))],
            accrual_participants=[("p", anchor_date)],
            submitted_visits=[("v", "p", 1, 10, "own", "own class")],
            accrual_visits=[("p", 1, 0, cohort, "site class")],
        )

    incremental_store = Store(spark)
    cleared_dir = write_study(None, None)
    for data_dir in (write_study(date(2021, 2, 7), "reported"), cleared_dir):
        refresh_incrementally(Study.read(spark, data_dir), incremental_store)
        with capture_job_metrics(spark) as metrics:
            summary_df = run_refresh(spark, data_dir, store.location)

    for schema in RESULT_TABLES:
        for target_store in (store, incremental_store):
            assert_matches_reference_sql(
                target_store.table(schema).read(), schema.name, cleared_dir
            )
    for name in ("participants", "submitted_visits"):
        assert_rows_equal(
            store.table(INPUT_TABLES[name]).read(), select(cleared_dir, f"FROM {name}")
        )
    assert_rows_equal(
        summary_df.select("updated", "total_rows"), [(0, 1), *[(1, 1)] * 4]
    )
    global_aggs = [
        node
        for node in metrics.nodes("HashAggregate")
        if "keys=[], " in node["simpleString"]
    ]
    assert not any("count(1)" in node["simpleString"] for node in global_aggs)


def test_each_row_records_the_delivery_that_last_changed_it(
    spark, messy_dir, study_dir
):
    def assign_delivery(name, row):
        values = {"loaded_at": EARLY, **dict(zip(INPUT_TABLES[name].columns, row))}
        if (values.get("anchor_date") or date.min) >= date(2022, 7, 1):
            return 3
        month = f"{values['loaded_at']:%Y-%m}"
        return 1 if month < "2023-04" else 3 if month == "2023-04" else 2

    tables, first_seen = generate_messy_tables(seed=1), [{}, {}]
    for delivery in (1, 2, 3):
        data_dir = study_dir(
            **{
                name: [r for r in tables[name] if assign_delivery(name, r) <= delivery]
                for name in tables
            }
        )
        first_seen = [
            {
                row: seen.get(row, delivery)
                for row in select(data_dir, f"FROM {schema.name}", schema.name)
            }
            for schema, seen in zip(RESULT_TABLES, first_seen)
        ]
    timeline, samples = (
        sorted(seen.items(), key=lambda item: item[0][:2]) for seen in first_seen
    )
    expected = [
        (*visit, *sample[2:], m, n)
        for (visit, m), (sample, n) in zip(timeline, samples)
    ]
    assert len({row[-2:] for row in expected}) > 2
    assert_rows_equal(queries.incremental_study_refresh(spark, messy_dir), expected)


def test_releases_are_pseudonymized_with_stable_subject_codes(spark, messy_dir, store):
    expected_sql = """
        SELECT participant_id, visit_index, t.cohort, t.study_day, t.dose_status, t.vaccine_type,
            t.days_since_dose, data_status, serum_received, pbmc_received, test_result
        FROM visit_vaccination_timeline t
        JOIN sample_collection USING (participant_id, visit_index)
        LEFT JOIN visit_test_timeline USING (participant_id, visit_index)
    """
    dependencies = (TIMELINE.name, SAMPLE_COLLECTION.name, "visit_test_timeline")
    result_df = queries.research_data_release(spark, messy_dir, store.location)
    assert_rows_equal(
        result_df.drop("subject_code", "first_release"),
        select(messy_dir, expected_sql, *dependencies),
    )

    codes = (
        Store(spark, f"{store.location}/private").table(SUBJECT_CODES).read().collect()
    )
    assert len({row.subject_code for row in codes}) == len(codes)
    first_release_df = (
        Store(spark, f"{store.location}/releases").table(release_schema(1)).read()
    )
    assert not {"participant_id", "visit_id", "event_date"} & set(
        first_release_df.columns
    )
    first_release_codes = [
        (row.subject_code,) for row in codes if row.first_release == 1
    ]
    assert_rows_equal(
        first_release_df.select("subject_code").distinct(), first_release_codes
    )
    assert_rows_equal(
        queries.research_data_release(spark, messy_dir, store.location), result_df
    )
