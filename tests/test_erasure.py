"""Tests for erasing withdrawn participants from a store. All test data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortline import Study
from cohortline.cli import main
from cohortline.plans.quality.ledger import LEDGER, record_findings
from cohortline.plans.refresh.erasure import erase_participants
from cohortline.plans.refresh.job import REFRESHED_TABLES, RUN_SUMMARY, refresh
from cohortline.plans.refresh.rehearsals import SimulatedCrash
from cohortline.sources.schemas import INPUT_TABLES, PARTICIPANTS, TIMELINE
from cohortline.sources.store import Store
from tests.support.compare import assert_rows_equal
from tests.support.tables import write_table

GONE, STAYS = "11_000001", "11_000002"

DIRECT_ROWS = {
    "participants": [(GONE,)],
    "submitted_doses": [(GONE, "Dose 3"), (GONE, "Dose 3")],
    "submitted_visits": [("odd visit", GONE), (f"{GONE} : F02", STAYS)],
    "test_reports": [(f"{GONE} : unknown",)],
    "biospecimens": [("relabelled", None, GONE), (f"{GONE}_001", "odd visit")],
    "aliquots": [("vial 1", f"{GONE}_999")],
    "vial_receipts": [(f"{GONE}_001_01",)],
}
LINKED_ROWS = {
    "test_reports": [("odd visit",)],
    "biospecimens": [("odd specimen", "odd visit", STAYS)],
    "aliquots": [("vial 2", "odd specimen"), ("vial 3", "relabelled")],
    "vial_receipts": [("vial 1",), ("vial 2",)],
}
RETAINED_ROWS = {
    "participants": [(STAYS,), (f"{GONE} ",)],
    "submitted_doses": [(STAYS, "Dose 3"), (STAYS, "Dose 3"), (None, "Dose 3")],
    "submitted_visits": [(f"{STAYS} : B01", STAYS)],
    "test_reports": [(None,), ("Odd visit",), (f" {GONE}",)],
    "biospecimens": [(f"{STAYS}_001", f"{STAYS} : B01", None)],
    "aliquots": [("vial 4", f"{STAYS}_001", 0.5), ("vial 5", None)],
    "vial_receipts": [("vial 4", "SERUM", 0.25)],
}


@pytest.fixture
def withdrawn(spark):
    return PARTICIPANTS.from_records(
        spark, [{"participant_id": pid} for pid in (GONE, GONE, None)]
    )


@pytest.mark.parametrize("is_broadcast", [True, False], ids=["short list", "long list"])
def test_erases_only_direct_and_linked_rows(
    spark, store, study_dir, withdrawn, monkeypatch, configure, is_broadcast
):
    if not is_broadcast:
        monkeypatch.setattr("cohortline.sources.scratch.MAX_BROADCAST_BYTES", -1)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
    tables = {
        name: DIRECT_ROWS[name] + LINKED_ROWS.get(name, []) + RETAINED_ROWS[name]
        for name in RETAINED_ROWS
    }
    full_study, expected = (
        Study.read(spark, study_dir(**rows)) for rows in (tables, RETAINED_ROWS)
    )
    for name in tables:
        store.publish(INPUT_TABLES[name], full_study.table(name))

    target_store = Store(spark)
    report = erase_participants(store, withdrawn, target_store).collect()
    assert len(report) == 13
    for name, *counts in report:
        assert counts == [
            len(rows.get(name, []))
            for rows in (DIRECT_ROWS, LINKED_ROWS, RETAINED_ROWS)
        ], name
    for name in tables:
        assert_rows_equal(
            target_store.table(INPUT_TABLES[name]).read(), expected.table(name)
        )
        assert_rows_equal(
            store.table(INPUT_TABLES[name]).read(), full_study.table(name)
        )


def test_target_files_contain_no_withdrawn_ids(
    spark, store, study_dir, withdrawn, tmp_path
):
    def make_study(*participant_ids):
        visits = [(f"{pid} : B01", pid, 1, 10) for pid in participant_ids]
        return Study.read(
            spark, study_dir(participants=zip(participant_ids), submitted_visits=visits)
        )

    refresh(make_study(GONE, STAYS), store)
    record_findings(make_study(GONE, STAYS), store, 1)
    withdrawn_path = tmp_path / "withdrawn.parquet"
    target_store = Store(spark, str(tmp_path / "cleaned"))
    write_table(withdrawn_path, "participants", [(GONE,)])
    store_args = ["--store", store.location, "--cleaned", target_store.location]
    main(["erase", *store_args, "--withdrawn", str(withdrawn_path)])
    files = Path(target_store.location).rglob("*.parquet")
    content = str([pq.ParquetFile(file).read().to_pylist() for file in files])
    assert STAYS in content and GONE not in content

    rerun_report_df = erase_participants(target_store, withdrawn, Store(spark))
    assert rerun_report_df.filter("named_rows + linked_rows > 0").isEmpty()
    next_run_df = refresh(make_study(STAYS), target_store)
    assert_rows_equal(
        next_run_df.select("run_number", "inserted", "updated"), [(2, 0, 0)] * 5
    )
    assert target_store.table(RUN_SUMMARY).read().count() == 10
    for table in map(target_store.table, REFRESHED_TABLES):
        assert table.written_rows(table.latest()).isEmpty()
    assert_rows_equal(
        target_store.table(TIMELINE).read().select("participant_id"), [(STAYS,)]
    )
    assert_rows_equal(target_store.table(LEDGER).read().select("record_id"), [(STAYS,)])


def test_erasure_is_resumable_and_idempotent(spark, store, study_dir, withdrawn):
    def crash_on_doses(schema, _):
        if schema.name == "submitted_doses":
            raise SimulatedCrash

    tables = {
        name: DIRECT_ROWS[name] + RETAINED_ROWS[name]
        for name in ("participants", "submitted_doses")
    }
    full_study = Study.read(spark, study_dir(**tables))
    target_store = Store(spark)
    for name in tables:
        store.publish(INPUT_TABLES[name], full_study.table(name))
    with pytest.raises(SimulatedCrash):
        erase_participants(
            store, withdrawn, Store(spark, target_store.location, crash_on_doses)
        )
    copied_version = target_store.table(PARTICIPANTS).latest()

    report_df = erase_participants(store, withdrawn, target_store)
    assert target_store.table(PARTICIPANTS).latest() == copied_version
    expected = [("participants", 1, 0, 2), ("submitted_doses", 2, 0, 3)]
    assert_rows_equal(report_df.filter("kept_rows > 0"), expected)
    files = set(Path(target_store.location).rglob("*"))
    assert_rows_equal(erase_participants(store, withdrawn, target_store), report_df)
    assert set(Path(target_store.location).rglob("*")) == files

    with pytest.raises(FileExistsError):
        erase_participants(store, full_study.participants, target_store)
    store.publish(PARTICIPANTS, full_study.participants)
    with pytest.raises(FileExistsError):
        erase_participants(store, withdrawn, target_store)


def test_rejects_target_store_with_existing_versions(store, withdrawn):
    store.publish(PARTICIPANTS, withdrawn.limit(1))
    with pytest.raises(FileExistsError):
        erase_participants(store, withdrawn, store)
