"""Tests for streaming jobs with out-of-order uploads, restarts and batch replays."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cohortline import Study
from cohortline.cli import STREAM_JOBS
from cohortline.plans.refresh.incremental import RESULT_TABLES, refresh_incrementally
from cohortline.plans.refresh.job import refresh
from cohortline.sources.schemas import TIMELINE
from cohortline.sources.store import BUCKET_COUNT_SETTING, StoredTable
from cohortline.streaming import doses, monitoring, receipts, visits
from cohortline.streaming.sinks import AppendOnlyTable
from cohortline.streaming.uploads import run_available_now, read_uploads
from tests.support.compare import assert_matches_reference_sql, assert_rows_equal
from tests.support.messy import generate_messy_tables
from tests.support.tables import EARLY, LATE, write_table
from tests.support.work import capture_job_metrics

TABLES = generate_messy_tables(seed=2)

# Crash after the file sink commits a batch, and after it writes the files but before it commits.
CRASH_POINTS = [(), ("rows/_spark_metadata",)]


class LandingZone:
    """A landing directory where tests write files to simulate uploads."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.uploads = 0

    def upload(self, table, rows):
        self.uploads += 1
        write_table(temp_path := self.folder / table / ".draft", table, rows)
        temp_path.rename(temp_path.with_name(f"{self.uploads}.parquet"))
        return read_uploads(self.spark, table, str(self.folder / table))


@pytest.fixture
def landing(spark, tmp_path_factory):
    return LandingZone(spark, tmp_path_factory.mktemp("landing"))


@pytest.fixture
def folder(study_dir):
    return study_dir(**TABLES)


def split_randomly(table):
    rows = Random(table).sample(TABLES[table], len(TABLES[table]))
    return rows[::2], rows[1::2]


def crash_after_publishing(job, schema, monkeypatch):
    """Run a job and fail it after the table is published but before Spark commits the batch."""
    original_publish = StoredTable._publish

    def publish_then_fail(table, pending_version):
        version = original_publish(table, pending_version)
        if table.schema is schema:
            raise OSError("lost")
        return version

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(StoredTable, "_publish", publish_then_fail)
        run_available_now(job)


def replay_last_batch(job, table, *extra_logs):
    """Delete the last entry of the commit log and `extra_logs` to simulate a crash, then rerun."""
    for log in ("checkpoint/commits", *extra_logs):
        last_entry = max(
            Path(table.location, log).glob("[0-9]*"), key=lambda entry: int(entry.name)
        )
        for file in (last_entry, *last_entry.parent.glob(f".{last_entry.name}.crc")):
            file.unlink()
    run_available_now(job)


@pytest.mark.parametrize(
    "job_name, schema, definition",
    [
        ("first-visits", visits.FIRST_VISITS, "stream_first_visit_offsets"),
        ("latest-doses", doses.LATEST_DOSES, "stream_latest_dose"),
        ("test-positivity", monitoring.TEST_POSITIVITY, "stream_test_positivity"),
        ("upload-sessions", monitoring.UPLOAD_SESSIONS, "stream_upload_sessions"),
    ],
)
def test_aggregations(
    landing, store, folder, monkeypatch, job_name, schema, definition
):
    job, (table,), _ = STREAM_JOBS[job_name]
    first_batch, second_batch = split_randomly(table)
    run_available_now(job(landing.upload(table, first_batch), store))
    stream = landing.upload(table, second_batch)
    crash_after_publishing(job(stream, store), schema, monkeypatch)
    run_available_now(job(stream, store))
    assert_matches_reference_sql(store.table(schema).read(), definition, folder)


def test_timeline_is_correct_after_each_batch(
    spark, landing, store, folder, study_dir, monkeypatch
):
    def assert_timeline_matches(processed_visits):
        expected_dir = study_dir(**{**TABLES, "submitted_visits": processed_visits})
        assert_matches_reference_sql(
            store.table(TIMELINE).read(), TIMELINE.name, expected_dir
        )

    study = Study.read(spark, folder)
    first_batch, second_batch = split_randomly("submitted_visits")
    job = visits.maintain_timeline(
        landing.upload("submitted_visits", first_batch), study, store
    )
    assert_timeline_matches([])
    crash_after_publishing(job, TIMELINE, monkeypatch)
    published_version = store.table(TIMELINE).latest()
    run_available_now(job)
    assert store.table(TIMELINE).latest() == published_version
    assert_timeline_matches(first_batch)

    run_available_now(
        visits.maintain_timeline(
            landing.upload("submitted_visits", second_batch), study, store
        )
    )
    assert_timeline_matches(first_batch + second_batch)


def test_timeline_stream_resumes_only_after_full_refresh(
    spark, landing, store, folder, study_dir
):
    first_batch, second_batch = split_randomly("submitted_visits")
    study = Study.read(spark, study_dir(**{**TABLES, "submitted_visits": first_batch}))
    stream = landing.upload("submitted_visits", second_batch)
    refresh_incrementally(study, store, [TIMELINE])
    with pytest.raises(ValueError, match="refresh it first"):
        visits.maintain_timeline(stream, study, store)

    refresh(study, store)
    run_available_now(visits.maintain_timeline(stream, study, store))
    for schema in RESULT_TABLES:
        assert_matches_reference_sql(store.table(schema).read(), schema.name, folder)


def test_each_receipt_is_counted_once_or_quarantined(
    spark, landing, store, folder, monkeypatch
):
    study = Study.read(spark, folder)
    crash_points = (receipts.QUARANTINED_RECEIPTS, receipts.RECEIVED_TOTALS)
    for rows, schema in zip(split_randomly("vial_receipts"), crash_points):
        job = receipts.maintain_received_totals(
            landing.upload("vial_receipts", rows), study, store
        )
        crash_after_publishing(job, schema, monkeypatch)
        run_available_now(job)

    totals_df = store.table(receipts.RECEIVED_TOTALS).read()
    rounded_df = totals_df.withColumn(
        "serum_received", F.round("serum_received", 1).cast("double")
    )
    assert_matches_reference_sql(rounded_df, "stream_received_totals", folder)
    (accepted_count,) = totals_df.agg(F.sum("receipts")).first()
    quarantined_count = store.table(receipts.QUARANTINED_RECEIPTS).read().count()
    assert 0 < quarantined_count == len(TABLES["vial_receipts"]) - accepted_count


def test_small_batch_avoids_full_scan_of_vials(
    spark, landing, store, medium_dir, configure, monkeypatch
):
    configure(BUCKET_COUNT_SETTING, 200)
    study = Study.read(spark, medium_dir)
    labels = (
        study.aliquots.select("aliquot_id").orderBy(F.xxhash64("aliquot_id")).take(10)
    )
    job = receipts.maintain_received_totals(
        landing.upload("vial_receipts", labels), study, store
    )

    monkeypatch.setattr(
        Study, "table", lambda *_: pytest.fail("a batch opened a static table")
    )
    with capture_job_metrics(spark) as metrics:
        run_available_now(job)
    assert 10 <= metrics.rows_read() < 2_000


def test_new_doses_are_appended_once_and_never_rewritten(landing, store, folder):
    table = AppendOnlyTable(store, doses.DOSE_REPORTS)
    file_sets = []
    assert table.read().isEmpty()
    for rows, extra_logs in zip(split_randomly("accrual_doses"), CRASH_POINTS):
        job = doses.deduplicate_dose_reports(
            landing.upload("accrual_doses", rows), store
        )
        run_available_now(job)
        replay_last_batch(job, table, *extra_logs)
        file_sets.append(set(table.read().inputFiles()))
    assert file_sets[0] < file_sets[1]
    assert_matches_reference_sql(table.read(), "stream_new_doses", folder)


def test_deduplication_reads_stay_constant_across_batches(
    spark, landing, store, configure
):
    configure("spark.sql.shuffle.partitions", 1)
    first_dose = ("p", 0, None, "N/A", "14")
    query = doses.deduplicate_dose_reports(
        landing.upload("accrual_doses", [first_dose]), store
    ).start()

    def measure_batch_reads(batch_id):
        query.processAllAvailable()
        with capture_job_metrics(spark) as metrics:
            landing.upload("accrual_doses", [(*first_dose, LATE), ("p", batch_id)])
            query.processAllAvailable()
        return metrics.files_read(), metrics.rows_read()

    try:
        assert {measure_batch_reads(batch_id) for batch_id in range(1, 30)} == {(1, 2)}
        (state,) = query.lastProgress.stateOperators
    finally:
        query.stop()
    assert (
        state.numRowsTotal
        == AppendOnlyTable(store, doses.DOSE_REPORTS).read().count()
        == 30
    )
    assert "rocksdbGetCount" in state.customMetrics


def test_reports_are_deduplicated_before_shuffle(spark, landing, store):
    stream = landing.upload(
        "accrual_doses", [("p", 1), ("p", 1), (None, None)] * 20_000
    )
    with capture_job_metrics(spark) as metrics:
        run_available_now(doses.deduplicate_dose_reports(stream, store))
    assert 2 <= metrics.rows_shuffled() < 20
    assert AppendOnlyTable(store, doses.DOSE_REPORTS).read().count() == 2


def test_late_dose_reads_one_stored_row_regardless_of_history_size(
    spark, landing, store
):
    def ingest_doses(days, status):
        rows = [("p", 1, status, None, str(day)) for day in days]
        run_available_now(
            doses.track_latest_doses(landing.upload("accrual_doses", rows), store)
        )

    ingest_doses(range(0, 10_000, 2), "Dose 3")
    with capture_job_metrics(spark) as metrics:
        ingest_doses([0, 9_997, 9_998], "Booster 1")
    assert metrics.rows_read("last_day") == 1 and metrics.rows_read() < 50
    expected_state = ("p", 9_998, "Booster 1", None, 9_997, 5_001)
    assert_rows_equal(store.table(doses.LATEST_DOSES).read(), [expected_state])


def test_vials_are_confirmed_once_regardless_of_arrival_order(landing, store, folder):
    confirmed_table = AppendOnlyTable(store, receipts.CONFIRMED_VIALS)
    uploads = zip(
        split_randomly("aliquots"), split_randomly("vial_receipts"), CRASH_POINTS
    )
    for aliquot_rows, receipt_rows, extra_logs in uploads:
        streams = landing.upload("aliquots", aliquot_rows), landing.upload(
            "vial_receipts", receipt_rows
        )
        run_available_now(receipts.confirm_vials(*streams, store))
        replay_last_batch(
            receipts.confirm_vials(*streams, store), confirmed_table, *extra_logs
        )
    assert_matches_reference_sql(
        confirmed_table.read(), "stream_vial_receipt_match", folder
    )


@pytest.mark.parametrize("shuffled", [False, True], ids=["table order", "random order"])
def test_vial_receipt_join_matches_across_batch_boundaries(
    spark, landing, medium_dir, monkeypatch, shuffled
):
    def replay_in_three_batches(_, names, job):
        tables = {
            name: pq.read_table(f"{medium_dir}/{name}.parquet").to_pylist()
            for name in names
        }
        for rows in tables.values() if shuffled else ():
            Random(len(rows)).shuffle(rows)
        for batch_index in range(3):
            uploads = [
                [
                    row.values()
                    for i, row in enumerate(rows)
                    if 3 * i // len(rows) == batch_index
                ]
                for rows in tables.values()
            ]
            run_available_now(job(*map(landing.upload, names, uploads)))

    monkeypatch.setattr(receipts, "replay", replay_in_three_batches)
    matches_df = receipts.stream_vial_receipt_match(spark, medium_dir)
    assert_matches_reference_sql(matches_df, "stream_vial_receipt_match", medium_dir)


def test_unmatched_vials_are_buffered_in_state_without_rereading(spark, landing, store):
    def ingest_and_get_confirmed_ids(aliquot_times, receipt_times):
        streams = (
            landing.upload(
                table, [(vial, None, None, None, ts) for vial, ts in times.items()]
            )
            for table, times in (
                ("aliquots", aliquot_times),
                ("vial_receipts", receipt_times),
            )
        )
        with capture_job_metrics(spark) as metrics:
            run_available_now(receipts.confirm_vials(*streams, store))
        assert metrics.rows_read() == len(aliquot_times) + len(receipt_times)
        confirmed_df = AppendOnlyTable(store, receipts.CONFIRMED_VIALS).read()
        return sorted(row.aliquot_id for row in confirmed_df.collect())

    aliquot_times = {"prompt": LATE, "slow": EARLY, "lost": EARLY}
    receipt_times = {"prompt": LATE, "old": EARLY}
    assert ingest_and_get_confirmed_ids(aliquot_times, receipt_times) == ["prompt"]
    assert ingest_and_get_confirmed_ids({"old": EARLY}, {"slow": LATE}) == [
        "old",
        "prompt",
    ]


def test_late_row_merges_two_sessions(landing, store):
    def ingest_and_get_sessions(*minute_offsets):
        timestamps = [
            datetime(2021, 1, 1) + timedelta(minutes=offset)
            for offset in minute_offsets
        ]
        rows = [(f"11_{ts}", *[None] * 5, ts) for ts in timestamps]
        run_available_now(
            monitoring.detect_upload_sessions(
                landing.upload("biospecimens", rows), store
            )
        )
        return store.table(monitoring.UPLOAD_SESSIONS).read().select("specimens")

    assert_rows_equal(ingest_and_get_sessions(0, 60), [(1,), (1,)])
    assert_rows_equal(ingest_and_get_sessions(30), [(3,)])
