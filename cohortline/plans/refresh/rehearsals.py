"""Simulations of the publishing jobs that replay a study's load history.

Most queries run a job on the rows loaded before a cutoff and then on all rows. This shows how
late-arriving data affects the published tables without touching production. Pass an unused
``store_dir`` to inspect the stored versions afterwards.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import fill_null
from cohortline.functions.dates import timestamp_ntz_literal
from cohortline.operators.changes import diff_column_values
from cohortline.operators.skew import lookup
from cohortline.parallel import run_concurrently
from cohortline.plans.quality.ledger import record_findings
from cohortline.plans.refresh.erasure import PERSONAL_TABLES, erase_participants
from cohortline.plans.refresh.incremental import (
    RESULT_TABLES,
    RESULT_BUILDERS,
    MASTER_LISTS,
    refresh_from_deliveries,
    refresh_incrementally,
    get_source_tables,
)
from cohortline.plans.refresh.job import RUN_SUMMARY, RefreshError, refresh
from cohortline.plans.refresh.release import (
    SUBJECT_CODES,
    publish_release,
    join_subject_codes,
)
from cohortline.plans.samples.collection import build_sample_collection
from cohortline.plans.samples.totals import build_sample_totals
from cohortline.plans.timeline.build import build_timeline
from cohortline.plans.timeline.events import EVENT_TABLES, build_event_order
from cohortline.sources.schemas import SAMPLE_COLLECTION, TIMELINE, TableSchema
from cohortline.sources.scratch import scratch_scope, create_temporary_folder
from cohortline.sources.staging import load_delivery, read_staged_study
from cohortline.sources.store import WRITTEN_IN, Store, StoredTable, TableVersion
from cohortline.sources.study import SAMPLE_TABLES, Study

FIRST_RUN_CUTOFF = datetime(2022, 7, 1)
CHANGE_LOG_CUTOFF = datetime(2023, 1, 1)
INCREMENT_CUTOFF = datetime(2023, 4, 1)
DELAY_END = datetime(2023, 5, 1)
WITHDRAWAL_MONTH = date(2020, 10, 1)


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing the error handlers that would clean up."""


def study_refresh_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = FIRST_RUN_CUTOFF,
) -> DataFrame:
    """Run the full refresh twice and return each run's insert and update counts per table."""
    study = Study.read(spark, data_dir)
    store = Store(spark, store_dir)
    first_run = refresh(study.loaded_before(cutoff), store)
    return first_run.unionByName(refresh(study, store))


def resume_stopped_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = FIRST_RUN_CUTOFF,
) -> DataFrame:
    """Crash the second refresh midway, resume it, and return the joined result tables.

    The crash occurs after the timeline is published, when the sample table's files are written
    but not yet committed.
    """

    def crash_on_sample_table(schema: TableSchema, _: DataFrame) -> None:
        if schema is SAMPLE_COLLECTION:
            raise SimulatedCrash

    study = Study.read(spark, data_dir)
    store = Store(spark, store_dir)
    refresh(study.loaded_before(cutoff), store)
    with suppress(SimulatedCrash):
        refresh(study, Store(spark, store.location, gate=crash_on_sample_table))
    refresh(study, store, resume=True)

    timeline = store.table(TIMELINE).read()
    samples = store.table(SAMPLE_COLLECTION).read()
    return timeline.join(samples, list(TIMELINE.key), "full").select(
        *TIMELINE.key,
        "visit_id",
        "study_day",
        "dose_status",
        "data_status",
        "event_date",
        "serum_submitted",
        "pbmc_submitted",
    )


def upsert_visit_timeline(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = FIRST_RUN_CUTOFF,
) -> DataFrame:
    """Upsert a rebuilt timeline into the earlier version and label each row's change type."""
    table = Store(spark, store_dir).table(TIMELINE)
    _, new_version = _publish_then_upsert(
        table, build_timeline, Study.read(spark, data_dir), cutoff
    )
    return table.read_with_changes(new_version)


def upsert_sample_collection(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = FIRST_RUN_CUTOFF,
) -> DataFrame:
    """Upsert a rebuilt sample table into the earlier version and label each row's change type."""
    table = Store(spark, store_dir).table(SAMPLE_COLLECTION)
    _, new_version = _publish_then_upsert(
        table, build_sample_collection, Study.read(spark, data_dir), cutoff
    )
    return table.read_with_changes(new_version)


def timeline_change_log(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = CHANGE_LOG_CUTOFF,
) -> DataFrame:
    """Return a column-level diff of the timeline versions before and after late data arrives."""
    table = Store(spark, store_dir).table(TIMELINE)
    old, new = _publish_then_upsert(
        table, build_timeline, Study.read(spark, data_dir), cutoff
    )
    # Rows not written since the old version are shared by both versions, so they cannot differ.
    rewritten = table.read_with_origin(new).filter(F.col(WRITTEN_IN) > old.number)
    return diff_column_values(table.read(old), rewritten, TIMELINE.key)


def incremental_timeline_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = INCREMENT_CUTOFF,
) -> DataFrame:
    """Refresh the earlier timeline incrementally and flag the rows of rebuilt participants."""
    study = Study.read(spark, data_dir)
    store = Store(spark, store_dir)
    refresh_incrementally(study.loaded_before(cutoff), store, [TIMELINE])
    rebuilt = refresh_incrementally(study, store, [TIMELINE]).withColumn(
        "rebuilt", F.lit(True)
    )
    timeline = store.table(TIMELINE).read()
    return lookup(timeline, rebuilt, "participant_id", "left").fillna(
        {"rebuilt": False}
    )


def incremental_study_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh both result tables incrementally over three deliveries, the last arriving late.

    The third delivery contains a month of rows older than those in the second, plus participants
    with late anchor dates. The output shows which delivery last changed each row of each table.
    """
    study = Study.read(spark, data_dir)
    store = Store(spark, store_dir)

    def assign_delivery(name: str) -> Column:
        if name in MASTER_LISTS:
            return fill_null(
                F.when(F.col("anchor_date") >= FIRST_RUN_CUTOFF.date(), 3), 1
            )
        is_early = F.col("loaded_at") < timestamp_ntz_literal(INCREMENT_CUTOFF)
        return (
            F.when(is_early, 1)
            .when(F.col("loaded_at") >= timestamp_ntz_literal(DELAY_END), 2)
            .otherwise(3)
        )

    def get_snapshot(number: int) -> Study:
        return Study(
            lambda name: study.table(name).filter(assign_delivery(name) <= number)
        )

    for number in (1, 2, 3):
        refresh_incrementally(get_snapshot(number), store, notes={"delivery": number})
    return results_with_note(store, "delivery", "timeline_delivery", "sample_delivery")


def refresh_error_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = FIRST_RUN_CUTOFF,
) -> DataFrame:
    """Fail both result table writes in the second of three runs and return all run summaries."""

    def reject_result_tables(schema: TableSchema, _: DataFrame) -> None:
        if schema in RESULT_TABLES:
            raise OSError(f"refused: {schema.name}")

    study = Study.read(spark, data_dir)
    store = Store(spark, store_dir)
    refresh(study.loaded_before(cutoff), store)
    with suppress(RefreshError):
        refresh(study, Store(spark, store.location, gate=reject_result_tables))
    refresh(study, store)
    return store.table(RUN_SUMMARY).read()


def research_data_release(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = FIRST_RUN_CUTOFF,
) -> DataFrame:
    """Publish two pseudonymized releases and join the second to the private code mapping."""
    study = Study.read(spark, data_dir)
    location = Store(spark, store_dir).location
    release_store = Store(spark, f"{location}/releases")
    private_store = Store(spark, f"{location}/private")
    publish_release(study.loaded_before(cutoff), 1, release_store, private_store)
    release = publish_release(study, 2, release_store, private_store)
    reidentified = join_subject_codes(
        release, private_store.table(SUBJECT_CODES).read(), "subject_code"
    )
    leading_cols = [*TIMELINE.key, "subject_code", "first_release"]
    return reidentified.select(
        *leading_cols, *[name for name in release.columns if name not in leading_cols]
    )


def erase_withdrawn_participants(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the full study, erase the participants anchored in one month, and report row counts.

    Only the cleaned store remains afterwards.
    """
    study = Study.read(spark, data_dir)
    withdrawn = study.participants.filter(
        F.trunc("anchor_date", "month") == WITHDRAWAL_MONTH
    )

    def populate(table: StoredTable) -> None:
        name = table.schema.name
        table.replace(
            RESULT_BUILDERS[name](study)
            if name in RESULT_BUILDERS
            else study.table(name)
        )

    with scratch_scope():
        source_store = Store(spark, create_temporary_folder(spark))
        run_concurrently(
            spark,
            [
                partial(populate, source_store.table(schema))
                for schema in PERSONAL_TABLES
            ],
        )
        return erase_participants(source_store, withdrawn, Store(spark, store_dir))


def site_correction_ledger(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run quality checks on three study snapshots and return the history of each finding."""
    study = Study.read(spark, data_dir)
    store = Store(spark, store_dir)
    for run_number, cutoff in enumerate((FIRST_RUN_CUTOFF, CHANGE_LOG_CUTOFF), start=1):
        record_findings(study.loaded_before(cutoff), store, run_number)
    return record_findings(study, store, 3)


def staged_sample_totals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stage samples in two deliveries and aggregate vials per visit using co-located receipts."""
    tables = ["submitted_visits", *SAMPLE_TABLES]
    *_, staged = _load_in_two_batches(
        Study.read(spark, data_dir), tables, Store(spark, store_dir)
    )
    return build_sample_totals(staged)


def staged_event_order(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stage visits and doses in two deliveries and order them without scanning for skewed keys."""
    tables = [*MASTER_LISTS, *EVENT_TABLES]
    *_, staged = _load_in_two_batches(
        Study.read(spark, data_dir), tables, Store(spark, store_dir)
    )
    return build_event_order(staged)


def staged_increment(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh both result tables after each of two staged deliveries and return them joined."""
    location = Store(spark, store_dir).location
    staging_store = Store(spark, f"{location}/staged")
    store = Store(spark, f"{location}/published")
    for _ in _load_in_two_batches(
        Study.read(spark, data_dir), get_source_tables(RESULT_TABLES), staging_store
    ):
        refresh_from_deliveries(staging_store, store)
    timeline, samples = (store.table(schema).read() for schema in RESULT_TABLES)
    return timeline.join(samples, list(TIMELINE.key), "full")


def results_with_note(
    store: Store, note_key: str, timeline_col: str, sample_col: str
) -> DataFrame:
    """Join both result tables, adding a numeric note from the version that last changed each row."""

    def read_with_note(table: StoredTable, output_col: str) -> DataFrame:
        notes = [
            table.version(n).notes.get(note_key)
            for n in range(table.latest().number + 1)
        ]
        note_value = F.get(F.lit(notes), F.col(WRITTEN_IN)).cast("int")
        return (
            table.read_with_origin().withColumn(output_col, note_value).drop(WRITTEN_IN)
        )

    timeline = read_with_note(store.table(TIMELINE), timeline_col)
    samples = read_with_note(store.table(SAMPLE_COLLECTION), sample_col)
    columns = {**TIMELINE.columns, **SAMPLE_COLLECTION.columns}
    joined = timeline.join(samples, list(TIMELINE.key), "full")
    return joined.select(*columns, timeline_col, sample_col)


def _load_in_two_batches(
    study: Study, table_names: Sequence[str], store: Store
) -> Iterator[Study]:
    """Yield the staged study after each of two deliveries. The first loads master lists in full."""
    early = study.loaded_before(INCREMENT_CUTOFF)
    is_late = F.col("loaded_at") >= timestamp_ntz_literal(INCREMENT_CUTOFF)
    late = {
        name: study.table(name).filter(is_late)
        for name in table_names
        if name not in MASTER_LISTS
    }
    for number, delivery in enumerate(
        [{name: early.table(name) for name in table_names}, late], start=1
    ):
        load_delivery(delivery, store, number)
        yield read_staged_study(store)


def _publish_then_upsert(
    table: StoredTable,
    build: Callable[[Study], DataFrame],
    study: Study,
    cutoff: datetime,
) -> tuple[TableVersion, TableVersion]:
    return table.replace(build(study.loaded_before(cutoff))), table.upsert(build(study))
