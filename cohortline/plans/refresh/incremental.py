"""Incrementally refresh the stored results by rebuilding only participants with new rows.

Each result row depends only on its own participant's data, and the sources are append-only, so
rebuilding a participant from all their rows and upserting the result equals a full rebuild.

Load times are not a reliable watermark, because rows can arrive long after their timestamp.
Instead, the store tracks each table's row count per load hour and reprocesses an hour when its
count changes. The master lists have no load times and are tracked by row hash. In-place updates
leave row counts unchanged, so they require a full refresh.

A staged study tracks inserted and replaced rows directly, so it does not need these counts.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.operators.changes import find_changed_rows
from cohortline.operators.frames import union_by_name
from cohortline.operators.keys import KeySet
from cohortline.operators.skew import get_rows_per_task
from cohortline.parallel import run_concurrently
from cohortline.plans.per_participant import with_heavy_participants
from cohortline.plans.samples.collection import build_sample_collection
from cohortline.plans.timeline.build import build_timeline
from cohortline.plans.timeline.events import EVENT_TABLES
from cohortline.sources.schemas import SAMPLE_COLLECTION, TIMELINE, TableSchema
from cohortline.sources.scratch import materialize
from cohortline.sources.selection import (
    select_participant_data,
    find_participant_ids,
    build_scan_lookup,
)
from cohortline.sources.staging import (
    read_changes_since,
    get_last_load_id,
    read_staged_study,
)
from cohortline.sources.store import CommitMetadata, Store
from cohortline.sources.study import SAMPLE_TABLES, Study

RESULT_TABLES = (TIMELINE, SAMPLE_COLLECTION)
MASTER_LISTS = ("participants", "accrual_participants")

# ``portion`` identifies a change-tracking bucket: one load hour of a table, or one master list row.
SOURCE_PROGRESS = TableSchema(
    "source_progress",
    {"portion": "string", "table_name": "string", "state": "bigint"},
    key=("portion", "table_name"),
)

RESULT_BUILDERS = {
    TIMELINE.name: build_timeline,
    SAMPLE_COLLECTION.name: build_sample_collection,
}


def get_results_to_refresh(
    store: Store, requested: Sequence[TableSchema]
) -> list[TableSchema]:
    """Return the requested result tables plus any already stored, as their keys must stay in sync."""
    return [
        schema
        for schema in RESULT_TABLES
        if schema in requested or store.table(schema).latest().number
    ]


def get_source_tables(results: Sequence[TableSchema]) -> list[str]:
    """Return the names of the input tables needed to build the given results."""
    return [
        *MASTER_LISTS,
        *EVENT_TABLES,
        *(SAMPLE_TABLES if SAMPLE_COLLECTION in results else ()),
    ]


def upsert_results(
    study: Study,
    store: Store,
    results: Sequence[TableSchema],
    notes: CommitMetadata | None = None,
    scope: KeySet | None = None,
) -> None:
    """Build and upsert the given results. The study may be limited to the keys in ``scope``."""
    study = with_heavy_participants(study, EVENT_TABLES)

    def upsert(schema: TableSchema) -> None:
        store.table(schema).upsert(RESULT_BUILDERS[schema.name](study), notes, scope)

    run_concurrently(store.spark, [partial(upsert, schema) for schema in results])


def refresh_incrementally(
    study: Study,
    store: Store,
    requested: Sequence[TableSchema] = RESULT_TABLES,
    notes: CommitMetadata | None = None,
) -> DataFrame:
    """Rebuild participants affected by new rows, including via their samples, and return their IDs.

    Progress is committed after the results, so an interrupted run loses no data. All participants
    are rebuilt on the first call for a store, or if a requested result table does not exist yet.
    Otherwise, nothing is written when there are no new rows.
    """
    results = get_results_to_refresh(store, requested)
    progress = store.table(SOURCE_PROGRESS)
    sources = {name: study.table(name) for name in get_source_tables(results)}
    bucket_states = union_by_name(
        _compute_bucket_states(name, df) for name, df in sources.items()
    )
    changed_buckets = materialize(
        find_changed_rows(progress.read(), bucket_states, SOURCE_PROGRESS.key)
    )
    min_buckets = dict(
        changed_buckets.groupBy("table_name").agg(F.min("portion")).collect()
    )
    if not all(
        table.latest().number for table in (progress, *map(store.table, results))
    ):
        changes = None
    else:
        changes = {
            name: _filter_to_changed_buckets(
                name, sources[name], changed_buckets, min_buckets[name]
            )
            for name in min_buckets
        }
    rebuilt_ids = _rebuild_affected_participants(study, store, results, notes, changes)
    if changes is None or min_buckets:
        progress.put(changed_buckets)
    return rebuilt_ids


def refresh_from_deliveries(
    staging_store: Store, store: Store, requested: Sequence[TableSchema] = RESULT_TABLES
) -> DataFrame:
    """Rebuild participants affected by the latest staged deliveries, and return their IDs.

    Change detection needs no table scans. Replacing a row also affects the old row's participant.
    Each result table records the load it reflects, so an interrupted run loses no data. A result
    table with no load ID from this staged study is fully rebuilt.
    """
    results = get_results_to_refresh(store, requested)
    metadata = {"load": get_last_load_id(staging_store)}
    study = read_staged_study(staging_store)
    load_ids = [store.table(schema).latest().notes.get("load") for schema in results]
    return _rebuild_affected_participants(
        study,
        store,
        results,
        metadata,
        read_changes_since(staging_store, load_ids, get_source_tables(results)),
    )


def _rebuild_affected_participants(
    study: Study,
    store: Store,
    results: Sequence[TableSchema],
    notes: CommitMetadata | None,
    changes: Mapping[str, DataFrame] | None,
) -> DataFrame:
    """Rebuild the participants affected by ``changes``, or all participants if it is None."""
    if changes is None:
        upsert_results(study, store, results, notes)
        return store.table(results[0]).read().select("participant_id").distinct()
    if not changes:
        return TIMELINE.empty(store.spark).select("participant_id")
    participant_ids = find_participant_ids(build_scan_lookup(study), changes)
    upsert_results(
        _filter_sources(participant_ids, study), store, results, notes, participant_ids
    )
    return participant_ids.as_table("participant_id")


def _filter_sources(participant_ids: KeySet, study: Study) -> Study:
    """Filter the study to the rows needed to build the given participants' results.

    Filtering an unsorted receipts table by many vials would duplicate a join in the build.
    In that case, receipts are left unfiltered and the build's join drops the unrelated rows.
    """
    filtered_study = select_participant_data(build_scan_lookup(study), participant_ids)

    def load_table(name: str) -> DataFrame:
        if name == "vial_receipts" and not study.layout.sorted_by_id:
            if filtered_study.aliquots.count() > get_rows_per_task(
                filtered_study.aliquots.sparkSession
            ):
                return study.vial_receipts
        return filtered_study.table(name)

    return Study(load_table)


def _load_bucket(table_name: str) -> Column:
    if table_name in MASTER_LISTS:
        return F.col("participant_id")
    return F.substring(F.col("loaded_at").cast("string"), 1, len("yyyy-mm-dd hh"))


def _compute_bucket_states(table_name: str, df: DataFrame) -> DataFrame:
    state = (
        F.max(F.xxhash64(*df.columns)) if table_name in MASTER_LISTS else F.count("*")
    )
    buckets = df.groupBy(
        _load_bucket(table_name).alias("portion"), F.lit(table_name).alias("table_name")
    )
    return buckets.agg(state.alias("state"))


def _filter_to_changed_buckets(
    table_name: str, df: DataFrame, changed_buckets: DataFrame, min_bucket: str
) -> DataFrame:
    """Return a table's rows in changed buckets. The scan skips rows loaded before ``min_bucket``."""
    if table_name not in MASTER_LISTS:
        df = df.filter(
            F.col("loaded_at") >= F.lit(f"{min_bucket}:00").cast("timestamp_ntz")
        )
    table_buckets = changed_buckets.filter(F.col("table_name") == table_name)
    return df.join(
        table_buckets, _load_bucket(table_name) == F.col("portion"), "left_semi"
    )
