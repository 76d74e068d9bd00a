"""Staged input tables, loaded incrementally by delivery and then read by any number of jobs.

Delivered files are in upload order, which no job benefits from. Staging does the following work
once instead of on every run:

- Vials and receipts are co-bucketed by label, so they join without a shuffle.
- Every table is sorted by an ID prefixed with the participant ID, so jobs that filter by
  participant can skip unrelated Parquet pages.
- Per-participant row counts are updated incrementally, so plans do not need to scan the tables for
  skewed keys.
- Every row records the version that wrote it, so new rows can be read incrementally.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.operators.frames import union_by_name
from cohortline.operators.keys import KeySet
from cohortline.operators.skew import KeyCounts
from cohortline.parallel import run_concurrently
from cohortline.sources.schemas import INPUT_TABLES, TableSchema
from cohortline.sources.scratch import materialize, scratch_scope
from cohortline.sources.store import WRITTEN_IN, Store, StoredTable, TableVersion
from cohortline.sources.study import StorageLayout, Study, participant_id_column

# Tables with an unbounded number of rows per participant.
COUNTED_TABLES = (
    "submitted_visits",
    "accrual_visits",
    "submitted_doses",
    "accrual_doses",
    "test_reports",
)
PARTICIPANT_ROW_COUNTS = TableSchema(
    "participant_rows",
    {"participant_id": "string", **dict.fromkeys(COUNTED_TABLES, "bigint")},
)

_DELIVERY = "delivery"


def load_delivery(delivery: Mapping[str, DataFrame], store: Store, number: int) -> None:
    """Load a delivery of input tables into a dedicated staging store.

    Rows are upserted into tables with a key and appended to the others. Delivery numbers must be
    consecutive, starting at 1. Loads are idempotent: retrying an interrupted load completes it, and
    repeating a completed load is a no-op.
    """
    counts_table = store.table(PARTICIPANT_ROW_COUNTS)
    expected_number = _get_last_delivery_number(counts_table) + 1
    if number > expected_number:
        raise ValueError(
            f"{store.location} awaits delivery {expected_number}, not {number}"
        )
    if number < expected_number:
        return
    load_tasks = [
        partial(_load_table, store, name, df, number) for name, df in delivery.items()
    ]
    participant_ids = {
        name: delivery.get(name, INPUT_TABLES[name].empty(store.spark)).select(
            participant_id_column(name)
        )
        for name in COUNTED_TABLES
    }
    with scratch_scope():
        *_, counts = run_concurrently(
            store.spark,
            [*load_tasks, partial(_get_key_counts(counts_table).plus, participant_ids)],
        )
        metadata = {
            _DELIVERY: number,
            "largest": counts.largest,
            "totals": counts.totals,
        }
        counts_table.replace(counts.rows, metadata)


def read_staged_study(store: Store) -> Study:
    """Return a snapshot of the staged study. Later deliveries are not visible in it."""
    counts_table = store.table(PARTICIPANT_ROW_COUNTS)
    last_completed = _get_last_delivery_number(counts_table)
    versions = {
        name: store.table(schema).latest() for name, schema in INPUT_TABLES.items()
    }
    if not last_completed or any(
        v.notes.get(_DELIVERY, 0) > last_completed for v in versions.values()
    ):
        raise ValueError(
            f"delivery {last_completed + 1} is not fully loaded into {store.location}"
        )

    def read_table(name: str) -> DataFrame:
        return store.table(INPUT_TABLES[name]).read(versions[name])

    layout = StorageLayout(
        _get_key_counts(counts_table),
        vials_beside_receipts=True,
        sorted_by_id=True,
        rows_by_table={name: version.rows for name, version in versions.items()},
    )
    return Study(read_table, layout=layout)


def get_last_load_id(store: Store) -> str:
    """Return the ID of the last completed load. Load IDs are unique across stores."""
    return store.table(PARTICIPANT_ROW_COUNTS).latest().written


def read_changes_since(
    store: Store, load_ids: Sequence[str | None], table_names: Sequence[str]
) -> dict[str, DataFrame] | None:
    """Return each table's rows written since the earliest given load, plus the rows they replaced.

    Tables with no later delivery are omitted. Return None if any load ID is not from this store.
    """
    counts_table = store.table(PARTICIPANT_ROW_COUNTS)
    changes = {}
    load_versions = [
        _find_latest_version(counts_table, lambda v: v.written == load_id)
        for load_id in load_ids
    ]
    base_delivery = min(version.notes.get(_DELIVERY, 0) for version in load_versions)
    if not base_delivery:
        return None
    for table in (store.table(INPUT_TABLES[name]) for name in table_names):
        if _get_last_delivery_number(table) > base_delivery:
            base_version = _find_latest_version(
                table, lambda v: v.notes[_DELIVERY] <= base_delivery
            )
            changes[table.schema.name] = _read_added_and_replaced_rows(
                table, base_version
            )
    return changes


def _read_added_and_replaced_rows(
    table: StoredTable, base_version: TableVersion
) -> DataFrame:
    added_df = materialize(
        table.read_with_origin().filter(F.col(WRITTEN_IN) > base_version.number)
    )
    if not table.schema.key:
        return added_df
    return union_by_name(
        [added_df, table.read(base_version, KeySet(added_df.select(*table.schema.key)))]
    )


def _find_latest_version(
    table: StoredTable, predicate: Callable[[TableVersion], bool]
) -> TableVersion:
    versions_desc = map(table.version, range(table.latest().number, 0, -1))
    return next(filter(predicate, versions_desc), TableVersion())


def _load_table(store: Store, name: str, rows: DataFrame, number: int) -> None:
    table = store.table(INPUT_TABLES[name])
    if _get_last_delivery_number(table) >= number:
        return
    if table.schema.key:
        # Deliveries have very few duplicate keys, so deduplicating before the shuffle would only
        # sort the data twice and shuffle each row's values twice.
        table.upsert(rows.repartition(*table.schema.key), {_DELIVERY: number})
    else:
        table.put(rows, {_DELIVERY: number})


def _get_last_delivery_number(table: StoredTable) -> int:
    return table.latest().notes.get(_DELIVERY, 0)


def _get_key_counts(counts_table: StoredTable) -> KeyCounts:
    """Return per-participant row counts. These are upper bounds, as updated rows count again."""
    version = counts_table.latest()
    max_counts, total_counts = (
        version.notes.get(name, {}) for name in ("largest", "totals")
    )
    return KeyCounts(counts_table.read(version), max_counts, total_counts)
