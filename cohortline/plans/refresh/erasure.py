"""Erase participants who have withdrawn consent, cascading to their vials and receipts.

A store retains every table version, so rows deleted from the latest version would remain readable.
Erasure therefore writes a new store that excludes those rows. The store's owner must then switch
to the new store and delete the old one.
"""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.text import extract_participant_id
from cohortline.parallel import run_concurrently
from cohortline.plans.quality.ledger import LEDGER
from cohortline.plans.refresh.incremental import RESULT_TABLES
from cohortline.plans.refresh.job import RUN_SUMMARY
from cohortline.plans.refresh.master_tables import MASTER_TABLES, with_digest
from cohortline.sources.files import SharedPath
from cohortline.sources.schemas import INPUT_TABLES, TableSchema
from cohortline.sources.scratch import broadcast_if_small, scratch_scope
from cohortline.sources.staging import PARTICIPANT_ROW_COUNTS
from cohortline.sources.store import BATCH_ID_KEY, Store

PERSONAL_TABLES = (*INPUT_TABLES.values(), *RESULT_TABLES)

# Job state tables are also filtered and copied, but are excluded from the report.
_COPIED_TABLES = (*PERSONAL_TABLES, RUN_SUMMARY, PARTICIPANT_ROW_COUNTS, LEDGER)

# Erasure reasons, in order of precedence: the row references the participant, or its parent is erased.
NAMED, LINKED = "named_rows", "linked_rows"

ERASURE_REPORT = TableSchema(
    "erasure_report",
    {"table_name": "string", NAMED: "bigint", LINKED: "bigint", "kept_rows": "bigint"},
)

# ID columns whose values are prefixed with a participant ID.
_PREFIXED_IDS = ("visit_id", "specimen_id", "aliquot_id", "current_label", "record_id")

# Maps each child table to its foreign key column and parent table for cascading deletes.
_FOREIGN_KEYS = {
    "test_reports": ("visit_id", "submitted_visits"),
    "biospecimens": ("visit_id", "submitted_visits"),
    "aliquots": ("specimen_id", "biospecimens"),
    "vial_receipts": ("current_label", "aliquots"),
    LEDGER.name: ("record_id", "vial_receipts"),
}

_REASON = "_erased_as"


def erase_participants(store: Store, withdrawn: DataFrame, cleaned: Store) -> DataFrame:
    """Copy the source and result tables to an empty store, excluding withdrawn participants.

    ``withdrawn`` holds any number of ``participant_id`` values. IDs must match exactly, and nulls
    never match. Erased and retained row counts per table are returned and written to
    ``erasure_report``. Reports and streaming tables are not copied; their jobs rebuild them.

    The call is idempotent: it resumes an interrupted erasure and is a no-op after a completed one.
    It fails if the ID list or source store has since changed, or if the target holds other data.
    """
    report = cleaned.table(ERASURE_REPORT)
    with scratch_scope():
        participant_ids = _distinct_ids(withdrawn, "participant_id")
        _claim_target_store(cleaned, _fingerprint_erasure(store, participant_ids))
        if not report.latest().number:
            report_records = _copy_tables(store, participant_ids, cleaned)[
                : len(PERSONAL_TABLES)
            ]
            report.replace(ERASURE_REPORT.from_records(store.spark, report_records))
    return report.read()


def _fingerprint_erasure(store: Store, participant_ids: DataFrame) -> str:
    """Build a fingerprint from the ID count, ID checksum and table versions. It contains no raw IDs."""
    id_count, checksum = (
        participant_ids.dropna().agg(F.count("*"), F.bit_xor(F.hash("_id"))).first()
    )
    versions = {
        schema.name: store.table(schema).latest().written for schema in _COPIED_TABLES
    }
    return json.dumps({"listed": id_count, "checksum": checksum, "versions": versions})


def _claim_target_store(cleaned: Store, fingerprint: str) -> None:
    """Write the fingerprint to an empty target store, or verify that its existing marker matches."""
    target_path = SharedPath(cleaned.spark, cleaned.location)
    marker_path = SharedPath(cleaned.spark, f"{cleaned.location}/erasure.json")
    if not (target_path.exists() and target_path.size()):
        marker_path.create_text(fingerprint)
    elif not (marker_path.exists() and marker_path.read_text() == fingerprint):
        raise FileExistsError(
            f"{cleaned.location} has other content, maybe rows to be erased"
        )


def _copy_tables(
    store: Store, participant_ids: DataFrame, cleaned: Store
) -> list[dict[str, object]]:
    marked = {
        schema.name: _mark_participant_rows(store, schema, participant_ids)
        for schema in _COPIED_TABLES
    }
    for schema in _COPIED_TABLES:
        if schema.name in _FOREIGN_KEYS and store.table(schema).latest().number:
            foreign_key, parent = _FOREIGN_KEYS[schema.name]
            erased_ids = _distinct_ids(
                marked[parent].dropna(subset=_REASON), *INPUT_TABLES[parent].key
            )
            marked[schema.name] = _mark_matching_rows(
                marked[schema.name], [F.col(foreign_key)], erased_ids, LINKED
            )
    jobs = [
        partial(_copy_retained_rows, marked[schema.name], schema, store, cleaned)
        for schema in _COPIED_TABLES
    ]
    return run_concurrently(store.spark, jobs)


def _get_stored_schema(schema: TableSchema) -> TableSchema:
    return with_digest(schema) if schema in MASTER_TABLES else schema


def _mark_participant_rows(
    store: Store, schema: TableSchema, participant_ids: DataFrame
) -> DataFrame:
    """Read a stored table and mark the rows that reference any of the given participants.

    Result rows match on ``participant_id`` only, even if their visit ID refers to someone else.
    """
    id_cols = [F.col("participant_id")] if "participant_id" in schema.columns else []
    if schema not in RESULT_TABLES:
        id_cols += [
            extract_participant_id(column)
            for column in _PREFIXED_IDS
            if column in schema.columns
        ]
    df = (
        store.table(_get_stored_schema(schema))
        .read()
        .withColumn(_REASON, F.lit(None).cast("string"))
    )
    return _mark_matching_rows(df, id_cols, participant_ids, NAMED)


def _mark_matching_rows(
    df: DataFrame, join_keys: Sequence[Column], ids: DataFrame, reason: str
) -> DataFrame:
    """Set the erasure reason on unmarked rows where any join key matches one of ``ids``.

    If ``ids`` is too large to broadcast, Spark's skew join optimization handles the hot keys.
    """
    for join_key in join_keys:
        joined = df.join(ids, join_key == F.col("_id"), "left")
        first_reason = F.coalesce(_REASON, F.when(F.isnotnull("_id"), reason))
        df = joined.withColumn(_REASON, first_reason).drop("_id")
    return df


def _distinct_ids(df: DataFrame, column: str) -> DataFrame:
    return broadcast_if_small(df.select(F.col(column).alias("_id")).distinct())


def _copy_retained_rows(
    marked: DataFrame, schema: TableSchema, store: Store, cleaned: Store
) -> dict[str, object]:
    """Copy unmarked rows and commit metadata if not already copied, and return the report record."""
    source_version = store.table(schema).latest()
    target = cleaned.table(_get_stored_schema(schema))
    erased_counts = dict(
        marked.dropna(subset=_REASON).groupBy(_REASON).count().collect()
    )
    if source_version.number and not target.latest().number:
        # Drop the batch ID: streaming checkpoints are not copied, so batch numbering restarts.
        metadata = {
            key: value
            for key, value in source_version.notes.items()
            if key != BATCH_ID_KEY
        }
        target.replace_with_copy(marked.filter(F.isnull(_REASON)), metadata)
    retained_count = target.latest().rows
    return {
        "table_name": schema.name,
        NAMED: 0,
        LINKED: 0,
        **erased_counts,
        "kept_rows": retained_count,
    }
