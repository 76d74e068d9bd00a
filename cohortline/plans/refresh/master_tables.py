"""Merge source data into the stored master tables, writing only changed rows.

A stored row can differ from its source row because it was repaired or because the source was later
corrected. To distinguish these cases, each row is stored with a digest of its source row. If the
digest still matches, the stored row is retained; otherwise the source row replaces it and is repaired.

Stale repairs are reverted: if the accrual feed no longer provides an anchor or a cohort for a
participant, the source values are restored. Results therefore never depend on earlier runs, and
match those of a direct build or an incremental refresh.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.columns import (
    is_distinct_from,
    first_matching_label,
    fill_null,
)
from cohortline.operators.changes import (
    CHANGE_TYPE,
    INSERTED,
    OLD_VALUES,
    UNCHANGED,
    UPDATED,
)
from cohortline.plans.master_data.repair import REPAIRS
from cohortline.sources.schemas import (
    PARTICIPANTS,
    SUBMITTED_VISITS,
    VISIT_OFFSETS,
    TableSchema,
)
from cohortline.sources.store import CommitMetadata, Store, StoredTable, TableVersion
from cohortline.sources.study import Study

MASTER_TABLES = (VISIT_OFFSETS, PARTICIPANTS, SUBMITTED_VISITS)

_DIGEST = "delivered_digest"


def merge_stored_repairs(source_study: Study, store: Store) -> Study:
    """Return the study with its stored master tables merged with new and corrected source rows."""
    merged = {
        schema.name: _merge(
            schema, store.table(with_digest(schema)), source_study.table(schema.name)
        )
        for schema in MASTER_TABLES
    }
    return source_study.with_tables(**merged)


def store_changes(
    merged: Study, store: Store, schema: TableSchema, notes: CommitMetadata
) -> TableVersion:
    """Repair one table of a study returned by ``merge_stored_repairs``, and write the changed rows.

    New source rows are always written, but only count as changes if the repair modifies them.
    """
    change_type = first_matching_label(
        {
            INSERTED: F.isnull("was_stored"),
            UPDATED: is_distinct_from("before", F.struct(*schema.columns)),
            UNCHANGED: F.col("is_fresh"),
        }
    )
    repaired = _with_previous_row(schema, REPAIRS[schema.name](merged))
    repaired = _revert_stale_repairs(schema, repaired)
    classified = schema.conform(
        repaired, _DIGEST, "was_stored", change_type.alias(CHANGE_TYPE)
    )
    table = store.table(with_digest(schema))
    return table.put(
        classified.dropna(subset=CHANGE_TYPE), notes, ~fill_null("was_stored", False)
    )


def with_digest(schema: TableSchema) -> TableSchema:
    """Return a master table's storage schema, which adds the source digest column."""
    return replace(schema, columns={**schema.columns, _DIGEST: "bigint"})


def _with_previous_row(schema: TableSchema, repaired: DataFrame) -> DataFrame:
    """Add a ``before`` struct: the row superseded by a correction, or else the pre-repair row."""
    old_values = {
        name: F.col(OLD_VALUES)[name]
        for name in repaired.schema[OLD_VALUES].dataType.names
    }
    unrepaired = F.struct(
        *[old_values.get(name, F.col(name)).alias(name) for name in schema.columns]
    )
    return repaired.withColumn("before", F.coalesce("superseded", unrepaired))


def _revert_stale_repairs(schema: TableSchema, repaired: DataFrame) -> DataFrame:
    """Restore source values where the accrual feed no longer supports a repair.

    Offsets are skipped because they are recomputed on each run and are unused without a visit.
    """
    if schema is VISIT_OFFSETS:
        return repaired
    is_stale = ~F.col("is_reported") & F.isnotnull("delivered")
    restored_cols = {
        name: F.when(is_stale, F.col("delivered")[name]).otherwise(F.col(name))
        for name in schema.columns
    }
    return repaired.withColumns(restored_cols)


def _merge(schema: TableSchema, table: StoredTable, source_df: DataFrame) -> DataFrame:
    """Merge stored and source rows by key, adding ``was_stored`` and ``is_fresh`` (new or corrected).

    ``superseded`` is only set for corrected rows, and ``delivered`` only for previously repaired
    rows, so most rows pass through the repair joins without a second copy of their values.
    The join uses flat columns, so column pruning lets a repair shuffle and sort only those it uses.
    """
    key_cols = list(schema.key)
    value_cols = [name for name in schema.columns if name not in key_cols]

    def prefix_columns(df: DataFrame, prefix: str, digest: Column) -> DataFrame:
        renamed_cols = [F.col(name).alias(f"{prefix}_{name}") for name in value_cols]
        return df.select(*key_cols, *renamed_cols, digest)

    def build_struct(prefix: str) -> Column:
        field_cols = {
            name: name if name in key_cols else f"{prefix}_{name}"
            for name in schema.columns
        }
        return F.struct(
            *[F.col(column).alias(name) for name, column in field_cols.items()]
        )

    # xxhash64 ignores nulls, so include null indicators to capture their positions.
    digest = F.xxhash64(*schema.columns, *map(F.isnull, schema.columns))
    old_df = prefix_columns(table.read(), "old", F.col(_DIGEST).alias("known_digest"))
    new_df = prefix_columns(schema.conform(source_df), "new", digest.alias(_DIGEST))
    joined = old_df.withColumn("was_stored", F.lit(True)).join(new_df, key_cols, "full")
    was_stored = F.isnotnull("was_stored")
    is_current = F.isnotnull(_DIGEST)
    if "loaded_at" in schema.columns:
        # A streaming job may already have stored a newer version of the row than the source has.
        is_current &= fill_null(F.col("new_loaded_at") >= F.col("old_loaded_at"), True)
    is_fresh = is_current & is_distinct_from(_DIGEST, "known_digest")
    was_repaired = (
        is_current
        & ~is_fresh
        & is_distinct_from(build_struct("old"), build_struct("new"))
    )
    merged_cols = [
        F.when(is_fresh, F.col(f"new_{name}"))
        .otherwise(F.col(f"old_{name}"))
        .alias(name)
        for name in value_cols
    ]
    return joined.select(
        *key_cols,
        *merged_cols,
        F.coalesce(_DIGEST, "known_digest").alias(_DIGEST),
        F.when(was_stored & is_fresh, build_struct("old")).alias("superseded"),
        F.when(was_repaired, build_struct("new")).alias("delivered"),
        was_stored.alias("was_stored"),
        is_fresh.alias("is_fresh"),
    )
