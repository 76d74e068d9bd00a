"""Change detection and upserts for keyed tables. All value comparisons are null-safe."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.columns import is_distinct_from, first_matching_label

CHANGE_TYPE = "change_type"
OLD_VALUES = "old_values"

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
RETAINED = "kept"
REJECTED = "refused"

# The change types for which a write reports row counts.
COUNTED_CHANGE_TYPES = (INSERTED, UPDATED, REJECTED)


class ConflictingRowsError(ValueError):
    """Raised when a batch contains conflicting rows for the same key, or a row with a null key."""


def count_changes(changes: DataFrame) -> dict[str, int]:
    """Count rows by change type. Raise ``ConflictingRowsError`` if any row is rejected."""
    counts = dict(changes.groupBy(CHANGE_TYPE).count().collect())
    raise_on_conflicts(counts)
    return {INSERTED: 0, UPDATED: 0, **counts}


def raise_on_conflicts(counts: Mapping[str, int]) -> None:
    """Raise ``ConflictingRowsError`` if the counts by change type include rejected rows."""
    if counts.get(REJECTED):
        raise ConflictingRowsError(
            f"{counts[REJECTED]} keys are null or have differing rows"
        )


def is_change() -> Column:
    """Return whether a row is labelled as inserted or updated."""
    return F.col(CHANGE_TYPE).isin(INSERTED, UPDATED)


def update_columns(
    df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None
) -> DataFrame:
    """Update columns on the rows that match ``where``, and return all rows.

    Each row is labelled ``UPDATED`` or ``UNCHANGED``, with its previous values in ``old_values``.
    """
    if where is not None:
        assignments = {
            name: F.when(where, expr).otherwise(F.col(name))
            for name, expr in assignments.items()
        }
    updated = df.withColumns({OLD_VALUES: F.struct(*assignments), **assignments})
    change_type = first_matching_label(
        {UPDATED: is_distinct_from(OLD_VALUES, F.struct(*assignments))},
        default=UNCHANGED,
    )
    return updated.withColumn(CHANGE_TYPE, change_type)


def merge_rows(
    target: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert a batch with one row per key, and return the full merged table.

    Each row is labelled ``INSERTED``, ``UPDATED``, ``UNCHANGED``, or ``RETAINED`` if its key is not
    in the batch, with its previous values in ``old_values``. Target-only columns are preserved.
    """
    values = _values(batch, key_cols)
    target_only_cols = [name for name in target.columns if name not in batch.columns]
    old = target.select(*key_cols, values.alias(OLD_VALUES), *target_only_cols)
    new = batch.select(*key_cols, values.alias("_new"))
    change_type = first_matching_label(
        {
            INSERTED: F.col(OLD_VALUES).isNull(),
            RETAINED: F.col("_new").isNull(),
            UPDATED: is_distinct_from(OLD_VALUES, "_new"),
        },
        default=UNCHANGED,
    )
    return (
        old.join(new, list(key_cols), "full")
        .withColumns({CHANGE_TYPE: change_type, "_new": F.coalesce("_new", OLD_VALUES)})
        .select(*key_cols, "_new.*", *target_only_cols, CHANGE_TYPE, OLD_VALUES)
    )


def find_changed_rows(
    target: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    buckets: int | None = None,
) -> DataFrame:
    """Return the batch rows that are new or changed, labelled ``INSERTED`` or ``UPDATED``.

    Identical rows are deduplicated. A key with a null column or conflicting rows is ``REJECTED``.
    If the target is bucketed by key, pass its number of ``buckets`` to co-partition the batch.
    """
    values = _values(target, key_cols)
    old = target.select(*key_cols, values.alias(OLD_VALUES))
    has_conflict = is_distinct_from(F.min(values), F.max(values))
    new = batch.groupBy(*key_cols).agg(
        F.min(values).alias("_new"), has_conflict.alias("_has_rival")
    )
    if buckets:
        new = new.repartition(buckets, *key_cols)
    has_null_key = F.array_contains(
        F.array(*[F.isnull(name) for name in key_cols]), True
    )
    change_type = first_matching_label(
        {
            REJECTED: has_null_key | F.col("_has_rival"),
            INSERTED: F.col(OLD_VALUES).isNull(),
            UPDATED: is_distinct_from(OLD_VALUES, "_new"),
        }
    )
    changes = new.join(old, list(key_cols), "left").select(
        *key_cols, "_new.*", change_type.alias(CHANGE_TYPE)
    )
    return changes.filter(F.col(CHANGE_TYPE).isNotNull())


def diff_column_values(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per matched key and changed column, with the old and new values as strings."""
    values = _values(old, key_cols)
    joined = old.select(*key_cols, values.alias("old")).join(
        new.select(*key_cols, values.alias("new")), list(key_cols)
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("old")[name].cast("string").alias("old_value"),
            F.col("new")[name].cast("string").alias("new_value"),
        )
        for name in old.columns
        if name not in key_cols
    ]
    return (
        joined.filter(is_distinct_from("old", "new"))
        .select(*key_cols, F.inline(F.array(*comparisons)))
        .filter(is_distinct_from("old_value", "new_value"))
    )


def drop_superseded_rows(
    df: DataFrame, updates: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Drop rows whose key has an update with a greater ``order_col``, preserving partitioning."""
    newer = updates.select(
        [F.col(name).alias(f"_newer_{name}") for name in (*key_cols, order_col)]
    )
    key_conditions = [F.col(name) == F.col(f"_newer_{name}") for name in key_cols]
    return df.join(
        newer,
        [*key_conditions, F.col(order_col) < F.col(f"_newer_{order_col}")],
        "left_anti",
    )


def _values(df: DataFrame, key_cols: Sequence[str]) -> Column:
    return F.struct(*[name for name in df.columns if name not in key_cols])
