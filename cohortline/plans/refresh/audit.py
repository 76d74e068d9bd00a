"""Read-only reconciliation of the stored results against their sources.

A refresh never deletes rows, and an incremental refresh does not detect in-place updates. The two
result tables can therefore silently drift from their sources and from each other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.columns import is_distinct_from, first_matching_label
from cohortline.operators.frames import union_by_name
from cohortline.plans.per_participant import with_heavy_participants
from cohortline.plans.refresh.incremental import RESULT_TABLES, RESULT_BUILDERS
from cohortline.plans.timeline.events import EVENT_TABLES
from cohortline.sources.schemas import TableSchema
from cohortline.sources.store import Store
from cohortline.sources.study import Study

MISSING = "missing"
ORPHANED = "orphaned"
OUTDATED = "outdated"


def audit_results(study: Study, store: Store) -> DataFrame:
    """Return one row per result table and key where the store differs from a full rebuild.

    ``finding`` classifies the stored row as missing, orphaned or outdated. Outdated rows list their
    ``changed_columns``. ``out_of_step`` is true if the key exists in only one of the stored tables.
    The joins reuse the stored tables' bucketing, so only rebuilt rows and findings are shuffled.
    """
    study = with_heavy_participants(study, EVENT_TABLES)
    stored_dfs = [store.table(schema).read() for schema in RESULT_TABLES]
    return union_by_name(
        _diff_result_table(
            schema, RESULT_BUILDERS[schema.name](study), stored_df, other_df
        )
        for schema, stored_df, other_df in zip(
            RESULT_TABLES, stored_dfs, reversed(stored_dfs)
        )
    )


def _diff_result_table(
    schema: TableSchema,
    rebuilt_df: DataFrame,
    stored_df: DataFrame,
    other_df: DataFrame,
) -> DataFrame:
    key_cols = list(schema.key)
    value_cols = [name for name in schema.columns if name not in key_cols]
    actual = stored_df.select(*key_cols, F.struct(*value_cols).alias("stored"))
    expected = schema.conform(rebuilt_df).select(
        *key_cols, F.struct(*value_cols).alias("expected")
    )
    mismatches = actual.join(expected, key_cols, "full").filter(
        is_distinct_from("stored", "expected")
    )

    finding = first_matching_label(
        {MISSING: F.isnull("stored"), ORPHANED: F.isnull("expected")}, OUTDATED
    )
    changed_cols = [
        F.when(is_distinct_from(f"stored.{name}", f"expected.{name}"), name)
        for name in value_cols
    ]
    return mismatches.join(
        other_df.select(*key_cols, F.lit(True).alias("twin")), key_cols, "left"
    ).select(
        F.lit(schema.name).alias("table_name"),
        *key_cols,
        finding.alias("finding"),
        F.when(finding == OUTDATED, F.concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
        (F.isnull("stored") != F.isnull("twin")).alias("out_of_step"),
    )
