"""A single job that runs the offset, anchor and cohort repairs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.operators.changes import CHANGE_TYPE, OLD_VALUES, is_change
from cohortline.operators.frames import union_by_name
from cohortline.parallel import run_concurrently
from cohortline.plans.master_data.anchors import repair_anchors
from cohortline.plans.master_data.cohorts import repair_cohorts
from cohortline.plans.master_data.offsets import repair_offsets
from cohortline.sources.schemas import INPUT_TABLES
from cohortline.sources.store import Store
from cohortline.sources.study import Study

# No repair reads a column that another one writes, so they can run in any order.
REPAIRS = {
    "visit_offsets": repair_offsets,
    "participants": repair_anchors,
    "submitted_visits": repair_cohorts,
}

_LOGGED_COLUMN = {
    "visit_offsets": "offset_value",
    "participants": "anchor_date",
    "submitted_visits": "cohort",
}


def store_repairs(study: Study, store: Store) -> DataFrame:
    """Write the three repaired tables and return a change log of inserted and updated rows."""
    jobs = [partial(_store_repair, study, store, name) for name in REPAIRS]
    return union_by_name(run_concurrently(store.spark, jobs))


def _store_repair(study: Study, store: Store, name: str) -> DataFrame:
    table = store.table(INPUT_TABLES[name])
    version = table.replace(REPAIRS[name](study))
    (key_column,) = table.schema.key
    logged_column = _LOGGED_COLUMN[name]
    changed_rows = table.written_rows(version).filter(is_change())
    return changed_rows.select(
        F.lit(name).alias("table_name"),
        F.col(key_column).alias("row_id"),
        CHANGE_TYPE,
        F.col(OLD_VALUES)[logged_column].cast("string").alias("old_value"),
        F.col(logged_column).cast("string").alias("new_value"),
    )


def repair_master_data(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Repair offsets, anchors and cohorts, and return a change log with old and new values."""
    return store_repairs(Study.read(spark, data_dir), Store(spark, store_dir))
