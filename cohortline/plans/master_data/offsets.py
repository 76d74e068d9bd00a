"""First-visit offsets, which convert the submitted feed's raw days to study days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.operators.changes import CHANGE_TYPE, merge_rows
from cohortline.sources.schemas import VISIT_OFFSETS
from cohortline.sources.store import Store
from cohortline.sources.study import Study


def compute_offsets(study: Study) -> DataFrame:
    """Return each participant's minimum raw visit day, or null if none of their visits is dated."""
    visits = study.submitted_visits.filter(F.col("participant_id").isNotNull())
    return visits.groupBy("participant_id").agg(F.min("raw_day").alias("offset_value"))


def repair_offsets(study: Study) -> DataFrame:
    """Upsert recomputed offsets into the offset table and tag rows with their change type."""
    return merge_rows(study.visit_offsets, compute_offsets(study), VISIT_OFFSETS.key)


def refresh_offsets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the repaired offset table and return it with each row's change type."""
    table = Store(spark, store_dir).table(VISIT_OFFSETS)
    version = table.replace(repair_offsets(Study.read(spark, data_dir)))
    return table.written_rows(version).select(
        "participant_id", "offset_value", CHANGE_TYPE
    )
