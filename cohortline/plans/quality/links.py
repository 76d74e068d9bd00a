"""Referential integrity checks for broken foreign keys and specimens linked to the wrong participant."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import fill_null
from cohortline.operators.components import connected_components
from cohortline.operators.frames import union_by_name
from cohortline.operators.groups import Groups
from cohortline.operators.skew import run_per_key
from cohortline.plans.samples.vials import get_valid_specimens
from cohortline.sources.schemas import INPUT_TABLES
from cohortline.sources.scratch import materialize
from cohortline.sources.study import Study

# Maps each parent table to its child tables and their foreign key columns.
FOREIGN_KEYS = {
    "participants": {
        "submitted_visits": "participant_id",
        "visit_offsets": "participant_id",
        "submitted_doses": "participant_id",
        "biospecimens": "participant_id",
        "accrual_participants": "participant_id",
    },
    "accrual_participants": {
        "accrual_visits": "participant_id",
        "accrual_doses": "participant_id",
    },
    "submitted_visits": {"test_reports": "visit_id", "biospecimens": "visit_id"},
    "biospecimens": {"aliquots": "specimen_id"},
    "aliquots": {"vial_receipts": "current_label"},
}


def audit_foreign_keys_to(study: Study, parent: str) -> DataFrame:
    """Count each child table's total rows and rows with a null or dangling foreign key.

    Parent and child keys are unioned and counted in a single aggregation to avoid joins.
    """
    (primary_key,), children = INPUT_TABLES[parent].key, FOREIGN_KEYS[parent]
    all_ids = union_by_name(
        study.table(table).select(
            F.col(column).alias("id"), F.lit(table).alias("table")
        )
        for table, column in {parent: primary_key, **children}.items()
    )
    id_counts = all_ids.groupBy("id").agg(
        *[
            F.count_if(F.col("table") == table).alias(table)
            for table in (parent, *children)
        ]
    )
    is_dangling = F.isnotnull("id") & (F.col(parent) == 0)

    def build_audit_struct(child: str) -> Column:
        row_count = F.col(child)
        return F.struct(
            F.lit(child).alias("child_table"),
            F.lit(parent).alias("parent_table"),
            fill_null(F.sum(row_count), 0).alias("child_rows"),
            fill_null(F.sum(F.when(F.isnull("id"), row_count)), 0).alias("null_rows"),
            fill_null(F.sum(F.when(is_dangling, row_count)), 0).alias("dangling_rows"),
            F.count_if(is_dangling & (row_count > 0)).alias("dangling_ids"),
        )

    return id_counts.agg(
        F.array(*map(build_audit_struct, children)).alias("audits")
    ).select(F.inline("audits"))


def audit_foreign_keys(study: Study) -> DataFrame:
    """Audit every foreign key relationship in the study."""
    return union_by_name(
        audit_foreign_keys_to(study, parent) for parent in FOREIGN_KEYS
    )


def find_mixups(study: Study) -> DataFrame:
    """Count valid specimens whose participant differs from their visit's, per participant pair."""
    specimen_counts = (
        get_valid_specimens(study)
        .groupBy("visit_id", F.col("participant_id").alias("labelled_as"))
        .count()
    )
    visits = study.submitted_visits.select(
        "visit_id", F.col("participant_id").alias("taken_from")
    )
    return (
        specimen_counts.join(visits, "visit_id")
        .filter(F.col("labelled_as") != F.col("taken_from"))
        .groupBy("labelled_as", "taken_from")
        .agg(F.sum("count").alias("specimens"))
    )


def cluster_mixups(study: Study) -> DataFrame:
    """Assign each participant involved in a mix-up to a cluster using connected components."""
    mixups = materialize(find_mixups(study))
    mislabelled_counts = mixups.groupBy(F.col("labelled_as").alias("node")).agg(
        F.sum("specimens").alias("specimens")
    )
    components = connected_components(mixups, "labelled_as", "taken_from")

    def add_cluster_totals(df: DataFrame, clusters: Groups) -> DataFrame:
        return clusters.totals(
            df, cluster_size=F.count("*"), mixed_specimens=F.sum("specimens")
        )

    node_counts = components.join(mislabelled_counts, "node", "left")
    return run_per_key(
        "component", [node_counts], add_cluster_totals, sized_by=[components]
    ).select(
        F.col("node").alias("participant_id"),
        F.col("component").alias("cluster_id"),
        "cluster_size",
        "mixed_specimens",
    )


def broken_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that an inner join would silently drop for each foreign key in the study."""
    return audit_foreign_keys(Study.read(spark, data_dir))


def specimen_mixup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of participants linked directly or transitively by specimen mix-ups."""
    return cluster_mixups(Study.read(spark, data_dir))
