"""Vial-level views of the chain of custody from visit to specimen to vial to receipt.

A pooled specimen can account for a large share of all vials, which skews the join key. These plans
therefore start from the vials, look up their parents, and union in the parents with no children.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import first_matching_label, fill_null
from cohortline.functions.text import extract_site_code
from cohortline.operators.frames import union_by_name
from cohortline.operators.skew import lookup
from cohortline.plans.samples.vials import (
    get_valid_aliquots,
    get_valid_specimens,
    with_receipts,
)
from cohortline.sources.schemas import TableSchema
from cohortline.sources.store import Store
from cohortline.sources.study import Study

CUSTODY_EXPORT = TableSchema(
    "vial_custody",
    {
        "site": "string",
        "visit_id": "string",
        "specimen_id": "string",
        "specimen_type": "string",
        "aliquot_id": "string",
        "aliquot_volume": "decimal(18,4)",
        "received_volume": "decimal(18,4)",
        "vial_status": "string",
        "stage": "string",
    },
)

_SPLITS_PER_SITE = 4


def join_specimens_and_vials(study: Study) -> DataFrame:
    """Full outer join valid specimens and valid vials, recording each row's origin in ``side``."""
    specimens = get_valid_specimens(study).select(
        "specimen_id", "visit_id", "specimen_type"
    )
    vials = get_valid_aliquots(study).select(
        "specimen_id", "aliquot_id", "aliquot_volume"
    )
    joined = lookup(
        vials, specimens.withColumn("side", F.lit("both")), "specimen_id", "left"
    )
    unmatched = _find_unmatched_parents(specimens, vials, "specimen_id").withColumn(
        "side", F.lit("left_only")
    )
    return union_by_name([joined, unmatched]).select(
        "specimen_id",
        "aliquot_id",
        "visit_id",
        "specimen_type",
        "aliquot_volume",
        fill_null("side", "right_only").alias("side"),
    )


def build_custody_chains(study: Study) -> DataFrame:
    """Build all complete and partial chains from submitted visits, including withdrawn rows."""
    visits = study.submitted_visits.select("visit_id")
    all_specimens = study.biospecimens.select(
        "visit_id", "specimen_id", "specimen_type"
    )
    specimens = lookup(all_specimens, visits, "visit_id")
    aliquots = study.aliquots.select("specimen_id", "aliquot_id", "aliquot_volume")
    chains = union_by_name(
        [
            lookup(
                with_receipts(aliquots, study),
                specimens,
                "specimen_id",
                sized_by=aliquots,
            ),
            _find_unmatched_parents(specimens, aliquots, "specimen_id"),
            _find_unmatched_parents(visits, all_specimens, "visit_id"),
        ]
    )
    stages = {
        "received": F.col("received_at").isNotNull(),
        "aliquot": F.col("aliquot_id").isNotNull(),
        "specimen": F.col("specimen_id").isNotNull(),
    }
    labels = {
        "site": extract_site_code("visit_id"),
        "stage": first_matching_label(stages, default="visit"),
    }
    return CUSTODY_EXPORT.conform(chains.withColumns(labels))


def _find_unmatched_parents(
    parents: DataFrame, children: DataFrame, join_key: str
) -> DataFrame:
    return parents.join(children.select(join_key).distinct(), join_key, "left_anti")


def specimen_vial_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid specimens to valid vials, keeping unmatched rows from both sides."""
    return join_specimens_and_vials(Study.read(spark, data_dir))


def vial_custody_export(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export the custody chains partitioned by site, overwriting any previous export."""
    table = Store(spark, store_dir).table(CUSTODY_EXPORT)
    salt = F.pmod(F.hash("visit_id", "specimen_id", "aliquot_id"), _SPLITS_PER_SITE)
    chains = build_custody_chains(Study.read(spark, data_dir)).withColumn("share", salt)
    # Rebalance to avoid one file per task and site; Spark splits oversized partitions.
    version = table.replace(
        chains.hint("rebalance", "site", "share"), partition_by=["site"]
    )
    # Empty partition values are read back as null. No site code is null, so restore them to "".
    return table.read(version).fillna({"site": ""})
