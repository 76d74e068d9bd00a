"""Pick lists and audit samples from the central store's vial inventory."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.text import extract_site_code
from cohortline.operators.groups import Groups
from cohortline.operators.ordered import group_sum, row_number, running_sum
from cohortline.operators.sampling import sample_stratified
from cohortline.operators.skew import run_per_key
from cohortline.plans.samples import vials
from cohortline.sources.scratch import materialize
from cohortline.sources.study import Study

PICK_VOLUME_ML = Decimal("2.0")
AUDIT_ONE_IN = 100


def serum_in_stock(study: Study) -> DataFrame:
    """Return the valid, non-empty serum vials in stock, with their visit ids."""
    specimens = (
        vials.get_valid_specimens(study).select("specimen_id", "visit_id").dropna()
    )
    aliquots = vials.get_valid_aliquots(study).select("specimen_id", "aliquot_id")
    in_stock = vials.is_serum("material_type") & vials.has_status("In")
    return (
        vials.with_specimens_and_receipts(aliquots, specimens, study, "inner")
        .filter(in_stock & (F.col("received_volume") > 0) & F.isnotnull("visit_id"))
        .select("visit_id", "aliquot_id", "received_volume")
    )


def pick_serum(study: Study, target_volume: Decimal = PICK_VOLUME_ML) -> DataFrame:
    """Select the fewest vials per visit that reach ``target_volume``, largest first.

    Visits with insufficient stock are excluded.
    """

    def select_vials(stock: DataFrame, visit_groups: Groups) -> DataFrame:
        ranked = visit_groups.sort(
            stock, [F.desc("received_volume"), "aliquot_id"]
        ).add(
            pick_order=row_number(),
            running_volume=running_sum("received_volume"),
            stock_volume=group_sum("received_volume"),
            stock_vials=group_sum(F.lit(1)),
        )
        is_needed = F.col("running_volume") - F.col("received_volume") < F.lit(
            target_volume
        )
        return ranked.rows.filter(
            is_needed & (F.col("stock_volume") >= F.lit(target_volume))
        )

    return run_per_key(
        "visit_id", [materialize(serum_in_stock(study))], select_vials
    ).select(
        "visit_id",
        F.col("pick_order").cast("int"),
        "aliquot_id",
        F.col("received_volume").cast("double"),
        F.col("running_volume").cast("double"),
        "stock_vials",
    )


def draw_audit_sample(
    study: Study, one_in_n: int = AUDIT_ONE_IN, seed: int = 0
) -> DataFrame:
    """Sample ``1 / one_in_n`` of each site's stored vials, rounded up. Deterministic per seed."""
    stock = study.vial_receipts.filter(vials.has_status("In")).select(
        extract_site_code("current_label").alias("site"), "current_label"
    )
    return sample_stratified(stock, "site", "current_label", one_in_n, seed).select(
        "site", "draw_number", "current_label", F.col("group_size").alias("stock_vials")
    )


def serum_pick_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fewest stored vials that supply 2 ml of serum from each visit."""
    return pick_serum(Study.read(spark, data_dir))


def vial_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 1% random sample of each site's stored vials for a freezer audit."""
    return draw_audit_sample(Study.read(spark, data_dir))
