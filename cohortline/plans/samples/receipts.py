"""Reconciliation of the vials listed by sites against the central store's receipts."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.functions.columns import (
    explode_matching_labels,
    first_matching_label,
    fill_null,
)
from cohortline.functions.records import is_void_aliquot, is_void_specimen
from cohortline.functions.text import extract_site_code
from cohortline.plans.samples import vials
from cohortline.sources.study import Study
from cohortline.vocabulary import ALL

VOLUME_TOLERANCE_ML = Decimal("0.1")
DELAY_PERCENTILES = (50, 90, 99)


def find_discrepancies(study: Study) -> DataFrame:
    """Return one row for each discrepancy between a receipt and the site's listing."""
    aliquots = study.aliquots.withColumn("void_aliquot", is_void_aliquot()).drop(
        "aliquot_comment"
    )
    specimens = study.biospecimens.select(
        "specimen_id", "specimen_type", is_void_specimen().alias("void_specimen")
    )
    receipts = vials.with_specimens_and_receipts(aliquots, specimens, study, "right")
    volume_diff = F.abs(F.col("aliquot_volume") - F.col("received_volume"))
    is_empty = fill_null(vials.has_status("Empty"), False)
    issues = {
        "unknown_label": F.col("void_aliquot").isNull(),
        "void_but_received": F.col("void_aliquot") | F.col("void_specimen"),
        "material_mismatch": F.lower("material_type") != F.lower("specimen_type"),
        "volume_mismatch": (volume_diff > F.lit(VOLUME_TOLERANCE_ML)) & ~is_empty,
        "received_before_listed": F.col("received_at") < F.col("loaded_at"),
    }
    return receipts.select(
        F.col("aliquot_id").alias("current_label"),
        explode_matching_labels(issues).alias("issue"),
        "specimen_id",
    )


def age_outstanding_vials(study: Study) -> DataFrame:
    """Aggregate valid vials with no receipt by site, material and age as of the latest listing."""
    latest_loaded_at = study.aliquots.agg(F.max("loaded_at")).scalar()
    age = F.col("age")
    age_bands = {"0-30": age <= 30, "31-90": age <= 90, "91-365": age <= 365}
    by_specimen = (
        vials.with_receipts_by_specimen(vials.get_valid_aliquots(study), study)
        .filter(F.isnull("received_at"))
        .withColumn("age", F.datediff(latest_loaded_at, "loaded_at"))
        .groupBy(
            "specimen_id",
            extract_site_code("aliquot_id").alias("site"),
            first_matching_label(age_bands, default="366+").alias("age_band"),
        )
        .agg(
            F.count("*").alias("vials"),
            F.sum(fill_null("aliquot_volume", 0)).alias("volume"),
            F.max("age").alias("age"),
        )
    )
    materials = {
        "serum": vials.is_serum("specimen_type"),
        "pbmc": vials.is_pbmc("specimen_type"),
    }
    specimens = vials.get_valid_specimens(study).select(
        "specimen_id",
        first_matching_label(materials, default="other").alias("material"),
    )
    return (
        by_specimen.join(specimens, "specimen_id")
        .groupBy("site", "material", "age_band")
        .agg(
            F.sum("vials").alias("vials"),
            F.count("*").alias("specimens"),
            F.sum("volume").cast("double").alias("total_volume"),
            F.max("age").alias("oldest_days"),
        )
    )


def summarize_receipt_delays(study: Study) -> DataFrame:
    """Compute the min, max and percentiles of days from listing to receipt, per site and overall.

    Delays are whole days, so a histogram is as compact as a quantile sketch and is also exact.
    """
    delays = vials.with_receipts(study.aliquots, study, "inner").select(
        extract_site_code("aliquot_id").alias("site"),
        F.datediff("received_at", "loaded_at").alias("days"),
    )
    histogram = (
        delays.groupBy("site", "days")
        .count()
        .withColumn("site", F.explode(F.array("site", F.lit(ALL))))
    )
    window = Window.partitionBy("site")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("count").over(window.orderBy("days")),
            "vials": F.sum("count").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        meets_threshold = F.col("so_far") * 100 >= F.col("vials") * percent
        return F.min(F.when(meets_threshold, F.col("days"))).alias(f"p{percent}_days")

    return cumulative.groupBy("site", "vials").agg(
        F.min("days").alias("min_days"),
        *map(percentile, DELAY_PERCENTILES),
        F.max("days").alias("max_days"),
    )


def vial_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report received vials that do not match what the site submitted."""
    return find_discrepancies(Study.read(spark, data_dir))


def shipment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of vials that sites have listed but the central store has not received."""
    return age_outstanding_vials(Study.read(spark, data_dir))


def approx_receipt_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median and tail percentiles of the delay between vial listing and receipt."""
    return summarize_receipt_delays(Study.read(spark, data_dir))
