"""Sample totals for study managers and researchers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.functions.columns import first_matching_label, fill_null
from cohortline.functions.dates import month_label
from cohortline.functions.text import extract_participant_id, extract_site_code
from cohortline.plans.per_participant import run_per_participant
from cohortline.plans.samples.collection import (
    build_sample_collection,
    consistent_quantities,
    stated_quantities,
)
from cohortline.plans.samples.totals import aggregate_vials_by_visit, with_sample_totals
from cohortline.plans.samples.vials import get_valid_aliquots
from cohortline.plans.timeline.build import build_timeline_rows
from cohortline.plans.timeline.events import EVENT_TABLES
from cohortline.sources.schemas import SAMPLE_COLLECTION
from cohortline.sources.study import Study
from cohortline.vocabulary import ALL, NONE

SHORTLIST_LENGTH = 10

# 2**14 HyperLogLog registers estimate a distinct count with a standard error below 1%.
_SKETCH_BITS = 14


def roll_up_fulfilment(samples: DataFrame) -> DataFrame:
    """Roll up the sample table by site and month, with totals. Unknown quantities count as 0."""
    quantity_cols = [
        name for name, dtype in SAMPLE_COLLECTION.columns.items() if dtype == "double"
    ]
    labelled = samples.withColumns(
        {
            "site": extract_site_code("participant_id"),
            "event_month": fill_null(month_label("event_date"), NONE),
        }
    )
    monthly_totals = labelled.groupBy("site", "event_month").agg(
        F.count("*").alias("visits"),
        *[F.sum(F.greatest(name, F.lit(0.0))).alias(name) for name in quantity_cols],
    )
    totals = monthly_totals.rollup("site", "event_month").agg(
        *[F.sum(name).alias(name) for name in ("visits", *quantity_cols)]
    )
    rate = F.try_divide("serum_received", "serum_planned")
    return totals.fillna(ALL).withColumn("serum_rate", rate)


def timeline_with_serum(study: Study) -> DataFrame:
    """Build the timeline with the sample table's ``serum_received``, without building that table."""
    visits = run_per_participant(study, build_timeline_rows, EVENT_TABLES)
    stated = stated_quantities()
    return (
        with_sample_totals(visits, study, unique_by=list(SAMPLE_COLLECTION.key))
        .withColumns(
            {name: stated[name] for name in ("serum_submitted", "serum_received")}
        )
        .withColumn("serum_received", consistent_quantities()["serum_received"])
    )


def cube_available_serum(timeline: DataFrame) -> DataFrame:
    """Aggregate ``serum_received`` by cohort, dose and time since dose, with all subtotals."""
    days = F.col("days_since_dose")
    dose_windows = {
        "181+": days > 180,
        "61-180": days > 60,
        "14-60": days > 13,
        "0-13": days >= 0,
    }
    visits = timeline.filter(F.col("serum_received") > 0).select(
        fill_null("cohort", NONE).alias("cohort"),
        fill_null("dose_status", NONE).alias("dose_status"),
        first_matching_label(dose_windows, default=NONE).alias("dose_window"),
        "participant_id",
        "serum_received",
    )
    cube = visits.cube("cohort", "dose_status", "dose_window").agg(
        F.count("*").alias("visits"),
        F.count_distinct("participant_id").alias("donors"),
        F.sum("serum_received").alias("serum_received"),
    )
    return cube.fillna(ALL)


def rank_serum_series(study: Study, top_n: int = SHORTLIST_LENGTH) -> DataFrame:
    """Return each site's ``top_n`` participants by visits with received serum, then by volume."""
    with_serum = aggregate_vials_by_visit(study).filter(F.col("serum_received") > 0)
    participant_totals = (
        study.submitted_visits.filter(F.col("participant_id").isNotNull())
        .join(with_serum, "visit_id")
        .groupBy("participant_id")
        .agg(
            F.count("*").alias("serum_visits"),
            F.sum("serum_received").alias("serum_received"),
        )
        .withColumn("site", extract_site_code("participant_id"))
    )
    # Spark also applies the rank limit before the shuffle, so only top-N candidates are shuffled.
    rank_window = Window.partitionBy("site").orderBy(
        F.desc("serum_visits"), F.desc("serum_received"), "participant_id"
    )
    return participant_totals.select(
        "site",
        F.row_number().over(rank_window).alias("site_rank"),
        "participant_id",
        "serum_visits",
        F.col("serum_received").cast("double"),
    ).filter(F.col("site_rank") <= top_n)


def estimate_donors(study: Study) -> DataFrame:
    """Count valid vials and estimate distinct donors per site and load month, with all totals.

    Each vial is added to one HyperLogLog sketch; totals merge the sketches to avoid a rescan.
    """
    monthly_sketches = (
        get_valid_aliquots(study)
        .groupBy(
            extract_site_code("aliquot_id").alias("site"),
            month_label("loaded_at").alias("load_month"),
        )
        .agg(
            F.count("*").alias("vials"),
            F.hll_sketch_agg(extract_participant_id("aliquot_id"), _SKETCH_BITS).alias(
                "donors"
            ),
        )
    )
    totals = monthly_sketches.cube("site", "load_month").agg(
        F.sum("vials").alias("vials"),
        F.hll_sketch_estimate(F.hll_union_agg("donors")).alias("donors"),
    )
    return totals.fillna(ALL)


def sample_fulfilment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum planned, submitted and received quantities by site and month, by site, and overall."""
    return roll_up_fulfilment(build_sample_collection(Study.read(spark, data_dir)))


def sample_availability_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report received serum volume by cohort, dose and time since dose."""
    return cube_available_serum(timeline_with_serum(Study.read(spark, data_dir)))


def top_serum_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top ten participants by number of visits with received serum."""
    return rank_serum_series(Study.read(spark, data_dir))


def approx_donor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct donors per site and load month for a progress dashboard."""
    return estimate_donors(Study.read(spark, data_dir))
