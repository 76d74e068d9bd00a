"""The sample collection result table: the date and sample quantities of each timeline visit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import fill_null
from cohortline.functions.numbers import parse_number
from cohortline.operators.groups import Groups
from cohortline.parallel import run_concurrently
from cohortline.plans.per_participant import VISIT_TABLES, run_per_participant
from cohortline.plans.quality.issues import find_missing_anchors
from cohortline.plans.samples.totals import with_sample_totals
from cohortline.plans.timeline.visits import (
    from_preferred_feed,
    number_visits,
    pair_feeds,
)
from cohortline.sources.schemas import SAMPLE_COLLECTION, TableSchema
from cohortline.sources.store import Store
from cohortline.sources.study import Study
from cohortline.vocabulary import (
    ACCRUAL,
    DEFAULT_ANCHOR,
    SUBMITTED,
    UNKNOWN_DAY,
    UNKNOWN_QUANTITY,
)

DEFAULT_ANCHOR_USERS = TableSchema(
    "participants_with_default_anchor", {"participant_id": "string"}
)


def build_visit_schedule(study: Study, people: Groups) -> DataFrame:
    """Return the timeline's visits with their calendar dates and planned quantities.

    Dates are offsets from the corrected anchor date, so the accrual feed's anchor takes precedence.
    If a visit number has multiple reports, the maximum planned quantities apply to all of them.
    """
    anchor_aggs = {
        f"{feed}_anchor": F.max(F.when(F.col("feed") == feed, F.col("anchor_date")))
        for feed in (SUBMITTED, ACCRUAL)
    }
    planned_aggs = {
        "serum_planned": F.max(parse_number("serum_plan_text")),
        "pbmc_planned": F.max(parse_number("pbmc_plan_text")),
    }
    visits = number_visits(study, people, by_number=planned_aggs, **anchor_aggs)
    submitted_anchor = F.when(F.col("has_submitted_visit"), F.col("submitted_anchor"))
    anchor = F.coalesce("accrual_anchor", submitted_anchor, F.lit(DEFAULT_ANCHOR))
    dated_visits = visits.withColumn(
        "event_date", F.date_add(anchor, fill_null("study_day", UNKNOWN_DAY))
    )
    paired_visits = pair_feeds(
        dated_visits,
        "visit_id",
        "visit_number",
        "event_date",
        "serum_planned",
        "pbmc_planned",
    )
    return paired_visits.select(
        "participant_id",
        "visit_index",
        "submitted.visit_id",
        from_preferred_feed("event_date").alias("event_date"),
        "accrual.serum_planned",
        "accrual.pbmc_planned",
    )


def stated_quantities() -> dict[str, Column]:
    """Return expressions for the six quantities net of errors, with a sentinel for unknown values.

    The study subtracts the volume of erroneous PBMC vials from the vial count, so that count can
    be fractional or negative.
    """
    quantities = {
        "serum_planned": F.col("serum_planned"),
        "serum_submitted": F.col("serum_submitted") - F.col("serum_error"),
        "serum_received": F.col("serum_received"),
        "pbmc_planned": F.col("pbmc_planned"),
        "pbmc_submitted": F.col("pbmc_submitted") - F.col("pbmc_error"),
        "pbmc_received": F.col("pbmc_received"),
    }
    return {
        name: fill_null(quantity.cast("double"), UNKNOWN_QUANTITY)
        for name, quantity in quantities.items()
    }


def consistent_quantities() -> dict[str, Column]:
    """Return expressions that adjust stated quantities so that received <= submitted <= planned.

    For serum, received is capped at submitted; for PBMC, submitted is raised to at least received.
    The sentinel for unknown quantities is compared like any other number.
    """
    pbmc_submitted = F.greatest("pbmc_submitted", "pbmc_received")
    return {
        "serum_planned": F.greatest("serum_planned", "serum_submitted"),
        "serum_received": F.least("serum_received", "serum_submitted"),
        "pbmc_planned": F.greatest("pbmc_planned", pbmc_submitted),
        "pbmc_submitted": pbmc_submitted,
    }


def build_unadjusted_samples(study: Study) -> DataFrame:
    """Build the sample table without consistency adjustments."""
    visits = run_per_participant(study, build_visit_schedule, VISIT_TABLES)
    visits = with_sample_totals(visits, study, unique_by=list(SAMPLE_COLLECTION.key))
    return SAMPLE_COLLECTION.conform(visits.withColumns(stated_quantities()))


def build_sample_collection(study: Study) -> DataFrame:
    """Build the sample table: one row per timeline key, with its date and quantities."""
    return build_unadjusted_samples(study).withColumns(consistent_quantities())


def list_adjustments(study: Study) -> DataFrame:
    """Return one row per known quantity whose published value differs from its stated value."""
    quantity_structs = [
        F.struct(
            F.lit(name).alias("quantity"),
            F.col(name).alias("stated"),
            adjusted.alias("published"),
        )
        for name, adjusted in consistent_quantities().items()
    ]
    unpivoted = build_unadjusted_samples(study).select(
        *SAMPLE_COLLECTION.key, F.inline(F.array(*quantity_structs))
    )
    stated = F.col("stated")
    return unpivoted.filter(
        (stated != UNKNOWN_QUANTITY) & (stated != F.col("published"))
    )


def sample_collection(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the sample table and a table of participants assigned the default anchor date."""
    study = Study.read(spark, data_dir)
    store = Store(spark, store_dir)
    samples, _ = run_concurrently(
        spark,
        [
            lambda: store.publish(SAMPLE_COLLECTION, build_sample_collection(study)),
            lambda: store.publish(DEFAULT_ANCHOR_USERS, find_missing_anchors(study)),
        ],
    )
    return samples


def quantity_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the site and central store quantities that the sample table silently overrides."""
    return list_adjustments(Study.read(spark, data_dir))
