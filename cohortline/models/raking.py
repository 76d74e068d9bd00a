"""Raking weights that calibrate serum donors to all reported participants, by site and cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import fill_null
from cohortline.functions.text import extract_primary_cohort, extract_site_code
from cohortline.plans.samples.vials import is_serum, get_valid_specimens
from cohortline.sources.scratch import broadcast_if_small, materialize
from cohortline.sources.study import Study
from cohortline.vocabulary import NONE

MARGINS = ("site", "cohort")
SWEEPS = 20

_SWEEPS_PER_PLAN = 2


def build_population(study: Study) -> DataFrame:
    """Return the site, primary cohort and serum donor flag of participants with accrual visits."""
    cohort = fill_null(extract_primary_cohort(F.min("cohort")), NONE).alias("cohort")
    site = extract_site_code("participant_id").alias("site")
    participants = study.accrual_visits.groupBy("participant_id").agg(site, cohort)
    serum = get_valid_specimens(study).filter(is_serum("specimen_type"))
    donors = serum.select("participant_id", F.lit(True).alias("is_donor")).distinct()
    return participants.join(donors, "participant_id", "left")


def rake(cells: DataFrame, margins: tuple[str, str], sweeps: int) -> DataFrame:
    """Compute each cell's per-donor ``weight`` from the ``people`` and ``donors`` counts.

    Uses iterative proportional fitting, where a weight is the product of one factor per margin.
    Each sweep updates the margins in turn so that the weighted totals match the population totals,
    using one aggregation over the cells per margin.
    """
    cells = materialize(cells)

    def fit_margin(margin: str, other_factors: DataFrame) -> DataFrame:
        weighted_total = F.sum(F.col("donors") * F.col("factor"))
        joined = cells.join(other_factors, other_factors.columns[0])
        return joined.groupBy(margin).agg(
            F.try_divide(F.sum("people"), weighted_total).alias("factor")
        )

    row_margin, col_margin = margins
    row_factors, col_factors = (
        cells.groupBy(margin).agg(F.lit(1.0).alias("factor")) for margin in margins
    )
    for sweep in range(1, sweeps + 1):
        row_factors = fit_margin(row_margin, col_factors)
        col_factors = fit_margin(col_margin, row_factors)
        if sweep % _SWEEPS_PER_PLAN == 0:
            col_factors = materialize(col_factors)
    joined = cells.join(row_factors.toDF(row_margin, "first_factor"), row_margin).join(
        col_factors, col_margin
    )
    return joined.select(
        *margins, (F.col("first_factor") * F.col("factor")).alias("weight")
    )


def compute_donor_weights(study: Study, sweeps: int = SWEEPS) -> DataFrame:
    """Return each donor's weight. Donors with the same site and cohort get the same weight."""
    population = materialize(build_population(study))
    cells = population.groupBy(*MARGINS).agg(
        F.count("*").alias("people"), F.count_if("is_donor").alias("donors")
    )
    weights = broadcast_if_small(rake(cells, MARGINS, sweeps))
    weighted_donors = population.filter("is_donor").join(weights, list(MARGINS))
    return weighted_donors.select("participant_id", *MARGINS, "weight")


def raked_donor_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight serum donors to be representative of all reported participants, by site and cohort."""
    return compute_donor_weights(Study.read(spark, data_dir))
