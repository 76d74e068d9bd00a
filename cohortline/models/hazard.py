"""A Cox model of first infections, with the number of prior shots as a time-varying exposure.

The partial likelihood, stratified by site and using Breslow's method for ties, depends only on
participant counts by exposure for each site and day. Spark builds that table once, and each Newton
step is one aggregation over it.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import fill_null
from cohortline.models.newton import Likelihood, coefficient, maximize_likelihood
from cohortline.operators.intervals import count_covering_intervals
from cohortline.plans.infections.follow_up import (
    SHOT_COUNTS,
    exposure_interval,
    build_follow_up,
)
from cohortline.sources.schemas import TableSchema
from cohortline.sources.scratch import materialize
from cohortline.sources.study import Study

# Exposure levels, compared against the reference level of zero shots.
TERMS = {1: "one_shot", 2: "two_shots", 3: "three_or_more"}

HAZARD_RATIOS = TableSchema(
    "infection_hazard_model",
    {"term": "string", "hazard_ratio": "double", "infections": "bigint"},
)


def count_risk_sets(study: Study) -> DataFrame:
    """Count at-risk and infected participants by exposure, per site and day with an infection."""
    intervals = {}
    for shots in SHOT_COUNTS:
        first_day, last_day = exposure_interval(shots)
        end_day = F.col("end_day")
        infection_day = F.when(
            F.col("infected") & end_day.between(first_day, last_day), end_day
        )
        intervals[f"at_risk_{shots}"] = (first_day, last_day)
        intervals[f"infected_{shots}"] = (infection_day, infection_day)
    infections = sum(F.col(f"infected_{shots}") for shots in SHOT_COUNTS)
    daily_counts = count_covering_intervals(build_follow_up(study), "site", intervals)
    return daily_counts.withColumn("infections", infections).filter(infections > 0)


def partial_likelihood() -> Likelihood:
    """Build the log-likelihood term for one site and day, whose infections share a risk set."""
    betas = {shots: coefficient(index) for index, shots in enumerate(TERMS)}
    weights = {
        shots: F.col(f"at_risk_{shots}") * F.exp(betas[shots]) for shots in TERMS
    }
    total_weight = sum(weights.values(), F.col("at_risk_0"))
    proportions = {shots: weight / total_weight for shots, weight in weights.items()}
    observed = {shots: F.col(f"infected_{shots}") for shots in TERMS}
    infections = F.col("infections")
    expected = {
        shots: infections * proportion for shots, proportion in proportions.items()
    }
    return Likelihood(
        value=sum(observed[k] * betas[k] for k in TERMS)
        - infections * F.log(total_weight),
        gradient=[observed[k] - expected[k] for k in TERMS],
        curvature=[
            [expected[j] * (int(j == k) - proportions[k]) for k in TERMS] for j in TERMS
        ],
    )


def fit_hazard_ratios(study: Study) -> DataFrame:
    """Fit the Cox model and return the hazard ratio and infection count per exposure level."""
    risk_sets = materialize(count_risk_sets(study))
    totals = risk_sets.agg(
        *[fill_null(F.sum(f"infected_{shots}"), 0) for shots in TERMS]
    ).first()
    betas = maximize_likelihood(risk_sets, partial_likelihood())
    records = [
        {"term": term, "hazard_ratio": math.exp(beta), "infections": infections}
        for term, beta, infections in zip(TERMS.values(), betas, totals)
    ]
    return HAZARD_RATIOS.from_records(risk_sets.sparkSession, records)


def infection_hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hazard ratios for a first infection by number of shots, stratified by site."""
    return fit_hazard_ratios(Study.read(spark, data_dir))
