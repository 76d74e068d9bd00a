"""Logistic regression of test positivity on prior vaccination."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.functions.columns import fill_null
from cohortline.models.classifier import logistic
from cohortline.models.newton import Likelihood, coefficient, maximize_likelihood
from cohortline.operators.frames import union_by_name
from cohortline.plans.infections.episodes import conclusive_tests
from cohortline.plans.master_data.offsets import compute_offsets
from cohortline.plans.vaccination.shots import shot_days
from cohortline.sources.schemas import TableSchema
from cohortline.sources.scratch import materialize
from cohortline.sources.study import Study

PREDICTORS = ("shots", "hundred_days_since_shot")

COEFFICIENTS = TableSchema(
    "positivity_model",
    {"term": "string", "coefficient": "double", "observations": "bigint"},
)


def count_observations(study: Study) -> DataFrame:
    """Count test days by predictor values and outcome, for participants with a known offset.

    The predictors depend only on day differences, so raw days need no conversion to study days.
    """
    shots = shot_days(study).withColumn("shot_day", F.col("raw_day").cast("bigint"))
    tests_by_day = conclusive_tests(study).groupBy("participant_id", "raw_day")
    outcomes = tests_by_day.agg(F.bool_or("is_positive").alias("is_positive"))
    known_offsets = compute_offsets(study).dropna()
    events = union_by_name([outcomes, shots]).join(
        known_offsets, "participant_id", "left_semi"
    )
    cumulative_window = Window.partitionBy("participant_id").orderBy("raw_day")
    days_since_shot = fill_null(
        F.col("raw_day") - F.max("shot_day").over(cumulative_window), 0
    )
    observations = events.select(
        F.count("shot_day").over(cumulative_window).alias("shots"),
        (days_since_shot / 100).alias("hundred_days_since_shot"),
        F.col("is_positive").cast("double").alias("outcome"),
    )
    return observations.dropna().groupBy(*PREDICTORS, "outcome").count()


def logistic_likelihood() -> Likelihood:
    """Build the log-likelihood term for one group of identical observations."""
    terms = [F.lit(1.0), *map(F.col, PREDICTORS)]
    log_odds = sum(coefficient(index) * term for index, term in enumerate(terms))
    count = F.col("count")
    outcome = F.col("outcome")
    prob = logistic(log_odds)
    log_one_plus_odds = F.greatest(log_odds, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(log_odds))
    )
    return Likelihood(
        value=count * (outcome * log_odds - log_one_plus_odds),
        gradient=[count * (outcome - prob) * term for term in terms],
        curvature=[[count * prob * (1 - prob) * a * b for b in terms] for a in terms],
    )


def fit_positivity(study: Study) -> DataFrame:
    """Fit an unpenalized logistic regression and return one row per term."""
    counts = materialize(count_observations(study))
    (num_observations,) = counts.agg(fill_null(F.sum("count"), 0)).first()
    records = [
        {"term": term, "coefficient": value, "observations": num_observations}
        for term, value in zip(
            ("intercept", *PREDICTORS),
            maximize_likelihood(counts, logistic_likelihood()),
        )
    ]
    return COEFFICIENTS.from_records(counts.sparkSession, records)


def positivity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the odds of a positive test by number of shots and time since the last shot."""
    return fit_positivity(Study.read(spark, data_dir))
