"""K-means clustering of participants by visit frequency and follow-up duration."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import fill_null
from cohortline.models.newton import UNLIMITED_ITERATIONS
from cohortline.parallel import run_concurrently
from cohortline.plans.participation.attendance import compute_visit_intervals
from cohortline.sources.scratch import materialize
from cohortline.sources.study import Study

NUM_CLUSTERS = 5
FEATURE_COLUMNS = ("visit_days", "span_days", "longest_gap")

# K-means converges to a local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 4


def build_attendance_features(study: Study) -> DataFrame:
    """Compute each participant's number of distinct visit days, follow-up span and longest gap."""
    return (
        compute_visit_intervals(study)
        .groupBy("participant_id")
        .agg(
            F.count("*").alias("visit_days"),
            F.max("study_day").alias("span_days"),
            fill_null(F.max("gap_days"), 0).alias("longest_gap"),
        )
    )


def cluster_attendance(study: Study, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Add a ``cluster_id`` to the attendance features, fitting duplicates as one weighted point."""
    participants = materialize(build_attendance_features(study))
    points = materialize(participants.groupBy(*FEATURE_COLUMNS).count())
    feature_array = F.array(*FEATURE_COLUMNS)
    sample_points = sorted(
        point for (point,) in points.select(feature_array).take(num_clusters + 1)
    )
    if len(sample_points) <= num_clusters:
        # Spark's k-means fails with so few distinct points, so assign each to its own cluster.
        position = F.array_position(
            F.lit(sample_points).cast("array<array<bigint>>"), feature_array
        )
        return participants.withColumn("cluster_id", (position - 1).cast("int"))

    features = _standardized_log_features(participants)
    points = points.withColumn("features", features)
    column_params = {"weightCol": "count", "predictionCol": "cluster_id"}
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=UNLIMITED_ITERATIONS, **column_params)
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        participants.sparkSession,
        [partial(kmeans.fit, points) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(participants.withColumn("features", features)).drop(
        "features"
    )


def _standardized_log_features(participants: DataFrame) -> Column:
    """Build a vector of log1p features, each scaled to mean 0 and variance 1 (0 if constant)."""
    logs = [F.log1p(name) for name in FEATURE_COLUMNS]
    moments = participants.agg(
        *[F.struct(F.avg(log), F.stddev_pop(log)) for log in logs]
    ).first()
    scaled = [
        (log - mean) / (stddev or 1.0) for log, (mean, stddev) in zip(logs, moments)
    ]
    return array_to_vector(F.array(*scaled))


def visit_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster participants into five patterns by visit frequency and follow-up duration."""
    return cluster_attendance(Study.read(spark, data_dir))
