"""Logistic regression on categorical predictors, and the study's participant holdout rule."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.columns import ColumnOrName
from cohortline.models.newton import UNLIMITED_ITERATIONS
from cohortline.operators.frames import union_by_name
from cohortline.sources.scratch import materialize, create_temporary_folder

# Participants whose id ends in one of these digits are held out of training for model evaluation.
HELD_OUT_DIGITS = ("0", "5")

# Standard deviation of the zero-mean prior on each effect, in log-odds.
_TYPICAL_EFFECT = 0.5

# A value's effect is the sum of this many hashed weights. Two values may collide on one hash but
# rarely on all, so the model size can stay fixed regardless of cardinality.
_NUM_HASHES = 2
_NUM_FEATURES = 2**16

_MIN_PROBABILITY = 1e-6


def is_held_out(id_col: ColumnOrName, place: int = -1) -> Column:
    """Check whether the id's character at position ``place`` (default last) is a holdout digit."""
    return F.substring(id_col, place, 1).isin(*HELD_OUT_DIGITS)


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def predict_probability(
    df: DataFrame, predictors: Sequence[str], label: str
) -> DataFrame:
    """Train on the labelled rows that are not ``held_out``, then score all rows.

    An effect is fitted for every predictor value, including null. The result replaces the
    predictor columns with ``probability``.
    """
    df = materialize(df)
    salts = [(f"{name}/{i}", name) for name in predictors for i in range(_NUM_HASHES)]
    terms = F.array(
        [F.concat_ws("=", F.lit(salt), name) for salt, name in salts]
    ).alias("values")
    train_df = (
        df.filter(F.col(label).isNotNull() & ~F.col("held_out"))
        .groupBy(*predictors, label)
        .count()
        .select(terms, F.col(label).alias("label"), "count")
    )
    passthrough_cols = [name for name in df.columns if name not in predictors]
    scored_df = _fit(train_df).transform(
        _hash_features(df.select(*passthrough_cols, terms))
    )
    raw_probability = vector_to_array(F.col("probability"))[1]
    probability = _MIN_PROBABILITY + (1 - 2 * _MIN_PROBABILITY) * raw_probability
    return scored_df.select(*passthrough_cols, probability.alias("probability"))


def _hash_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        numFeatures=_NUM_FEATURES, inputCol="values", outputCol="features"
    ).transform(df)


def _fit(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression of ``label`` on hashed ``values``, weighted by ``count``."""
    # One pseudo-observation per class keeps the fit finite on single-class or empty input.
    pseudo_df = train_df.sparkSession.range(2, numPartitions=1).select(
        F.lit([""]).alias("values"),
        (F.col("id") == 1).alias("label"),
        F.lit(1).alias("count"),
    )
    train_df = materialize(
        union_by_name([train_df, pseudo_df]).withColumn(
            "label", F.col("label").cast("int")
        )
    )
    (num_examples,) = train_df.agg(F.sum("count")).first()
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_NUM_HASHES / (num_examples * _TYPICAL_EFFECT**2),
        standardization=False,
        tol=1e-4,
        maxIter=UNLIMITED_ITERATIONS,
    )
    # Save and reload the model to drop its training summary. The summary references the session,
    # which Spark 4.1 cannot serialize to tasks once it has observed a write.
    model_path = f"{create_temporary_folder(train_df.sparkSession)}/model"
    estimator.fit(_hash_features(train_df)).save(model_path)
    return LogisticRegressionModel.load(model_path)
