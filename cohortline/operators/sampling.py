"""Reproducible, exact-size stratified sampling for groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.sources.scratch import broadcast_if_small

# A large group's sample spans about this many buckets, which are ranked in separate tasks.
_HISTOGRAM_BUCKETS = 1_024
_HASH_RANGE = 2**63


def sample_stratified(
    df: DataFrame, group_col: str, id_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample ``1 / one_in`` of each group's rows, rounded up, without replacement.

    Rows are ranked by a hash of their unique id, and the lowest hashes are selected. A histogram
    of the hashes shows which buckets hold selected rows and how many rows precede each, so only
    those buckets are shuffled and sorted. Adds ``draw_number`` and ``group_size``; rows with a
    null group are dropped.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 1)
    # Only tiny groups sample beyond twice the expected hash cutoff, so those hashes share a bucket.
    bucket = F.least(
        F.floor(row_hash / (_HASH_RANGE / one_in / _HISTOGRAM_BUCKETS)),
        F.lit(2 * _HISTOGRAM_BUCKETS),
    )
    hashed = df.withColumns({"_ticket": row_hash, "_bucket": bucket})

    group_window = Window.partitionBy(group_col)
    rows_before = F.sum("count").over(group_window.orderBy("_bucket")) - F.col("count")
    histogram = hashed.groupBy(group_col, "_bucket").count()
    buckets = histogram.select(
        group_col,
        "_bucket",
        rows_before.alias("_rows_before"),
        F.sum("count").over(group_window).alias("group_size"),
    )
    sample_size = F.ceil(F.col("group_size") / one_in)
    sampled_buckets = broadcast_if_small(
        buckets.filter(F.col("_rows_before") < sample_size)
    )

    bucket_window = Window.partitionBy(group_col, "_bucket").orderBy("_ticket", id_col)
    draw_number = F.col("_rows_before") + F.row_number().over(bucket_window)
    return (
        hashed.join(sampled_buckets, [group_col, "_bucket"])
        .withColumn("draw_number", draw_number.cast("int"))
        .filter(F.col("draw_number") <= sample_size)
        .drop("_ticket", "_bucket", "_rows_before")
    )
