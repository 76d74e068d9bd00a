"""Replicate rows according to a count column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.operators.frames import get_shuffle_partitions

_COPIES_PER_BLOCK = 10_000


def repeat_rows(df: DataFrame, count_col: str, spread: bool = True) -> DataFrame:
    """Repeat each row by its positive ``count_col``, numbering copies from 1 in ``copy_number``.

    Copies are generated in blocks to avoid building large arrays. With ``spread``, rows that span
    several blocks are repartitioned first, so no single task has to expand a large count.
    """
    block_size = F.lit(_COPIES_PER_BLOCK)
    blocks = df.withColumn(
        "_start", F.explode(F.sequence(F.lit(1), F.col(count_col), block_size))
    )
    if spread:
        is_large = F.col(count_col) > block_size
        repartitioned = blocks.filter(is_large).repartition(get_shuffle_partitions(df))
        blocks = blocks.filter(~is_large).union(repartitioned)
    copy_numbers = F.sequence(
        "_start", F.least(F.col("_start") + block_size - 1, count_col)
    )
    return blocks.withColumn("copy_number", F.explode(copy_numbers)).drop("_start")
