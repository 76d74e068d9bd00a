"""Join and union helpers shared by several operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.columns import ColumnOrName

# Number of trailing characters stripped from an id to get its partitioning prefix.
_SERIAL_SUFFIX_LENGTH = 2


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join with null-safe equality, so null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )


def join_partitioned(
    left: DataFrame,
    right: DataFrame,
    key: str | Sequence[str],
    num_partitions: int | None,
) -> DataFrame:
    """Left join to a table with one row per key, using ``num_partitions`` or Spark's default plan.

    With a partition count, a shuffle hash join avoids sorting either side. Each task holds its
    partition of the right table in memory, so the count must scale with that table's size.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return _maybe_repartition(left, keys, num_partitions).join(
        _maybe_hint_shuffle_hash(
            _maybe_repartition(right, keys, num_partitions), num_partitions
        ),
        keys,
        "left",
    )


def join_salting_nulls(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Left join on a string key that is null in many left rows.

    A plain join would send all those rows to one task. Here they are salted with the ``spread_by``
    columns and still match nothing. See ``join_partitioned`` for ``num_partitions``.
    """
    salted_key = F.coalesce(key, F.concat_ws("/", *spread_by))
    condition = (salted_key == F.col("_right_key")) & F.col(key).isNotNull()
    right = _maybe_hint_shuffle_hash(
        _maybe_repartition(right, [key], num_partitions), num_partitions
    ).withColumnRenamed(key, "_right_key")
    return (
        _maybe_repartition(left, [salted_key], num_partitions)
        .join(right, condition, "left")
        .drop("_right_key")
    )


def join_colocated_by_prefix(
    left: DataFrame, right: DataFrame, key: str, num_partitions: int | None = None
) -> DataFrame:
    """Left join on a unique string id, colocating consecutively numbered ids in one partition.

    A plain join scatters a parent's children, so a later aggregation by parent gains nothing from
    partial aggregation. Few ids can share a prefix, so this adds no skew, and ids in any other
    format still join correctly. See ``join_partitioned`` for ``num_partitions``.
    """
    partitions = num_partitions or get_shuffle_partitions(left)
    partition_id = F.pmod(
        F.hash(F.left(key, F.length(key) - _SERIAL_SUFFIX_LENGTH)), partitions
    )

    def partition_by_prefix(df: DataFrame) -> DataFrame:
        return df.withColumn("_task", partition_id).repartitionById(partitions, "_task")

    return (
        partition_by_prefix(left)
        .join(
            _maybe_hint_shuffle_hash(partition_by_prefix(right), num_partitions),
            [key, "_task"],
            "left",
        )
        .drop("_task")
    )


def _maybe_repartition(
    df: DataFrame, keys: Sequence[ColumnOrName], num_partitions: int | None
) -> DataFrame:
    return df.repartition(num_partitions, *keys) if num_partitions else df


def _maybe_hint_shuffle_hash(df: DataFrame, num_partitions: int | None) -> DataFrame:
    return df.hint("shuffle_hash") if num_partitions else df
