"""Handle data skew by processing heavy keys, which have too many rows for one task, separately.

The remaining keys are partitioned across as many tasks as their row count requires. Which keys are
classified as heavy affects only how the work is distributed, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.operators.frames import get_shuffle_partitions, union_by_name
from cohortline.operators.groups import Groups, HeavyGroups
from cohortline.sources.scratch import broadcast_if_small, materialize

HEAVY_ROWS_SETTING = "spark.cohortline.heavyKeyRows"
DEFAULT_HEAVY_ROWS = 200_000

TASK_ROWS_SETTING = "spark.cohortline.rowsPerTask"
DEFAULT_TASK_ROWS = 250_000

# Expected sample size and number of tasks for a key exactly at the row limit.
_SAMPLE_ROWS_AT_LIMIT = 200
_TASKS_AT_ROW_LIMIT = 8

_KEY = "_heavy_key"

# Filters a DataFrame to either its heavy or its ordinary keys, given a key expression.
KeyFilter = Callable[[DataFrame, Column], DataFrame]


@dataclass(frozen=True)
class HeavyKeys:
    """An arbitrarily large table of heavy keys, if any, and the number of tasks they need.

    ``ordinary_tasks`` is the number of tasks for all other keys, or None to let Spark choose.
    """

    keys: DataFrame | None = None
    tasks: int = 0
    ordinary_tasks: int | None = None

    def split(
        self, key: str, build_plan: Callable[[KeyFilter, Groups], DataFrame]
    ) -> DataFrame:
        """Run a plan separately for the ordinary keys and any heavy keys, and union the results.

        ``build_plan`` must apply the key filter it receives to all its inputs.
        """
        groups = Groups(key, self.ordinary_tasks)
        if self.keys is None:
            return build_plan(lambda df, _: df, groups)
        ordinary_df = build_plan(partial(self._route, "left_anti"), groups)
        heavy_df = build_plan(
            partial(self._route, "left_semi"), HeavyGroups(key, self.tasks)
        )
        return ordinary_df.unionByName(heavy_df)

    def _route(self, how: str, df: DataFrame, key: Column) -> DataFrame:
        return df.join(self.keys, key.eqNullSafe(F.col(_KEY)), how)


@dataclass(frozen=True)
class KeyCounts:
    """Per-key row counts for a set of tables, used to find heavy keys without sampling the tables.

    ``rows`` has the key followed by a count column named after each table. ``largest`` holds the
    maximum of each count, and ``totals`` its sum. Counts are additive, so they can be updated
    incrementally from new rows alone.
    """

    rows: DataFrame
    largest: Mapping[str, int]
    totals: Mapping[str, int] = field(default_factory=dict)

    def plus(self, new_keys: Mapping[str, DataFrame]) -> KeyCounts:
        """Return the counts updated with new rows, given as a DataFrame of keys for each table."""
        key, *tables = self.rows.columns
        increments = [
            df.toDF(key).withColumn(table, F.lit(1)) for table, df in new_keys.items()
        ]
        sums = [F.zeroifnull(F.sum(table)).alias(table) for table in tables]
        merged = materialize(
            union_by_name([self.rows, *increments]).groupBy(key).agg(*sums)
        )
        maxima = [F.zeroifnull(F.max(table)).alias(table) for table in tables]
        largest, totals = merged.agg(F.struct(*maxima), F.struct(*sums)).first()
        return KeyCounts(merged, largest.asDict(), totals.asDict())

    def covers(self, tables: Sequence[str]) -> bool:
        """Return whether counts exist for all the given tables."""
        return set(tables) <= self.largest.keys()

    def heavy(self, tables: Sequence[str], row_limit: int | None = None) -> HeavyKeys:
        """Find the keys with more than ``row_limit`` rows across the given tables.

        Nothing is read if the maximum counts rule out heavy keys. Otherwise a heavy key must exceed
        its share of the limit in some table, so Parquet can skip the pages where no count does.
        """
        row_limit = row_limit or get_heavy_row_limit(self.rows.sparkSession)
        tasks = tasks_for(self.rows, sum(self.totals.get(table, 0) for table in tables))
        if sum(self.largest[table] for table in tables) <= row_limit:
            return HeavyKeys(ordinary_tasks=tasks)
        counts = [F.col(table) for table in tables]
        candidates = self.rows.filter(
            reduce(or_, [count > row_limit // len(counts) for count in counts])
        )
        totals = candidates.select(self.rows.columns[0], reduce(add, counts))
        return replace(
            _select_heavy_keys(totals.toDF(_KEY, "count"), row_limit),
            ordinary_tasks=tasks,
        )


def get_heavy_row_limit(spark: SparkSession) -> int:
    """Return the row count above which a key is distributed across several tasks."""
    return int(spark.conf.get(HEAVY_ROWS_SETTING, str(DEFAULT_HEAVY_ROWS)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows per task for ordinary keys."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def find_heavy_keys(keys: DataFrame, row_limit: int | None = None) -> HeavyKeys:
    """Sample a single-column DataFrame to estimate which keys have over ``row_limit`` rows."""
    row_limit = row_limit or get_heavy_row_limit(keys.sparkSession)
    fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / row_limit)
    counts = keys.toDF(_KEY).sample(fraction, seed=0).groupBy(_KEY).count()
    return _select_heavy_keys(counts, row_limit, fraction)


def _select_heavy_keys(
    counts: DataFrame, row_limit: int, fraction: float = 1.0
) -> HeavyKeys:
    count = F.col("count")
    limit = row_limit * fraction
    sums = [
        F.zeroifnull(F.sum(F.when(cond, count)))
        for cond in (count > limit, count <= limit)
    ]
    heavy_row_count, ordinary_row_count = counts.agg(*sums).first()
    ordinary_tasks = tasks_for(counts, ordinary_row_count / fraction)
    if not heavy_row_count:
        return HeavyKeys(ordinary_tasks=ordinary_tasks)
    heavy_keys = broadcast_if_small(counts.filter(count > limit).select(_KEY))
    tasks = math.ceil(_TASKS_AT_ROW_LIMIT * heavy_row_count / limit)
    max_tasks = max(
        get_shuffle_partitions(counts),
        tasks_for(counts, heavy_row_count / fraction) or 0,
    )
    return HeavyKeys(heavy_keys, min(tasks, max_tasks), ordinary_tasks)


def tasks_for(df: DataFrame, row_count: float) -> int | None:
    """Return the task count for ``row_count`` rows in whole waves, or None if one wave is enough.

    Spark never adds partitions to a shuffle, and coalesces them by compressed size. A chain of
    windows buffers each row uncompressed, once per sort, so it needs much smaller partitions.
    """
    min_tasks = math.ceil(row_count / get_rows_per_task(df.sparkSession))
    wave_size = min(
        df.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(df)
    )
    return (
        math.ceil(min_tasks / wave_size) * wave_size if min_tasks > wave_size else None
    )


def run_per_key(
    key: str,
    dfs: Sequence[DataFrame],
    plan: Callable[..., DataFrame],
    sized_by: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Run ``plan(*dfs, groups)`` with skew handling. A key's result must depend only on its rows.

    ``sized_by`` optionally provides DataFrames cheaper to sample for heavy keys than ``dfs``.
    """

    def build_plan(key_filter: KeyFilter, groups: Groups) -> DataFrame:
        return plan(*[key_filter(df, F.col(key)) for df in dfs], groups)

    keys = union_by_name(df.select(key) for df in sized_by or dfs)
    return find_heavy_keys(keys).split(key, build_plan)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table with one row per key, without shuffling the rows of heavy keys."""
    return run_per_key(
        key,
        [df, lookup_df],
        lambda left, right, groups: groups.lookup(left, right, how),
        sized_by=[df if sized_by is None else sized_by],
    )
