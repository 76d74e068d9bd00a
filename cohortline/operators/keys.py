"""Filter large tables to the keys affected by a change.

Any number of keys is summarized as a few ranges by sorting them and splitting at the largest gaps.
The ranges are pushed down to the scan, where Parquet skips the files, row groups and pages outside
them. For a table roughly sorted by key, the data read is thus proportional to the ranges covered.
A semi join with the keys then drops the non-matching rows within those ranges.

Ranges over sparse keys cover most of a large table. For a sorted table, the sparsest ranges are
therefore replaced by IN lists, which read one page per key.
"""

from bisect import bisect_right
from collections.abc import Sequence
from functools import cached_property, reduce
from itertools import groupby
from operator import itemgetter, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cohortline.sources.scratch import broadcast_if_small

# More ranges would fit sparse keys better, but the predicate would be too large to compile.
MAX_RANGES = 48

# Each task that opens a file receives the listed keys and checks its pages against every one.
MAX_LISTED_KEYS = 8_192

# Spark pushes an IN list to Parquet as a chain of equalities, which is traversed recursively. For
# a list longer than this setting, only the min and max are used to skip pages.
_KEYS_PER_IN_FILTER = 200
_IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"

# Binary search step sizes for finding the length of two ids' common prefix.
_PREFIX_STEPS = (32, 16, 8, 4, 2, 1)

_KEY = "_wanted_key"


class KeySet:
    """The distinct non-null values of a single-column DataFrame of any size. Nulls never match.

    The keys are sorted and split into ranges lazily, when a scan first needs them.
    """

    def __init__(self, keys: DataFrame):
        self._keys = broadcast_if_small(keys.toDF(_KEY).dropna().distinct())
        self._filters: dict[tuple[str, int], Column] = {}

    @cached_property
    def ranges(self) -> list[tuple]:
        """Up to ``MAX_RANGES`` sorted, inclusive ``(first, last)`` ranges covering the keys."""
        return _split_at_largest_gaps(self._keys, MAX_RANGES)

    def as_table(self, column: str) -> DataFrame:
        """Return the keys as a DataFrame with the given column name."""
        return self._keys.toDF(column)

    def around(
        self, df: DataFrame, column: str, num_pages: int | None = 0
    ) -> DataFrame:
        """Apply a pushdown filter that keeps all matching rows and possibly others in the ranges.

        For a table sorted by the column, ``num_pages`` is the number of pages the keys span, or
        None if unknown. It caps the number of listed keys, as more would skip hardly any pages.
        """
        max_listed = (
            MAX_LISTED_KEYS if num_pages is None else min(num_pages, MAX_LISTED_KEYS)
        )
        conf = df.sparkSession.conf
        if (
            max_listed > MAX_RANGES
            and int(conf.get(_IN_FILTER_THRESHOLD_SETTING)) < _KEYS_PER_IN_FILTER
        ):
            conf.set(_IN_FILTER_THRESHOLD_SETTING, _KEYS_PER_IN_FILTER)
        if (column, max_listed) not in self._filters:
            self._filters[column, max_listed] = self._filter(column, max_listed)
        return df.filter(self._filters[column, max_listed])

    def matching(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows matching the keys, using a semi join with no pushdown filter."""
        return df.join(self._keys, F.col(column) == F.col(_KEY), "left_semi")

    def narrow(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows matching the keys, using a pushdown filter and then a semi join."""
        return self.matching(self.around(df, column), column)

    def _filter(self, column: str, max_listed: int) -> Column:
        """Build the predicate, using IN lists for ranges that split entirely into single keys."""
        if max_listed <= MAX_RANGES or _are_single_keys(self.ranges):
            return _is_in_ranges(F.col(column), self.ranges)
        starts, listed_keys, ranges = [first for first, _ in self.ranges], [], []
        fine_ranges = _split_at_largest_gaps(self._keys, max_listed)
        for _, group in groupby(
            fine_ranges, lambda subrange: bisect_right(starts, subrange[0])
        ):
            subranges = list(group)
            if _are_single_keys(subranges):
                listed_keys += map(itemgetter(0), subranges)
            else:
                ranges.append((subranges[0][0], subranges[-1][1]))
        chunks = (
            listed_keys[i : i + _KEYS_PER_IN_FILTER]
            for i in range(0, len(listed_keys), _KEYS_PER_IN_FILTER)
        )
        in_filters = [_is_in_keys(column, keys) for keys in chunks]
        return reduce(or_, in_filters, _is_in_ranges(F.col(column), ranges))


def _are_single_keys(ranges: Sequence[tuple]) -> bool:
    return all(first == last for first, last in ranges)


def _is_in_keys(column: str, keys: Sequence[str | int]) -> Column:
    """Build an ``isin`` filter without a JVM call per key. Hex encoding avoids string escaping."""
    literals = (
        (
            f"CAST(X'{key.encode().hex()}' AS STRING)"
            if isinstance(key, str)
            else f"{key:d}"
        )
        for key in keys
    )
    return F.expr(f"`{column}` IN ({', '.join(literals)})")


def _split_at_largest_gaps(keys: DataFrame, max_ranges: int) -> list[tuple]:
    """Split the keys at their largest gaps into at most ``max_ranges`` sorted ranges.

    Each split gives one range start and one range end. The split before a partition's first key
    uses that partition's last key as its range end.
    """
    num_partitions = min(max(len(keys.inputFiles()), 1), MAX_RANGES // 2)
    partitioned = keys.repartitionByRange(num_partitions, _KEY).withColumn(
        "slice", F.spark_partition_id()
    )
    window = Window.partitionBy("slice").orderBy(_KEY)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gaps = partitioned.select(
        F.lag(_KEY).over(window).alias("before"),
        F.col(_KEY).alias("after"),
        F.max(_KEY).over(unbounded_window).alias("last"),
    )
    splits = (
        _sort_gaps_descending(gaps)
        .select("after", F.coalesce("before", "last"))
        .take(max_ranges)
    )
    return list(zip(*map(sorted, zip(*splits))))


def _sort_gaps_descending(gaps: DataFrame) -> DataFrame:
    """Sort gaps largest first. Strings rank by shortest common prefix, then character distance."""
    before = F.col("before")
    after = F.col("after")
    prefix_len = F.col("shared")
    if isinstance(gaps.schema["after"].dataType, IntegralType):
        return gaps.orderBy(
            (after.cast("decimal(20, 0)") - before).desc_nulls_first(), after
        )
    gaps = gaps.withColumn("shared", F.lit(0))
    for step in _PREFIX_STEPS:
        prefix_matches = F.startswith(before, F.left(after, prefix_len + step))
        gaps = gaps.withColumn("shared", prefix_len + step * prefix_matches.cast("int"))
    char_diff = F.ascii(F.substr(after, prefix_len + 1)) - F.ascii(
        F.substr(before, prefix_len + 1)
    )
    return gaps.withColumn("rise", char_diff).orderBy(
        prefix_len.asc_nulls_first(), F.desc("rise"), after
    )


def _is_in_ranges(key: Column, ranges: Sequence[tuple]) -> Column:
    if not ranges:
        return F.lit(False)
    return (
        (key >= ranges[0][0]) & (key <= ranges[-1][1]) & _is_outside_gaps(key, ranges)
    )


def _is_outside_gaps(key: Column, ranges: Sequence[tuple]) -> Column:
    """Unroll a binary search into comparisons that Parquet can check against its statistics."""
    if len(ranges) == 1:
        return F.lit(True)
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    below_gap = key <= lower[-1][1]
    above_gap = key >= upper[0][0]
    return (below_gap & _is_outside_gaps(key, lower)) | (
        above_gap & _is_outside_gaps(key, upper)
    )
