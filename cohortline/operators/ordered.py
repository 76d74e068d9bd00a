"""Window calculations over sorted groups of any size.

``SortedGroups`` uses a standard window. ``SlicedGroups`` gives the same results for groups too
large for one task: it range-partitions them into slices, runs the window within each slice, and
combines the result with a one-row summary of each of the other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortline.functions.columns import ColumnOrName, as_column, fill_null
from cohortline.operators.frames import join_null_safe
from cohortline.sources.scratch import broadcast_if_small, materialize

_SLICE = "_slice"
_POSITION = "_place"

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_CUMULATIVE_ROWS = (Window.unboundedPreceding, Window.currentRow)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowCalculation:
    """A calculation over a sorted group, and how to combine its partial results across slices."""

    value: Column
    over_rows: Callable[[str, WindowSpec], Column]
    summarize_slice: Callable[[str], Column]
    over_slices: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> WindowCalculation:
    """Compute the cumulative sum of a non-null value, including the current row."""
    return WindowCalculation(
        as_column(value),
        over_rows=_sum_over(_CUMULATIVE_ROWS),
        summarize_slice=F.sum,
        over_slices=_sum_over(_PRECEDING_ROWS),
        combine=lambda slice_sum, offset: slice_sum + fill_null(offset, 0),
    )


def row_number() -> WindowCalculation:
    """Number the rows of each group, starting at 1."""
    return running_sum(F.lit(1))


def group_sum(value: ColumnOrName) -> WindowCalculation:
    """Sum a value over the whole group."""
    return WindowCalculation(
        as_column(value),
        over_rows=_sum_over(_ALL_ROWS),
        summarize_slice=F.sum,
        over_slices=_sum_over(_ALL_ROWS),
        combine=lambda slice_total, group_total: F.coalesce(group_total, slice_total),
    )


def previous(value: ColumnOrName) -> WindowCalculation:
    """Find the last non-null value before the current row."""
    return WindowCalculation(
        as_column(value),
        over_rows=_last_before,
        summarize_slice=lambda name: F.max_by(name, _position_if_not_null(name)),
        over_slices=_last_before,
        combine=F.coalesce,
    )


def following(value: ColumnOrName) -> WindowCalculation:
    """Find the first non-null value after the current row."""
    return WindowCalculation(
        as_column(value),
        over_rows=_first_after,
        summarize_slice=lambda name: F.min_by(name, _position_if_not_null(name)),
        over_slices=_first_after,
        combine=F.coalesce,
    )


def _sum_over(frame: tuple[int, int]) -> Callable[[str, WindowSpec], Column]:
    return lambda name, window: F.sum(name).over(window.rowsBetween(*frame))


def _last_before(name: str, window: WindowSpec) -> Column:
    return F.last(name, ignorenulls=True).over(window.rowsBetween(*_PRECEDING_ROWS))


def _first_after(name: str, window: WindowSpec) -> Column:
    # Spark rescans an unbounded-following frame for every row; lead() needs only one pass.
    return F.expr(f"lead(`{name}`) IGNORE NULLS").over(window)


def _position_if_not_null(name: str) -> Column:
    return F.when(F.col(name).isNotNull(), F.col(_POSITION))


class SortedGroups:
    """Sorted groups of rows, each small enough for a single task."""

    def __init__(
        self,
        rows: DataFrame,
        group_cols: Sequence[str],
        order_by: Sequence[ColumnOrName],
    ):
        self._rows = rows
        self._group = group_cols
        self._order = order_by

    @property
    def rows(self) -> DataFrame:
        """The rows with all the columns added so far."""
        return self._rows

    def add(self, **calculations: WindowCalculation) -> SortedGroups:
        """Add window calculations as columns, which later calls can reference."""
        window = Window.partitionBy(*self._group).orderBy(*self._order)
        inputs = self._rows.withColumns(
            {name: calc.value for name, calc in calculations.items()}
        )
        results = {
            name: calc.over_rows(name, window) for name, calc in calculations.items()
        }
        return SortedGroups(inputs.withColumns(results), self._group, self._order)


class SlicedGroups(SortedGroups):
    """Sorted groups of rows, range-partitioned into slices that separate tasks process."""

    def __init__(self, sliced_rows: DataFrame, group_cols: Sequence[str]):
        super().__init__(sliced_rows, group_cols, [_POSITION])

    @classmethod
    def cut(
        cls,
        rows: DataFrame,
        group_cols: Sequence[str],
        order_by: Sequence[ColumnOrName],
        num_slices: int,
    ) -> SlicedGroups:
        """Range-partition the rows into slices of roughly equal size, even when many rows tie.

        The tie-breaker and the slice boundaries are nondeterministic, so each is materialized
        before anything depends on it. A retried task then sees the same values.
        """
        rows_with_id = materialize(
            rows.withColumn(_POSITION, F.monotonically_increasing_id())
        )
        sort_keys = [*group_cols, *order_by, _POSITION]
        sliced = (
            rows_with_id.repartitionByRange(num_slices, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumns(
                {
                    _SLICE: F.spark_partition_id(),
                    _POSITION: F.monotonically_increasing_id(),
                }
            )
        )
        return cls(materialize(sliced), group_cols)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE, _POSITION)

    def add(self, **calculations: WindowCalculation) -> SlicedGroups:
        slice_key = [*self._group, _SLICE]
        partials = (
            SortedGroups(self._rows, slice_key, self._order).add(**calculations).rows
        )
        contributions = broadcast_if_small(self._from_other_slices(calculations))
        combined = {
            name: calc.combine(F.col(name), F.col(f"_outside_{name}"))
            for name, calc in calculations.items()
        }
        rows = join_null_safe(partials, contributions, slice_key).withColumns(combined)
        return SlicedGroups(rows.select(partials.columns), self._group)

    def _from_other_slices(
        self, calculations: dict[str, WindowCalculation]
    ) -> DataFrame:
        """Compute the other slices' contribution to each slice of a multi-slice group.

        A boundary splits at most one group, so there are at most two rows per slice.
        """
        summaries = (
            self._rows.withColumns(
                {name: calc.value for name, calc in calculations.items()}
            )
            .groupBy(*self._group, _SLICE)
            .agg(
                *[
                    calc.summarize_slice(name).alias(name)
                    for name, calc in calculations.items()
                ]
            )
        )
        slice_window = Window.partitionBy(*self._group).orderBy(_SLICE)
        contributions = [
            calc.over_slices(name, slice_window).alias(f"_outside_{name}")
            for name, calc in calculations.items()
        ]
        is_split = F.count("*").over(slice_window.rowsBetween(*_ALL_ROWS)) > 1
        per_slice = summaries.select(
            *self._group, _SLICE, is_split.alias("_is_cut"), *contributions
        )
        return per_slice.filter("_is_cut").drop("_is_cut")
