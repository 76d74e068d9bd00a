"""Per-key operations, with separate implementations for ordinary and heavy (skewed) keys.

A plan is written once against ``Groups``. ``cohortline.operators.skew`` routes rows to the
appropriate implementation; both produce the same results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window

from cohortline.functions.columns import ColumnOrName
from cohortline.operators.copies import repeat_rows
from cohortline.operators.frames import join_null_safe
from cohortline.operators.ordered import SlicedGroups, SortedGroups
from cohortline.sources.scratch import broadcast_if_small, materialize


class Groups:
    """Operations for ordinary keys. All partition by the key alone, so chained steps shuffle once.

    ``tasks`` sets the number of partitions. If it is omitted, Spark chooses.
    """

    def __init__(self, key: str, tasks: int | None = None):
        self.key = key
        self._tasks = tasks

    def lookup(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the rows to a lookup table with at most one row per key."""
        return rows.join(lookup_df, self.key, how)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition by key if ``tasks`` is set, before joining a table too large to broadcast."""
        return self._by_key(rows) if self._tasks else rows

    def arrange(self, rows: DataFrame, within: Sequence[str]) -> DataFrame:
        """Pre-sort so that aggregates by key and by key plus ``within`` columns share one sort.

        A task buffers all its rows once for every sort in a chain of steps.
        """
        return (
            self._by_key(rows).sortWithinPartitions(self.key, *within)
            if within
            else rows
        )

    def totals(
        self, rows: DataFrame, within: Sequence[str] = (), **aggregates: Column
    ) -> DataFrame:
        """Add aggregate columns computed over the rows with the same key and ``within`` values."""
        window = Window.partitionBy(self.key, *within)
        totals = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        return self._by_key(rows).withColumns(totals)

    def sort(
        self,
        rows: DataFrame,
        order_by: Sequence[ColumnOrName],
        within: Sequence[str] = (),
    ) -> SortedGroups:
        """Order the rows with the same key and ``within`` values for window calculations."""
        return SortedGroups(self._by_key(rows), [self.key, *within], order_by)

    def repeat(self, rows: DataFrame, count_col: str) -> DataFrame:
        """Repeat each row ``count_col`` times, numbering copies from 1 in ``copy_number``."""
        return repeat_rows(rows, count_col, spread=False)

    def _by_key(self, rows: DataFrame) -> DataFrame:
        if self._tasks:
            return rows.repartition(self._tasks, self.key)
        return rows.repartition(self.key)


class HeavyGroups(Groups):
    """Operations for heavy keys. No step shuffles all of a key's rows to one task.

    Per-key data is small, so it is broadcast to avoid shuffling the rows.
    """

    def __init__(self, key: str, tasks: int):
        super().__init__(key, tasks)

    def lookup(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return rows.join(broadcast_if_small(lookup_df), self.key, how)

    def deal(self, rows: DataFrame) -> DataFrame:
        return rows

    def arrange(self, rows: DataFrame, within: Sequence[str]) -> DataFrame:
        return rows

    def totals(
        self, rows: DataFrame, within: Sequence[str] = (), **aggregates: Column
    ) -> DataFrame:
        # The rows are read twice, so materialize them or each chained step would double the work.
        rows = materialize(rows)
        group_cols = [self.key, *within]
        totals = rows.groupBy(*group_cols).agg(
            *[agg.alias(name) for name, agg in aggregates.items()]
        )
        return join_null_safe(rows, broadcast_if_small(totals), group_cols)

    def sort(
        self,
        rows: DataFrame,
        order_by: Sequence[ColumnOrName],
        within: Sequence[str] = (),
    ) -> SortedGroups:
        return SlicedGroups.cut(rows, [self.key, *within], order_by, self._tasks)

    def repeat(self, rows: DataFrame, count_col: str) -> DataFrame:
        return repeat_rows(rows, count_col, spread=True)
