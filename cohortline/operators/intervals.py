"""Count the intervals that cover each step of an integer axis, without exploding them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.columns import fill_null


def count_covering_intervals(
    df: DataFrame, group_col: str, intervals: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Count the intervals of each kind that cover each step, per group.

    Each row has one inclusive ``(first, last)`` interval of each kind; empty intervals and those
    with a null bound are ignored. The result has a row for each run of steps, ``first_step``
    through ``last_step``, over which the counts are constant.

    Only the net change at each step is shuffled, so a group's size is bounded by the axis length.
    """
    boundary_events = [
        F.when(
            first <= last,
            F.struct(
                F.lit(kind).alias("kind"),
                step.alias("first_step"),
                F.lit(delta).alias("change"),
            ),
        )
        for kind, (first, last) in enumerate(intervals.values())
        for step, delta in ((first.cast("bigint"), 1), (last.cast("bigint") + 1, -1))
    ]
    delta_sums = [
        fill_null(F.sum(F.when(F.col("kind") == kind, F.col("change"))), 0).alias(name)
        for kind, name in enumerate(intervals)
    ]
    deltas = (
        df.select(group_col, F.inline(F.array_compact(F.array(*boundary_events))))
        .groupBy(group_col, "first_step")
        .agg(*delta_sums)
    )
    step_window = Window.partitionBy(group_col).orderBy("first_step")
    runs = deltas.select(
        group_col,
        "first_step",
        (F.lead("first_step").over(step_window) - 1).alias("last_step"),
        *[F.sum(name).over(step_window).alias(name) for name in intervals],
    )
    return runs.filter(F.col("last_step").isNotNull())


def explode_steps() -> Column:
    """Return an expression that explodes a run into one row per step."""
    return F.explode(F.sequence("first_step", "last_step"))
