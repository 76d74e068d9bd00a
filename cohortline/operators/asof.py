"""As-of joins: match each row with the rows of another table that are nearest in time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.operators.frames import union_by_name
from cohortline.operators.groups import Groups
from cohortline.operators.ordered import following, previous


def join_asof(
    left: DataFrame,
    events: DataFrame,
    groups: Groups,
    on: str,
    ties_come_before: bool = True,
) -> DataFrame:
    """Add each row's previous and next event with the same key, as ``before`` and ``after``.

    Both tables must have the time column ``on``, and ``events`` at most one row per key and time.
    An event at the same time as a row counts as ``before``, or ``after`` if ``ties_come_before`` is
    false. Either struct is null if there is no matching event, or if the row's key or time is null.

    The tables are unioned, sorted and scanned once, which avoids a many-to-many join.
    """
    payload = F.struct(*[name for name in events.columns if name != groups.key])
    valid_events = events.dropna(subset=[groups.key, on]).select(
        groups.key, on, payload.alias("_event")
    )
    is_left_row = F.col("_event").isNull()
    sort_order = [on, is_left_row.asc() if ties_come_before else is_left_row.desc()]
    timeline = groups.sort(union_by_name([left, valid_events]), sort_order)
    matched = timeline.add(before=previous("_event"), after=following("_event")).rows
    match_cols = [
        F.when(F.col(on).isNotNull(), F.col(name)).alias(name)
        for name in ("before", "after")
    ]
    return matched.filter(is_left_row).select(*left.columns, *match_cols)
