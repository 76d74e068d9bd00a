"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortline.functions.columns import ColumnOrName, as_column

DAYS_PER_WEEK = 7
MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1)
_FIRST_SUNDAY = date(1970, 1, 4)


def week_number(date_col: ColumnOrName) -> Column:
    """Return the index of a date's Sunday-to-Saturday week, counted from 1970-01-04."""
    return F.floor(F.datediff(date_col, F.lit(_FIRST_SUNDAY)) / DAYS_PER_WEEK)


def week_start(week_index: ColumnOrName) -> Column:
    """Return the Sunday that starts the week with the given ``week_number``."""
    return F.date_add(
        F.lit(_FIRST_SUNDAY), (as_column(week_index) * DAYS_PER_WEEK).cast("int")
    )


def month_label(date_col: ColumnOrName) -> Column:
    """Format a date or ``timestamp_ntz`` as yyyy-MM."""
    return F.substring_index(F.to_date(date_col).cast("string"), "-", 2)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a literal that can be compared with ``loaded_at`` without time zone conversion."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch, assuming 24-hour days."""
    seconds = (as_column(timestamp) - timestamp_ntz_literal(_EPOCH)).cast(
        "decimal(20,6)"
    )
    return (seconds * MICROS_PER_SECOND).cast("bigint")
