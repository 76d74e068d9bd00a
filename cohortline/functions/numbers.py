"""Numeric string parsing and day arithmetic that return null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortline.functions.columns import ColumnOrName, as_column
from cohortline.vocabulary import MISSING_NUMBER_TEXTS

# Stricter than a cast, which would also accept "NAN", "1e3", ".5" and surrounding tabs.
_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def is_numeric(text: ColumnOrName) -> Column:
    """Check for ASCII digits with an optional sign and fraction, ignoring surrounding spaces."""
    return as_column(text).rlike(_NUMBER_PATTERN)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a numeric string as a double, returning null (never NaN) for any other input."""
    # Adding 0.0 normalizes the negative zero parsed from "-0".
    return F.when(is_numeric(text), as_column(text).try_cast("double") + 0.0)


def is_invalid_number(text: ColumnOrName) -> Column:
    """Check for a non-null string that is neither numeric nor an accepted missing-value marker."""
    text = as_column(text)
    return text.isNotNull() & ~text.isin(*MISSING_NUMBER_TEXTS) & ~is_numeric(text)


def truncate_day(day: ColumnOrName) -> Column:
    """Truncate a fractional day toward zero, returning null on integer overflow."""
    return as_column(day).try_cast("int")


def floor_day(day: ColumnOrName) -> Column:
    """Round a fractional day down, returning null on integer overflow."""
    return F.floor(day).try_cast("int")


def days_between(start_day: ColumnOrName, end_day: ColumnOrName) -> Column:
    """Return ``end_day - start_day``, or null if either is null or the result overflows."""
    return F.try_subtract(end_day, start_day)
