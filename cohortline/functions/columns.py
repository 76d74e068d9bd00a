"""Small helpers for writing column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def fill_null(col: ColumnOrName, default: object) -> Column:
    """Replace nulls with the literal ``default``."""
    return F.coalesce(col, F.lit(default))


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~as_column(left).eqNullSafe(as_column(right))


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default`` if none match."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(default))


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Explode into one row per label whose condition is true."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.explode(F.array_compact(F.array(*labels)))
