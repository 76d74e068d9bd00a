"""Skew-aware execution of per-participant plans."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cohortline.operators.frames import union_by_name
from cohortline.operators.groups import Groups
from cohortline.operators.skew import HeavyKeys, find_heavy_keys
from cohortline.sources.study import Study, participant_id_column

VISIT_TABLES = ("submitted_visits", "accrual_visits")
DOSE_TABLES = ("submitted_doses", "accrual_doses")


def run_per_participant(
    study: Study,
    plan: Callable[[Study, Groups], DataFrame],
    table_names: Sequence[str],
    row_limit: int | None = None,
) -> DataFrame:
    """Run ``plan(study, groups)`` with skew handling so that no participant overloads a task.

    Heavy keys in the ``table_names`` tables, such as a control lab's ID, are processed separately
    by the same plan, using joins and windows that distribute their rows across tasks.
    """
    heavy_keys = study.heavy_participants
    if heavy_keys is None or row_limit:
        heavy_keys = find_heavy_participants(study, table_names, row_limit)
    return heavy_keys.split(
        "participant_id",
        lambda key_filter, groups: plan(study.narrowed(key_filter), groups),
    )


def find_heavy_participants(
    study: Study, table_names: Sequence[str], row_limit: int | None = None
) -> HeavyKeys:
    """Find participants with too many rows in the given tables for a single task.

    Uses the study's stored row counts if they cover the tables, and otherwise queries the data.
    """
    counts = study.layout.rows_by_participant
    if counts and counts.covers(table_names):
        return counts.heavy(table_names, row_limit)
    participant_ids = union_by_name(
        study.table(name).select(participant_id_column(name).alias("participant_id"))
        for name in table_names
    )
    return find_heavy_keys(participant_ids, row_limit)


def with_heavy_participants(study: Study, table_names: Sequence[str]) -> Study:
    """Return the study with heavy participants precomputed, for reuse across several plans."""
    return Study(study.table, find_heavy_participants(study, table_names), study.layout)
